"""Helpers for building small warehouses and comparing results."""

import importlib
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from trendscore.sources.files import Folder
from trendscore.sources.tables import ID, MONEY, TEXT, TIME, Table

RUN_TIME_COLUMNS = ("createddatetime", "created_datetime")

_ARROW_TYPES = {
    ID: pa.int64(),
    MONEY: pa.decimal128(18, 2),
    TEXT: pa.string(),
    TIME: pa.timestamp("us"),
    "double": pa.float64(),
}
_SPARK_TYPE_NAMES = {
    "timestamp": "timestamp_ntz",
    "varchar": "string",
    "integer": "int",
}


def day(number: float, year: int = 2015) -> datetime:
    """Return the timestamp ``number`` days after the start of ``year``."""
    return datetime(year, 1, 1) + timedelta(days=number)


def to_money(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def write_rows(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    """Write tuples in the table's column order as one Parquet file."""
    column_types = table.columns
    records = [
        {
            name: to_money(value) if column_types[name] == MONEY else value
            for name, value in zip(column_types, row, strict=True)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records,
            pa.schema(
                {name: _ARROW_TYPES[column_types[name]] for name in column_types}
            ),
        ),
        path,
    )


def warehouse(folder: Path, tables: Mapping[Table, Iterable[tuple]]) -> str:
    """Write each table to ``folder`` as Parquet and return the warehouse location."""
    for table, rows in tables.items():
        write_rows(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table at ``location``."""
    connection = duckdb.connect()
    for path in Path(location).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def get_reference_sql(job) -> str | None:
    """Return a job's reference SQL from its sibling ``*_sql`` module, or None if it has none."""
    try:
        return getattr(
            importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
        )
    except ModuleNotFoundError:
        return None


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a 1e-9 tolerance and other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _rows_equal(row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(result_df: DataFrame, sql: str, location: str) -> list:
    """Assert that the schema and rows match the result of ``sql`` in DuckDB, and return the rows.

    Run timestamp columns are excluded from both the value comparison and the returned rows.
    """
    connection = connect_duckdb(location)
    expected_schema = [
        (name, dtype.lower())
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert result_df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in expected_schema
    ]
    deterministic_df = result_df.drop(*RUN_TIME_COLUMNS)
    rows = deterministic_df.collect()
    assert_same_rows(
        rows,
        connection.sql(
            f"SELECT {', '.join(deterministic_df.columns)} FROM ({sql})"
        ).fetchall(),
    )
    return rows


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Inject a failure after a store writes the tables for batch ``number`` but before it commits them.

    The enclosed block must raise the injected error.
    """
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if int(name.removesuffix(".json")) == number:
            raise OSError("stopped by the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _rows_equal(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
