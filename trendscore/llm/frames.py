"""Helpers for applying vectorized functions to a DataFrame in size-bounded batches and joining the results back."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from trendscore.llm.shipping import ship_package
from trendscore.operators.graph import connected_components
from trendscore.sources.scratch import releasing_shuffles, materialize_to_scratch

KEY = "key"

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20

_LINKS_PER_TASK = 1_000_000

Columns = Sequence[np.ndarray | pa.Array | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the columns it yields to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                (
                    column.cast(arrow_type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, arrow_type)
                )
                for column, arrow_type in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Spark reuses the worker, and memory held by Arrow's pool is unavailable to the next task's NumPy arrays.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(apply_and_cast, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    text_col: str | int,
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` bytes of text. Individual texts are never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy())
            // slice_bytes
        )
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def append_batch_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the ``schema`` columns by applying ``func`` to slices of ``input_cols`` (text column first)."""
    result_schema = StructType.fromDDL(schema)
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name.lower()) for name in input_cols]
    passthrough_indices = [
        i
        for i, name in enumerate(names)
        if name not in map(str.lower, result_schema.names)
    ]
    fields = [*(df.schema[i] for i in passthrough_indices), *result_schema]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, input_indices[0], slice_bytes):
            yield [
                *map(batch.column, passthrough_indices),
                *func(*map(batch.column, input_indices)),
            ]

    # Use positional aliases to support arbitrary column names.
    positional_df = df.toDF(*(f"c{i}" for i in range(len(names))))
    positional_df = positional_df.withColumn(
        f"c{input_indices[0]}", col(f"c{input_indices[0]}").cast("string")
    )
    positional_schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    return map_batches(positional_df, append_columns, positional_schema).toDF(
        *(field.name for field in fields)
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch on group boundaries, yielding ``(batch, group offsets)``. Input must be sorted by non-null ``keys``."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        values = [batch[key].to_numpy() for key in keys]
        offsets = np.append(
            0,
            np.flatnonzero(np.any([key[1:] != key[:-1] for key in values], axis=0)) + 1,
        )
        pending = batch.slice(offsets[-1])
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key. A 64-bit text hash disambiguates rows with duplicate or null ids."""
    return struct(
        col(id_col).alias("id"), xxhash64(col(text_col).cast("string")).alias("variant")
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ``key`` and ``text`` of each document."""
    return docs.select(
        row_key(id_col, text_col).alias(KEY), col(text_col).cast("string").alias("text")
    )


def left_join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``. Unmatched rows get nulls."""
    key_col = unique_column_name(df, "_key")
    results = results.withColumnRenamed(KEY, key_col)
    result_cols = [column for column in results.columns if column != key_col]
    return (
        df.withColumn(key_col, key)
        .drop(*result_cols)
        .join(results, key_col, "left")
        .drop(key_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage so that it survives executor loss, then release its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize_to_scratch(df)


def find_link_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the materialized edge list (``a``, ``b``).

    Edges are packed into large partitions to minimize the number of iterations.
    """
    return connected_components(
        edges.repartition(math.ceil((edges.count() + 1) / _LINKS_PER_TASK)), "a", "b"
    )
