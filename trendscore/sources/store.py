"""A job's Parquet tables, updated in one atomic commit per batch.

Rows are only ever written to new folders, called layers. A small JSON commit file then records the batch
and the layers that make up each table. It is published by an atomic rename, so after a failure at any point
readers see either all of a batch or none of it, and the job knows where to resume::

    <folder>/commits/00000003.json
    <folder>/<table>/layer=00000003-<id>/part-*.parquet

Layers are sorted by key and use small Parquet pages, so lookups of a few keys can skip the other pages.
A store supports one writer at a time. It never deletes files; ``unused_layers`` lists those safe to remove.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, substring_index
from pyspark.sql.types import StructType

from trendscore.operators.skew import join_dimension
from trendscore.sources.files import Folder
from trendscore.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    materialize_to_scratch,
)

# An upserted table is compacted into one layer when it reaches this many, which bounds read amplification.
MAX_UPSERT_LAYERS = 32
# This many appended layers of one level are compacted into one of the next, so the layer count is O(log batches).
LAYERS_PER_LEVEL = 8

_MAX_LISTED_KEYS = 1000
_PAGE_ROWS = 2000
_LAYER = "layer"
_REMOVED = "is_removed"


class TableStore:
    """Tables stored under ``folder``. Defaults to scratch space that lasts only as long as the application."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or create_scratch_folder(spark, "store")).rstrip("/")
        self._commits = Folder(spark, f"{self.folder}/commits")
        self._writing = False
        self._state = self._last_commit()

    @property
    def batches(self) -> list[str]:
        """The labels of the committed batches, oldest first. This reads every commit file."""
        return [
            json.loads(self._commits.read_text(name))["label"]
            for name in self._commit_names()
        ]

    @property
    def last_batch(self) -> str | None:
        return self._state["label"]

    @property
    def batch_count(self) -> int:
        return self._state["number"]

    @property
    def notes(self) -> dict[str, str]:
        """Small key-value job metadata that is committed along with the tables."""
        return self._state["notes"]

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    @contextmanager
    def batch(self, label: str) -> Iterator[None]:
        """Commit the block's changes atomically. Reads inside the block see its uncommitted changes."""
        if label == self.last_batch:
            raise ValueError(f"batch {label} is done already")
        self._writing = True
        try:
            with scratch_scope():
                yield
            commit_name = f"{self._next_number()}.json"
            self._state.update(number=self.batch_count + 1, label=label)
            self._commits.publish(commit_name, json.dumps(self._state).encode())
        except BaseException:
            self._state = self._last_commit()
            raise
        finally:
            self._writing = False

    def read(
        self,
        table: str,
        *,
        like: DataFrame | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table; later changes do not affect the result.

        If the table was never written, return an empty DataFrame with the schema of ``like``. ``matching``
        filters by a semi join on all of its columns, which for an upserted table must be part of the key.
        """
        if not self.has(table):
            if like is None:
                raise LookupError(f"{self.folder} holds no table {table}")
            return like.limit(0)
        metadata = self._state["tables"][table]
        rows = self._scan(table, list(metadata["layers"]))
        if matching is not None:
            rows = _push_down_key_filter(rows, matching)
        if metadata["key"] and len(metadata["layers"]) > 1:
            version = substring_index(_LAYER, "-", 1).cast("int")
            latest_cols = [
                max_by(name, version).alias(name)
                for name in rows.columns
                if name not in metadata["key"]
            ]
            rows = rows.groupBy(*metadata["key"]).agg(*latest_cols).select(rows.columns)
        return _drop_tombstones(rows)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows. Like the other write methods, return them as written to avoid recomputation."""
        layout = {"partition_by": partition_by, "sort_by": sort_by}
        for level in count():
            level_layers = [
                layer
                for layer, layer_level in self._layers(table).items()
                if layer_level == level
            ]
            if len(level_layers) < LAYERS_PER_LEVEL:
                return self._write(table, rows, self._layers(table), **layout)
            retained = {
                layer: layer_level
                for layer, layer_level in self._layers(table).items()
                if layer_level != level
            }
            self._write(
                table,
                _drop_tombstones(self._scan(table, level_layers)),
                retained,
                level=level + 1,
                **layout,
            )

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``."""
        return self._write(table, rows, {})

    def clear(self) -> None:
        """Drop all tables and notes from the store's state."""
        self._state.update(tables={}, notes={})

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert one row per key and delete the disjoint set of keys in ``remove``. Only the changes are written."""
        if any(layer.startswith(self._next_number()) for layer in self._layers(table)):
            raise ValueError(f"{table} was changed in this batch already")
        if len(self._layers(table)) >= MAX_UPSERT_LAYERS:
            compacted = self.read(table).withColumn(_REMOVED, lit(False))
            self._write(table, compacted, {}, key=key, number=f"{self.batch_count:08d}")
        rows = rows.withColumn(_REMOVED, lit(False))
        if remove is not None:
            rows = rows.unionByName(
                remove.withColumn(_REMOVED, lit(True)), allowMissingColumns=True
            )
        return self._write(table, rows, self._layers(table), key=key)

    def layer_paths(self, table: str) -> list[str]:
        """Return the paths of the table's current layers."""
        return [self._path(table, layer) for layer in self._layers(table)]

    def unused_layers(self, table: str) -> list[str]:
        """Return the paths of superseded or orphaned layers. They can be deleted once no job is using the store."""
        all_paths = [
            f"{self.folder}/{table}/{name}"
            for name in Folder(self.spark, f"{self.folder}/{table}").names()
        ]
        return sorted(set(all_paths) - set(self.layer_paths(table)))

    def _write(
        self,
        table: str,
        rows: DataFrame,
        retained_layers: dict[str, int],
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        level: int = 0,
        number: str | None = None,
    ) -> DataFrame:
        if not self._writing:
            raise RuntimeError("tables can only be changed inside TableStore.batch")
        layer = f"{number or self._next_number()}-{uuid4().hex}"
        sorted_rows = (
            rows.sortWithinPartitions(*partition_by, *key, *sort_by)
            if key or sort_by
            else rows
        )
        writer = sorted_rows.write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        ).partitionBy(*partition_by)
        writer.parquet(self._path(table, layer))
        layers = retained_layers | {layer: level}
        self._state["tables"][table] = {
            "schema": rows.schema.jsonValue(),
            "key": list(key),
            "layers": layers,
        }
        return _drop_tombstones(self._scan(table, [layer]))

    def _scan(self, table: str, layers: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table]["schema"]).add(
            _LAYER, "string"
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{table}"
        )
        return reader.parquet(*[self._path(table, layer) for layer in layers]).select(
            schema.names
        )

    def _layers(self, table: str) -> dict[str, int]:
        return self._state["tables"][table]["layers"] if self.has(table) else {}

    def _path(self, table: str, layer: str) -> str:
        return f"{self.folder}/{table}/{_LAYER}={layer}"

    def _next_number(self) -> str:
        return f"{self.batch_count + 1:08d}"

    def _commit_names(self) -> list[str]:
        return [name for name in self._commits.names() if name.endswith(".json")]

    def _last_commit(self) -> dict:
        commits = self._commit_names()
        if not commits:
            return {"number": 0, "label": None, "notes": {}, "tables": {}}
        return json.loads(self._commits.read_text(commits[-1]))


def _push_down_key_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join to ``keys``, pushing down the first key column as an IN list if small and as a range otherwise."""
    keys, leading_col = materialize_to_scratch(keys.dropna().distinct()), col(
        keys.columns[0]
    )
    key_values = [
        row[0] for row in keys.select(leading_col).limit(_MAX_LISTED_KEYS + 1).collect()
    ]
    if len(key_values) <= _MAX_LISTED_KEYS:
        predicate = leading_col.isin(key_values)
    else:
        predicate = leading_col.between(
            *keys.agg(F.min(leading_col), F.max(leading_col)).first()
        )
    return join_dimension(rows.filter(predicate), keys, keys.columns, "semi").select(
        rows.columns
    )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (rows.filter(~col(_REMOVED)) if _REMOVED in rows.columns else rows).drop(
        _LAYER, _REMOVED
    )
