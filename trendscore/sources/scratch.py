"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trendscore.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="trendscore-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a checkpoint subfolder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    return _create_temp_folder(spark, prefix).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so they do not accumulate in a long-running job."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputing it. Cheaper than ``materialize_to_scratch`` for aggregates."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_scratch(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back.

    Unlike a checkpoint, the result is columnar and has size statistics, which enables pruning and lets
    Spark choose a join strategy. Prefer this for detail rows and for the state of iterative joins.
    """
    return _write_and_read_back(
        df, create_scratch_folder(df.sparkSession, "rows"), partition_by
    )


class IterationState:
    """Materialized state of an iterative computation. Only the latest version is retained."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next version. It may derive from the previous one, which is then deleted and unreadable."""
        previous_folder, self._folder = self._folder, _create_temp_folder(
            df.sparkSession, "state"
        )
        materialized_df = _write_and_read_back(df, self._folder.path)
        if previous_folder:
            previous_folder.discard()
        return materialized_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, rather than waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _create_temp_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), prefix)
    _scoped_folders.get([]).append(folder)
    return folder


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
