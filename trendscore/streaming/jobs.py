"""Shared streaming job infrastructure: file sources, exactly-once updates, and replaying a table as a stream.

Most jobs keep their state in a ``TableStore`` and update it with DataFrame operations in
``foreachBatch``. Keyed streaming state would send all of a batch's rows for one key to a single task, and a
watermark would drop the arbitrarily late rows that those jobs have to process.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendscore.sources.arrivals import (
    DEFAULT_BATCHES,
    split_load_time_range,
    is_loaded_within,
    find_unprocessed_rows,
)
from trendscore.sources.files import Folder
from trendscore.sources.store import TableStore
from trendscore.sources.tables import Table

# Key in ``TableStore.notes``, set once a job has published results that are valid only if no more rows arrive.
CLOSED = "closed"


class StreamJob(ABC):
    """Base class for jobs that incrementally update a store's tables from streams of ``sources``."""

    sources: Sequence[Table]
    # A row's load time must lag the latest one by less than this many hours. None allows any order.
    disorder_hours: int | None = None

    def __init__(self, store: TableStore):
        self.store = store

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the source streams into the single stream whose micro-batches are passed to ``update``."""
        return streams[0]

    @abstractmethod
    def update(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables. Called once per batch, inside its transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last batch."""

    def start(
        self, paths: Sequence[str], schemas: Sequence[StructType | str] = (), **trigger
    ) -> StreamingQuery:
        """Start streaming Parquet files from one path or glob per source, resuming from any existing checkpoint."""
        schemas = schemas or [table.schema for table in self.sources]
        streams = [
            self.store.spark.readStream.schema(schema).parquet(path)
            for schema, path in zip(schemas, paths)
        ]
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
        )
        writer = writer.option(
            "checkpointLocation", f"{self.store.folder}/stream{self._generation}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def replay(self, location: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
        """Stream the unprocessed rows of the source tables in load time order and return the result.

        Each load time range is staged and then renamed into an inbox, so it is delivered atomically and exactly once.
        The inbox records what was delivered, so new rows are detected regardless of load time. If a row is later than
        the job can tolerate, its tables are rebuilt. Either way the result matches that of a fresh run.
        """
        pending = self._pending(
            [table.read(self.store.spark, location) for table in self.sources]
        )
        load_times = reduce(
            DataFrame.union,
            (rows.select(table.loaded) for table, rows in zip(self.sources, pending)),
        )
        inbox = self._inbox
        inbox.create()
        delivered_count = len(inbox.names())
        # A first run gets a batch even without rows, so that it creates its tables.
        time_ranges = split_load_time_range(load_times, batches) or (
            [] if delivered_count else [None]
        )
        paths = [f"{inbox.path}/*/{table.name}" for table in self.sources]
        query = self.start(paths, [rows.schema for rows in pending])
        try:
            query.processAllAvailable()
            for batch_number, time_range in enumerate(time_ranges, delivered_count):
                staging_path = f"{self.store.folder}/drafts/{uuid4().hex}"
                for table, rows in zip(self.sources, pending):
                    rows.filter(
                        is_loaded_within(table.loaded, time_range)
                    ).write.parquet(f"{staging_path}/{table.name}")
                inbox.move_in(staging_path, f"{batch_number:08d}")
                query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    @property
    def _generation(self) -> str:
        return self.store.notes.get("generation", "")

    @property
    def _inbox(self) -> Folder:
        return Folder(self.store.spark, f"{self.store.folder}/inbox{self._generation}")

    def _pending(self, source_dfs: list[DataFrame]) -> list[DataFrame]:
        """Return the rows not yet in the inbox. If they require a rebuild, reset the store and return all rows."""
        if not self._inbox.names():
            return source_dfs
        pending = []
        for table, rows in zip(self.sources, source_dfs):
            delivered = self.store.spark.read.schema(rows.schema).parquet(
                f"{self._inbox.path}/*/{table.name}"
            )
            pending.append(
                find_unprocessed_rows(rows, delivered, table.identity, table.loaded)
            )
            if self._breaks_order(pending[-1], delivered, table.loaded):
                generation = f"-after-{self.store.batch_count}"
                with self.store.batch(f"restart{generation}"):
                    self.store.clear()
                    self.store.notes["generation"] = generation
                return source_dfs
        return pending

    def _breaks_order(
        self, pending: DataFrame, delivered: DataFrame, load_time_col: str
    ) -> bool:
        if self.disorder_hours is None or pending.isEmpty():
            return False
        oldest = pending.agg(F.min(load_time_col)).first()[0]
        newest = delivered.agg(F.max(load_time_col)).first()[0]
        is_too_late = newest is not None and newest - oldest >= timedelta(
            hours=self.disorder_hours
        )
        return is_too_late or CLOSED in self.store.notes

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        label = f"stream{self._generation}-{batch_id}"
        if label == self.store.notes.get("stream_batch"):
            # Spark stopped between the store's commit and its own. Its streaming state still needs these rows.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.batch(label):
            self.store.notes["stream_batch"] = label
            self.update(batch)
