"""A cache of the latest rows per key of a history table, so that most batches avoid reading the full history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, inline, size

from trendscore.operators.ranking import last_rows
from trendscore.sources.scratch import materialize_to_scratch
from trendscore.sources.store import TableStore

# Extra rows cached per key. A row that is late by fewer rows than this is still served from the cache.
_BUFFER_ROWS = 12


@dataclass(frozen=True)
class HistoryTailCache:
    """Tail cache for ``history``, whose rows depend on ``lookback`` earlier rows. ``order`` starts with a timestamp."""

    store: TableStore
    history: str
    keys: Sequence[str]
    order: Sequence[str]
    lookback: int

    def context(self, new_rows: DataFrame) -> DataFrame:
        """Return the stored rows of each key in ``new_rows``, from at least ``lookback`` before its first new row on.

        The cached tail is used if it covers that range. The history table is read only for the remaining keys.
        """
        earliest = new_rows.groupBy(*self.keys).agg(
            F.min(self.order[0]).alias("_since")
        )
        tails = self.store.read(self._table, matching=earliest.select(*self.keys))
        tails = materialize_to_scratch(tails.join(earliest, list(self.keys)))
        is_full_history = size("last_rows") < self._length
        is_cache_hit = is_full_history | (
            get("last_rows", self.lookback - 1)[self.order[0]] < col("_since")
        )
        history_rows = self.store.read(
            self.history, matching=tails.filter(~is_cache_hit).select(*self.keys)
        )
        return materialize_to_scratch(
            history_rows.unionByName(
                tails.filter(is_cache_hit).select(*self.keys, inline("last_rows"))
            )
        )

    def update(self, rows: DataFrame) -> None:
        """Refresh the tails of the keys in ``rows``, which must hold their ``context`` and new rows as now stored."""
        value_cols = [
            name for name in rows.columns if name not in (*self.keys, *self.order)
        ]
        tails = last_rows(
            rows.dropna(subset=list(self.keys)),
            self.keys,
            self.order,
            value_cols,
            self._length,
        )
        self.store.upsert(self._table, tails, self.keys)

    @property
    def _table(self) -> str:
        return f"{self.history}_tails"

    @property
    def _length(self) -> int:
        return self.lookback + _BUFFER_ROWS
