"""Rolling percentile ranks.

Spark has no window function that compares a frame with the current row. Collecting each frame into an
array works, but copies every value ``n`` times. Instead, Spark partitions and sorts the rows, and NumPy
processes them in Arrow batches, buffering the last ``n - 1`` values between batches.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructField, StructType

from trendscore.operators.histories import POSITION, WindowLayout, Measure

_RANKS_COLUMN = "_tmp_ranks"
# Comparisons per row in each chunk: few enough to stay in the CPU cache and for their count to fit in a byte.
_OFFSET_BATCH_SIZE = 64


def pct_rank(value: str, n: int) -> Measure:
    """Return the value's rank among the last ``n`` rows divided by ``n``. Ties get their average rank.

    The result is null until the window has ``n`` rows, and whenever it contains a null.
    """
    return pct_ranks([value], n).then(lambda ranks: ranks[value])


def pct_ranks(value_cols: Sequence[str], n: int) -> Measure:
    """Return a struct with the ``pct_rank`` of each column, computed in one pass."""
    if n < 1:
        raise ValueError(f"a window needs at least one row, got {n}")
    ranks_schema = StructType([StructField(name, DoubleType()) for name in value_cols])

    def add_ranks(layout: WindowLayout) -> WindowLayout:
        sorted_df = layout.arranged()
        output_schema = StructType(
            [*sorted_df.schema, StructField(_RANKS_COLUMN, ranks_schema)]
        )
        return WindowLayout(
            sorted_df.mapInArrow(
                _make_rank_function(list(value_cols), n), output_schema
            ),
            layout.groups,
            (POSITION,),
        )

    return Measure(
        lambda _: col(_RANKS_COLUMN),
        prepare=lambda histories: histories.slide(add_ranks, n - 1),
    )


def _make_rank_function(value_cols: list[str], n: int) -> Callable:
    """Build the ``mapInArrow`` function. It is self-contained, so executors need not import this package."""

    def compute_rolling_rank(series: pa.Array, has_full_window: np.ndarray) -> pa.Array:
        # Dense ranks preserve the ordering of any value type, and small integers are fastest to compare.
        dense_ranks = (
            pc.rank(series, tiebreaker="dense")
            .to_numpy()
            .astype(np.min_scalar_type(len(series)))
        )
        current = dense_ranks[n - 1 :]
        shifted_ranks = sliding_window_view(dense_ranks, len(has_full_window))
        doubled_rank = np.ones(len(has_full_window), np.int64)
        for start in range(0, n, _OFFSET_BATCH_SIZE):
            chunk = shifted_ranks[start : start + _OFFSET_BATCH_SIZE]
            for comparison in (chunk < current, chunk <= current):
                doubled_rank += comparison.view(np.uint8).sum(axis=0, dtype=np.uint8)
        cumulative_nulls = np.append(
            0,
            np.cumsum(series.is_null(nan_is_null=True).to_numpy(zero_copy_only=False)),
        )
        return pa.array(
            doubled_rank / 2 / n,
            mask=~has_full_window | (cumulative_nulls[n:] > cumulative_nulls[:-n]),
        )

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_buffers = {}
        for batch in batches:
            # Only rows without a full window can overlap the previous history, and their ranks are masked.
            has_full_window = batch[POSITION].to_numpy() >= n
            ranks = []
            for name in value_cols:
                series = pa.concat_arrays(
                    [
                        lookback_buffers.get(name, pa.nulls(n - 1, batch[name].type)),
                        batch[name],
                    ]
                )
                lookback_buffers[name] = series[batch.num_rows :]
                ranks.append(compute_rolling_rank(series, has_full_window))
            yield batch.append_column(
                _RANKS_COLUMN, pa.StructArray.from_arrays(ranks, value_cols)
            )

    return rank_batches
