"""Per-entity window calculations that stay parallel under key skew.

``Window.partitionBy(entity)`` sends all rows of an entity to one task, and adaptive execution cannot
split it. ``Histories`` uses that plain window for non-hot keys, scaling the partition count with their row count.
For hot keys, it numbers the rows, splits them into slices and runs the same window per slice:

* a sliding calculation gets overlap rows copied from adjacent slices, which are dropped afterwards;
* a cumulative calculation gets one carry-in row that aggregates all earlier slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    last,
    lit,
    max_by,
    row_number,
    sequence,
    when,
)

from trendscore.functions.arithmetic import column
from trendscore.operators.numbering import add_group_row_numbers
from trendscore.operators.skew import (
    HotKeys,
    find_hot_rows,
    get_shuffle_parallelism,
    estimate_partition_count,
)
from trendscore.sources.scratch import materialize_to_scratch

POSITION = "_position"
# Prefix for temporary columns. Any measure may overwrite them, and they are dropped from results.
TEMPORARY = "_tmp_"

_SLICE = "_slice"
_IS_ORIGINAL = "_is_original"
_CHOSEN = "_chosen"
_OUTER_POSITION = "_outer_position"
# Slices are hash-partitioned, so they must be several times smaller than a partition to distribute evenly.
_SLICES_PER_HOT_LIMIT = 4

Columns = Mapping[str, Column | str]


@dataclass
class WindowLayout:
    """A DataFrame with its window partition keys, sort order and optional fixed partition count (``tasks``)."""

    rows: DataFrame
    groups: tuple[str, ...]
    order: tuple[Column | str, ...]
    tasks: int | None = None
    window: WindowSpec | None = None

    def __post_init__(self) -> None:
        self.window = self.window or Window.partitionBy(*self.groups).orderBy(
            *self.order
        )

    @property
    def so_far(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def before(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, -1)

    def add(self, **columns: Column) -> WindowLayout:
        return replace(self, rows=self.rows.withColumns(columns))

    def sorted_by(self, *order_by: str) -> WindowLayout:
        """Express the same sort order using other columns, ending in ``POSITION``.

        Required for calculations that trigger another sort, which could otherwise reorder tied rows.
        """
        return replace(self, order=order_by, window=None)

    def tidy(self, *extra_cols: str) -> DataFrame:
        """Return the DataFrame with temporary columns and ``extra_cols`` dropped."""
        return self.rows.drop(
            *extra_cols,
            *[name for name in self.rows.columns if name.startswith(TEMPORARY)],
        )

    def arranged(self) -> DataFrame:
        """Repartition by group and sort within partitions. Spark skips steps an earlier window already did."""
        if not self.groups:
            return self.tidy().coalesce(1).sortWithinPartitions(*self.order)
        repartition_args = [self.tasks, *self.groups] if self.tasks else self.groups
        return (
            self.tidy()
            .repartition(*repartition_args)
            .sortWithinPartitions(*self.groups, *self.order)
        )


Calculation = Callable[[WindowLayout], WindowLayout]


@dataclass(frozen=True)
class Measure:
    """A column expression that depends on other rows in the same history.

    ``value`` may use window functions over up to ``lookback`` preceding and ``lookahead`` following rows,
    and the temporary columns added by ``prepare``.
    """

    value: Callable[[WindowLayout], Column]
    lookback: int = 0
    lookahead: int = 0
    prepare: Callable[[Histories], Histories] = lambda histories: histories

    def then(self, transform: Callable[[Column], Column]) -> Measure:
        """Return a measure that applies ``transform`` to this measure's result."""
        return replace(self, value=lambda layout: transform(self.value(layout)))

    def given(self, **inputs: Measure | Column) -> Measure:
        """Return a measure that first adds ``inputs``, the temporary columns it depends on."""
        return replace(
            self, prepare=lambda histories: self.prepare(histories.add(**inputs))
        )


@dataclass(frozen=True)
class Histories:
    """A DataFrame viewed as one ordered history per key. Null keys are treated like any other key.

    Rows that tie in the sort order get consecutive positions. While measures are being added, the
    ``POSITION`` column holds the 1-based row number within each history.
    """

    parts: tuple[_UnslicedHistories | _SlicedHistories, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        hot_keys: HotKeys | None = None,
    ) -> Histories:
        """Build histories of any length. Pass ``hot_keys`` if they are already known.

        ``df`` may be evaluated more than once, so call ``materialize_if_large`` on expensive inputs first.
        """
        hot_keys, hot_source_df = (
            find_hot_rows(df, keys) if hot_keys is None else (hot_keys, df)
        )
        num_partitions = (
            estimate_partition_count(df.sparkSession, hot_keys.other_rows)
            if keys
            else None
        )
        if not hot_keys:
            return cls(
                (_UnslicedHistories.numbered(df, keys, order_by, num_partitions),)
            )
        # The range sort reads its input twice. Repartition first so the hot-key filter runs only once.
        hot_df = hot_source_df.filter(hot_keys.holds(keys)).repartition(
            get_shuffle_parallelism(df.sparkSession)
        )
        sliced = _SlicedHistories.numbered(
            hot_df, keys, order_by, max(1, hot_keys.limit // _SLICES_PER_HOT_LIMIT)
        )
        return cls(
            (
                _UnslicedHistories.numbered(
                    df.filter(~hot_keys.holds(keys)), keys, order_by, num_partitions
                ),
                sliced,
            )
            if keys
            else (sliced,)
        )

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Histories:
        """Build histories known to be short, such as one row per calendar day. Does not trigger a Spark job."""
        return cls((_UnslicedHistories.numbered(df, keys, order_by),))

    def add(self, **measures: Measure | Column) -> Histories:
        """Add a column per measure or plain expression. Each may reference the ones before it."""
        histories = self
        for name, measure in measures.items():
            histories = histories._with_column(name, measure)
        return histories

    def add_among(self, condition: Column, **measures: Measure | Column) -> Histories:
        """Add measures computed over only the rows matching ``condition``. Other rows get nulls."""
        flagged = self.slide(
            lambda layout: layout.add(
                **{_CHOSEN: condition, _OUTER_POSITION: col(POSITION)}
            )
        )
        with_measures = flagged._each(lambda part: part.split()).add(**measures)
        masked_cols = {name: when(col(_CHOSEN), col(name)) for name in measures} | {
            POSITION: col(_OUTER_POSITION)
        }
        return with_measures.slide(lambda layout: layout.add(**masked_cols))._each(
            lambda part: part.rejoined()
        )

    def slide(
        self, calculation: Calculation, lookback: int = 0, lookahead: int = 0
    ) -> Histories:
        """Apply a window calculation bounded by ``lookback`` preceding and ``lookahead`` following rows."""
        return self._each(lambda part: part.slide(calculation, lookback, lookahead))

    def accumulate(
        self, sums: Columns | None = None, latest: Columns | None = None
    ) -> Histories:
        """Add running sums and latest non-null values over the whole history, current row included."""
        return self._each(lambda part: part.accumulate(sums or {}, latest or {}))

    def rows(self) -> DataFrame:
        """Return every input row exactly once, with the added columns."""
        return reduce(
            DataFrame.unionByName,
            (part.settled().tidy(POSITION) for part in self.parts),
        )

    def _with_column(self, name: str, measure: Measure | Column) -> Histories:
        if isinstance(measure, Column):
            return self.slide(lambda layout: layout.add(**{name: measure}))
        return measure.prepare(self).slide(
            lambda layout: layout.add(**{name: measure.value(layout)}),
            measure.lookback,
            measure.lookahead,
        )

    def _each(self, transform: Callable) -> Histories:
        return Histories(tuple(transform(part) for part in self.parts))


@dataclass(frozen=True)
class _UnslicedHistories:
    """Histories that each fit in a single task."""

    layout: WindowLayout

    @classmethod
    def numbered(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        num_partitions: int | None = None,
    ) -> _UnslicedHistories:
        layout = WindowLayout(
            df.repartition(num_partitions, *keys) if num_partitions else df,
            tuple(keys),
            tuple(order_by),
            num_partitions,
        )
        return cls(layout.add(**{POSITION: row_number().over(layout.window)}))

    def slide(
        self, calculation: Calculation, lookback: int, lookahead: int
    ) -> _UnslicedHistories:
        return _UnslicedHistories(calculation(self.layout))

    def accumulate(self, sums: Columns, latest: Columns) -> _UnslicedHistories:
        return _UnslicedHistories(
            self.layout.add(**_cumulative_columns(self.layout.so_far, sums, latest))
        )

    def split(self) -> _UnslicedHistories:
        renumbered = self.numbered(
            self.layout.rows, [*self.layout.groups, _CHOSEN], [_OUTER_POSITION]
        )
        return _UnslicedHistories(replace(renumbered.layout, tasks=self.layout.tasks))

    def rejoined(self) -> _UnslicedHistories:
        return _UnslicedHistories(
            replace(_without_split(self.layout), tasks=self.layout.tasks)
        )

    def settled(self) -> WindowLayout:
        return self.layout


@dataclass(frozen=True)
class _SlicedHistories:
    """Histories split across several tasks. Sliding calculations are queued so they share one shuffle."""

    layout: WindowLayout
    slice_rows: int
    queued: tuple[Calculation, ...] = ()
    lookback: int = 0
    lookahead: int = 0

    @classmethod
    def numbered(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        slice_rows: int,
    ) -> _SlicedHistories:
        return cls(
            WindowLayout(
                add_group_row_numbers(df, keys, order_by, POSITION),
                tuple(keys),
                (POSITION,),
            ),
            slice_rows,
        )

    def slide(
        self, calculation: Calculation, lookback: int, lookahead: int
    ) -> _SlicedHistories:
        queued = (*self.queued, calculation)
        return replace(
            self,
            queued=queued,
            lookback=self.lookback + lookback,
            lookahead=self.lookahead + lookahead,
        )

    def accumulate(self, sums: Columns, latest: Columns) -> _SlicedHistories:
        keys = self.layout.groups
        df = (
            self.settled()
            .add(**{name: column(value) for name, value in {**sums, **latest}.items()})
            .rows
        )
        df = materialize_to_scratch(df) if self.lookback or self.lookahead else df
        df = df.withColumn(_SLICE, _slice_index(col(POSITION), self.slice_rows))
        slice_agg_df = df.groupBy(*keys, _SLICE).agg(
            *[F.sum(name).alias(name) for name in sums],
            *[
                max_by(name, when(col(name).isNotNull(), col(POSITION))).alias(name)
                for name in latest
            ],
        )
        identity_maps = [{name: name for name in names} for names in (sums, latest)]
        carry_in_df = slice_agg_df.withColumns(
            _cumulative_columns(
                WindowLayout(slice_agg_df, keys, (_SLICE,)).before, *identity_maps
            )
        )
        # A carry-in row has a null position, so it sorts first in its slice.
        seeded_layout = self._by_slice(
            df.unionByName(carry_in_df, allowMissingColumns=True)
        )
        cumulative_df = seeded_layout.add(
            **_cumulative_columns(seeded_layout.so_far, *identity_maps)
        ).rows.filter(col(POSITION).isNotNull())
        return _SlicedHistories(
            replace(self.layout, rows=cumulative_df.drop(_SLICE)), self.slice_rows
        )

    def split(self) -> _SlicedHistories:
        return self.numbered(
            self.settled().tidy(),
            [*self.layout.groups, _CHOSEN],
            [_OUTER_POSITION],
            self.slice_rows,
        )

    def rejoined(self) -> _SlicedHistories:
        return _SlicedHistories(_without_split(self.settled()), self.slice_rows)

    def settled(self) -> WindowLayout:
        """Apply the queued calculations and return the resulting layout."""
        if not self.lookback and not self.lookahead:
            return replace(self.layout, rows=self._calculated(self.layout))
        position = col(POSITION)
        slice_size = max(self.slice_rows, self.lookback + self.lookahead)
        first_slice = _slice_index(
            greatest(position - self.lookahead, lit(1)), slice_size
        )
        last_slice = _slice_index(position + self.lookback, slice_size)
        replicated_df = self.layout.rows.withColumn(
            _SLICE, explode(sequence(first_slice, last_slice))
        )
        replicated_df = replicated_df.withColumn(
            _IS_ORIGINAL, col(_SLICE) == _slice_index(position, slice_size)
        )
        result_df = self._calculated(self._by_slice(replicated_df))
        return replace(
            self.layout, rows=result_df.filter(_IS_ORIGINAL).drop(_SLICE, _IS_ORIGINAL)
        )

    def _by_slice(self, df: DataFrame) -> WindowLayout:
        """Repartition by key and slice with an explicit partition count.

        One key's sorted rows compress so well that Spark's size-based estimate would yield too few partitions.
        """
        partition_cols = (*self.layout.groups, _SLICE)
        num_partitions = 2 * get_shuffle_parallelism(df.sparkSession)
        return WindowLayout(
            df.repartition(num_partitions, *partition_cols),
            partition_cols,
            (POSITION,),
            num_partitions,
        )

    def _calculated(self, layout: WindowLayout) -> DataFrame:
        for calculation in self.queued:
            layout = calculation(layout)
        return layout.rows


def _slice_index(position: Column, slice_size: int) -> Column:
    return floor((position - 1) / slice_size)


def _without_split(layout: WindowLayout) -> WindowLayout:
    return WindowLayout(
        layout.tidy(_CHOSEN, _OUTER_POSITION), layout.groups[:-1], (POSITION,)
    )


def _cumulative_columns(
    window: WindowSpec, sums: Columns, latest: Columns
) -> dict[str, Column]:
    running_sums = {name: F.sum(value).over(window) for name, value in sums.items()}
    return running_sums | {
        name: last(value, ignorenulls=True).over(window)
        for name, value in latest.items()
    }
