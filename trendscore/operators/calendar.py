"""Window operations over calendar days. Inputs have at most one row per key and day."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    pmod,
    sequence,
    when,
)

from trendscore.functions.arithmetic import column
from trendscore.functions.times import epoch_day


class MergeableAggregate(NamedTuple):
    """A column aggregate with a function that merges two non-null partial results."""

    value: Column | str
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def aggregate_trailing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    window_days: int,
    *,
    prior: bool = False,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Aggregate over the ``window_days`` calendar days ending on each row's date, or the day before if ``prior``.

    Dates are bucketed into blocks of the window length, so each window is a suffix of one block plus a
    prefix of the next. Both are running aggregates, so each row needs one merge regardless of window length.
    """
    day_index = epoch_day(date_col)
    is_carried = col("_carried")
    bucketed_df = daily_df.withColumn(
        "_carried", explode(lit([False, True]))
    ).withColumns(
        {
            "_block": floor(day_index / window_days) + is_carried.cast("int"),
            "_offset": pmod(day_index, lit(window_days)),
        }
    )
    block_window = Window.partitionBy(*keys, "_block")
    # The day exactly one window length earlier has the same offset and is included only if ``prior`` is set.
    descending_window = block_window.orderBy(
        desc("_offset"), is_carried.desc() if prior else is_carried.asc()
    )
    suffix_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    prefix_window = block_window.orderBy("_offset").rowsBetween(
        Window.unboundedPreceding, -1 if prior else 0
    )
    suffix_cols, prefix_cols, merged_cols = {}, {}, []
    for name, spec in aggregates.items():
        suffix_cols[f"_older_{name}"] = spec.aggregate(
            when(is_carried, column(spec.value))
        ).over(suffix_window)
        prefix_cols[f"_newer_{name}"] = spec.aggregate(column(spec.value)).over(
            prefix_window
        )
        partials = col(f"_newer_{name}"), col(f"_older_{name}")
        merged_cols.append(coalesce(spec.merge(*partials), *partials).alias(name))
    return (
        bucketed_df.withColumns(suffix_cols)
        .filter(~is_carried)
        .withColumns(prefix_cols)
        .select(*daily_df.columns, *merged_cols)
    )


def forward_fill_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return one row per key and day from the key's first date to its last, forward-filling missing values.

    ``booked`` flags dates present in the input, and ``age_days`` is the number of days since the last non-null value.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals_df = daily_df.select(
        *keys,
        col(date_col).alias("_from"),
        coalesce(date_sub(lead(date_col).over(date_window), 1), col(date_col)).alias(
            "_to"
        ),
        last(value_col, ignorenulls=True).over(running_window).alias(value_col),
        F.max(when(col(value_col).isNotNull(), col(date_col)))
        .over(running_window)
        .alias("_known_on"),
    )
    return intervals_df.withColumn(date_col, explode(sequence("_from", "_to"))).select(
        *keys,
        date_col,
        (col(date_col) == col("_from")).alias("booked"),
        value_col,
        datediff(date_col, "_known_on").alias("age_days"),
    )


def count_active_entities(
    visits_df: DataFrame, entity_col: str, date_col: str, window_days: int
) -> DataFrame:
    """Return exact ``n_rows``, ``n_entities``, ``n_new`` and ``n_active`` counts for each day with visits.

    An entity is active on a day if it visited on that day or in the previous ``window_days - 1`` days. To avoid
    exploding each visit across the window, a running count adds the entity when an active period starts
    and subtracts it when the period ends.
    """
    entity_days_df = visits_df.groupBy(entity_col, date_col).agg(
        count("*").alias("n_rows")
    )
    entity_window = Window.partitionBy(entity_col).orderBy(date_col)
    entity_days_df = entity_days_df.withColumns(
        {
            "_previous": lag(date_col).over(entity_window),
            "_next": lead(date_col).over(entity_window),
        }
    )
    is_period_start = coalesce(
        datediff(date_col, "_previous") >= window_days, lit(True)
    )
    is_period_end = coalesce(datediff("_next", date_col) >= window_days, lit(True))
    daily_df = entity_days_df.groupBy(date_col).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_entities"),
        count_if(col("_previous").isNull()).alias("n_new"),
        count_if(is_period_start).alias("_entering"),
        count_if(is_period_end).alias("_last_seen"),
    )
    date_window = Window.orderBy(epoch_day(date_col))
    started_count = F.sum("_entering").over(
        date_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("_last_seen").over(
        date_window.rangeBetween(Window.unboundedPreceding, -window_days)
    )
    return daily_df.withColumn(
        "n_active", started_count - coalesce(expired_count, lit(0))
    ).drop("_entering", "_last_seen")
