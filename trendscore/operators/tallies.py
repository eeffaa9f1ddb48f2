"""Per-date counts comparing detail rows with their entity's history, and the indices derived from them.

``aggregate_detail_counts`` processes most of the data: one shuffle by entity, one sort and one partial
aggregation produce all the counts. Spark prunes any counts a job does not use, along with their windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from trendscore.functions.arithmetic import above_mean, safe_divide
from trendscore.operators import rolling
from trendscore.operators.histories import Histories
from trendscore.operators.indicators import ACTIVITY_ROWS, BASELINE_ROWS, BREADTH_ROWS
from trendscore.operators.panels import PanelSpec
from trendscore.operators.skew import materialize_if_large

DIRECTIONS = ("increased", "decreased", "stable")


def aggregate_detail_counts(
    details: DataFrame, panel: PanelSpec, baselines: Sequence[int] = (BASELINE_ROWS,)
) -> DataFrame:
    """Count valid detail rows per date and ``panel.by`` group.

    ``n_rows`` is the total, and ``increased``, ``decreased`` and ``stable`` compare each row with its
    entity's previous row. For each baseline window size n, ``eligible_<n>`` counts the rows with at least n
    preceding rows, and ``above_<n>`` counts those that exceed the mean of those n rows.
    """
    return aggregate_history_counts(panel.histories(details), panel, baselines)


def aggregate_history_counts(
    histories: Histories,
    panel: PanelSpec,
    baselines: Sequence[int] = (BASELINE_ROWS,),
    **aggregates: Column,
) -> DataFrame:
    """Compute the counts of ``aggregate_detail_counts`` plus per-date ``aggregates`` over existing measures."""
    histories = histories.add(_previous=rolling.lagged(panel.amount))
    if baselines:
        histories = histories.add(
            _earlier=rolling.totals(panel.amount, baselines, prior=True)
        )
    amount = f"`{panel.amount}`"
    count_exprs = [
        "count(*) AS n_rows",
        f"count_if({amount} > _previous) AS increased",
        f"count_if({amount} < _previous) AS decreased",
        f"count_if({amount} = _previous) AS stable",
    ]
    flags = {}
    for index, n in enumerate(baselines):
        flags[f"_above_{n}"] = above_mean(panel.amount, col("_earlier")[index], n)
        count_exprs += [
            f"count(_above_{n}) AS eligible_{n}",
            f"count_if(_above_{n}) AS above_{n}",
        ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        histories.rows()
        .withColumns(flags)
        .groupBy(*panel.by, panel.time)
        .agg(*map(expr, count_exprs), *extra_aggs)
    )


def uptrend_count(n: int = BASELINE_ROWS) -> Column:
    """Return the above-baseline count from the per-date counts; null, not 0, if no row has a baseline yet."""
    return when(col(f"eligible_{n}") > 0, col(f"above_{n}"))


def uptrend_ratio(n: int = BASELINE_ROWS) -> Column:
    """Return ``uptrend_count`` as a fraction of all rows on the date, including those without a baseline."""
    return safe_divide(uptrend_count(n), "n_rows")


def has_comparison() -> Column:
    """Check the per-date counts for any row with a previous row. Dates with none are excluded from breadth."""
    return expr("increased + decreased + stable > 0")


def net_advances() -> Column:
    """Return increases minus decreases from the per-date counts."""
    return expr("increased - decreased")


def to_date_histories(date_aggregates: DataFrame, panel: PanelSpec) -> Histories:
    """Convert a panel's per-date aggregates to one history per ``panel.by`` group."""
    return Histories.of(materialize_if_large(date_aggregates), panel.by, [panel.time])


def activity_index(
    details: DataFrame, panel: PanelSpec, n: int = ACTIVITY_ROWS
) -> DataFrame:
    """Compute ``n_rows`` per date and its rolling mean, ``activity``, over the last ``n`` dates that have rows."""
    counts = details.groupBy(*panel.by, panel.time).agg(count("*").alias("n_rows"))
    return (
        to_date_histories(counts, panel).add(activity=rolling.mean("n_rows", n)).rows()
    )


def breadth_index(
    counts: DataFrame, panel: PanelSpec, n: int = BREADTH_ROWS
) -> Histories:
    """Return direction counts, ``net`` and its ``n``-date rolling mean, ``breadth``, for dates with a comparison."""
    direction_counts = counts.filter(has_comparison()).select(
        *panel.by, panel.time, *DIRECTIONS
    )
    return to_date_histories(direction_counts, panel).add(
        net=net_advances(), breadth=rolling.mean("net", n)
    )
