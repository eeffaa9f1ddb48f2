"""Reports on the franchise stores, whose sales have sub-cent precision and no row IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    when,
)

from trendscore.functions.arithmetic import safe_divide
from trendscore.functions.times import TimeLike
from trendscore.operators import indicators, rolling, tallies
from trendscore.operators.histories import Histories
from trendscore.operators.score import compute_detail_components
from trendscore.operators.skew import find_hot_keys
from trendscore.plans.inputs import FRANCHISES, SUMMARY_SINCE

LEADS = tuple(range(0, 57, 7))
LEADING_INDICATORS = ("uptrend", "breadth", "activity", "high", "low")


def indicator_lead_lag(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    leads: Sequence[int] = LEADS,
    min_pairs: int = 50,
) -> DataFrame:
    """Correlate each store's sales indicators with its revenue momentum at each row offset in ``leads``.

    The offset with the highest correlation estimates the indicator's lead time. The indicators are the score's
    three detail components plus ``high`` and ``low``: the daily mean distance of sales from their product's prior
    maximum and minimum. The correlation is null with fewer than ``min_pairs`` pairs or if either series is constant.
    """
    panel = FRANCHISES.panel
    series = FRANCHISES.series
    with_distances = FRANCHISES.detail_histories(spark, location).add(
        distance=indicators.high_low_distance(panel.amount)
    )
    counts = tallies.aggregate_history_counts(
        with_distances, panel, high=avg("distance.high"), low=avg("distance.low")
    )
    signals = compute_detail_components(counts, panel, keep=["high", "low"])
    summary = FRANCHISES.summary(spark, location, since)
    # Join before the window: the join shuffles a store's dates across partitions, so running it afterwards
    # would leave every task with partial aggregates for every store.
    joined = summary.join(signals, series.key, "left")
    with_leads = Histories.of(
        joined, series.by, [series.time], find_hot_keys(summary, series.by)
    ).add(
        momentum=indicators.momentum(series.total),
        **{f"ahead_{lead}": rolling.lagged("momentum", -lead) for lead in leads},
    )
    indicator_structs = [
        struct(lit(name).alias("indicator"), col(name).alias("x"))
        for name in LEADING_INDICATORS
    ]
    lead_structs = [
        struct(lit(lead).alias("lead_rows"), col(f"ahead_{lead}").alias("y"))
        for lead in leads
    ]
    pairs = (
        with_leads.rows()
        .select("*", inline(array(*indicator_structs)))
        .select("storeid", "indicator", "x", inline(array(*lead_structs)))
        .withColumns(
            {"x": when(isnotnull("y"), col("x")), "y": when(isnotnull("x"), col("y"))}
        )
    )
    is_defined = (
        (count("x") >= min_pairs)
        & (F.min("x") < F.max("x"))
        & (F.min("y") < F.max("y"))
    )
    correlation = safe_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return pairs.groupBy("storeid", "indicator", "lead_rows").agg(
        count("x").alias("n_pairs"), when(is_defined, correlation).alias("correlation")
    )
