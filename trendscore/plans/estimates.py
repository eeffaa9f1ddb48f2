"""Approximate reports. Each task pre-aggregates its rows into sketches, so detail rows are never shuffled."""

import math
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    sequence,
    to_date,
    when,
    year,
)

from trendscore.functions.arithmetic import cents
from trendscore.functions.arrays import with_counts_below
from trendscore.functions.times import month_start
from trendscore.operators.calendar import MergeableAggregate, aggregate_trailing_days
from trendscore.operators.skew import join_dimension
from trendscore.plans.inputs import HOSPITAL_FACTS, STORES, SUPERMARKET
from trendscore.sources.scratch import materialize_to_scratch
from trendscore.sources.tables import MONEY

# 2^14 buckets give a distinct count a standard error of 0.8%.
HLL_LOG_BUCKETS = 14
# A KLL sketch of this size has a normalized rank error below 0.07% with 99% confidence.
KLL_SIZE = 4096
# A grid of this many quantiles ranks any value to within 0.2 percentile points.
GRID_POINTS = 255
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_patients(
    spark: SparkSession, location: str, *, days: int = 52 * 7
) -> DataFrame:
    """Count treatments (exact) and distinct patients (approximate) over the trailing ``days``, per treatment day."""
    daily_sketches = (
        HOSPITAL_FACTS.details(spark, location)
        .groupBy(to_date("treatment_date").alias("treatment_day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("patient_id", HLL_LOG_BUCKETS).alias("sketch"),
        )
    )
    trailing = aggregate_trailing_days(
        daily_sketches,
        [],
        "treatment_day",
        days,
        n_treatments=MergeableAggregate("rows", F.sum, operator.add),
        patients=MergeableAggregate("sketch", hll_union_agg, _merge_sketches),
    )
    return trailing.select(
        "treatment_day",
        "n_treatments",
        hll_sketch_estimate("patients").alias("active_patients"),
    )


def approx_revenue_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the yearly median and upper quantiles of sale revenue, per store and chain-wide (null ``storeid``)."""
    store_sketches = (
        STORES.details(spark, location)
        .groupBy(year("saledate").alias("sale_year"), "storeid")
        .agg(kll_sketch_agg_bigint(cents("revenue"), KLL_SIZE).alias("sketch"))
    )
    merged = store_sketches.groupingSets(
        [["sale_year", "storeid"], ["sale_year"]], "sale_year", "storeid"
    ).agg(kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"))
    quantiles = [
        (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(20,0)")
            / 100
        )
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return merged.select(
        "sale_year",
        "storeid",
        kll_sketch_get_n_bigint("sketch").alias("n_rows"),
        *quantiles,
    )


def approx_top_products(
    spark: SparkSession, location: str, *, share: float = 0.002
) -> DataFrame:
    """Find each year's frequent products: all with at least ``share`` of its sales, and none below ``share / 2``."""
    # A frequent-items sketch tracking m items has a count error of at most 3.5 / m of the rows, here share / 8.
    max_items_tracked = math.ceil(28 / share)
    k = math.ceil(2 / share)
    top_k = call_function(
        "approx_top_k", col("productid"), lit(k), lit(max_items_tracked)
    )
    return (
        SUPERMARKET.details(spark, location)
        .groupBy(year("saledate").alias("sale_year"))
        .agg(top_k.alias("frequent"), count("*").alias("year_rows"))
        .select(
            "sale_year",
            inline("frequent").alias("productid", "estimated_rows"),
            "year_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * share * col("year_rows"))
    )


def approx_percentile_normalize(
    spark: SparkSession, location: str, *, months: int = 12
) -> DataFrame:
    """Estimate each treatment's cost percentile among all treatments in its month and the previous ``months - 1``.

    Monthly sketches are merged into one quantile grid per month, and each treatment is ranked against its
    month's grid. Ties get their average rank.
    """
    treatments = HOSPITAL_FACTS.details(
        spark,
        location,
        month_start("treatment_date").alias("month"),
        cents("treatment_cost").alias("cents"),
    )
    ranks = ", ".join(f"{(point + 0.5) / GRID_POINTS}D" for point in range(GRID_POINTS))
    # Sketches are non-deterministic. Materialize the grids so that every task and retry reads the same values.
    grids = materialize_to_scratch(
        treatments.groupBy("month")
        .agg(kll_sketch_agg_bigint("cents", KLL_SIZE).alias("sketch"))
        .withColumn("ahead", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(add_months("month", "ahead").alias("month"))
        .agg(kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"))
        .select(
            "month",
            kll_sketch_get_n_bigint("sketch").alias("n_peers"),
            kll_sketch_get_quantile_bigint("sketch", expr(f"array({ranks})")).alias(
                "grid"
            ),
        )
    )
    joined = join_dimension(treatments, grids, ["month"], "inner")
    ranked = with_counts_below(
        joined, col("grid"), GRID_POINTS, below=col("cents"), up_to=col("cents") + 1
    )
    percentile = 50 * ((col("below") + col("up_to")) / GRID_POINTS + 1 / col("n_peers"))
    return ranked.select(
        "treatment_id",
        "treatment_date",
        "treatment_cost",
        "n_peers",
        least(percentile, lit(100.0)).alias("cost_percentile"),
    )


def _merge_sketches(own: Column, earlier: Column) -> Column:
    """Union two HLL sketches, skipping ``earlier`` if it is empty.

    A union over no sketches returns an empty one of the default size, which would lower the result's precision.
    """
    return when(hll_sketch_estimate(earlier) > 0, hll_union(own, earlier)).otherwise(
        own
    )
