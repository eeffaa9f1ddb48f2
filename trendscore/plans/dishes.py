"""Indicators and reports on the restaurants' dish sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, count_if, desc, lit

from trendscore.functions.arithmetic import (
    direction,
    gain,
    loss,
    safe_divide,
    round_percent,
)
from trendscore.functions.times import hours, month_start
from trendscore.operators import percentiles, rolling, tallies
from trendscore.operators.histories import POSITION, Histories
from trendscore.operators.indicators import (
    ACTIVITY_ROWS,
    BREADTH_ROWS,
    HIGH_LOW_ROWS,
    RANK_ROWS,
)
from trendscore.operators.ranking import top_per_group
from trendscore.operators.skew import materialize_if_large
from trendscore.plans.inputs import RESTAURANT

SALE_COLUMNS = ("saleid", "dishid", "saledate", "revenue")


def entity_diff(spark: SparkSession, location: str) -> DataFrame:
    """Compute each sale's revenue change from the dish's previous sale, with its direction, gain and loss."""
    changes = RESTAURANT.detail_histories(spark, location).add(
        revenue_change=rolling.change("revenue")
    )
    return changes.rows().select(
        *SALE_COLUMNS,
        "revenue_change",
        direction("revenue_change").alias("direction"),
        gain("revenue_change").alias("gain"),
        loss("revenue_change").alias("loss"),
    )


def rolling_pct_rank(
    spark: SparkSession, location: str, *, n: int = RANK_ROWS
) -> DataFrame:
    """Compute each sale's percentile rank among the dish's last ``n`` sales, as a fraction and as 0-100 points."""
    ranked = RESTAURANT.detail_histories(spark, location).add(
        pct_rank=percentiles.pct_rank("revenue", n)
    )
    return ranked.rows().select(
        *SALE_COLUMNS, "pct_rank", round_percent("pct_rank").alias("points")
    )


def breadth_index(
    spark: SparkSession, location: str, *, n: int = BREADTH_ROWS
) -> DataFrame:
    """Count sales above, below and equal to the dish's previous sale per date, with the net and its rolling mean."""
    counts = tallies.aggregate_detail_counts(
        RESTAURANT.details(spark, location), RESTAURANT.panel, baselines=[]
    )
    breadth = tallies.breadth_index(counts, RESTAURANT.panel, n).rows()
    return breadth.withColumnsRenamed({"net": "net_demand", "breadth": "demand_index"})


def new_highs_lows_index(
    spark: SparkSession,
    location: str,
    *,
    n: int = HIGH_LOW_ROWS,
    smoothing: int = ACTIVITY_ROWS
) -> DataFrame:
    """Count new highs and lows against each dish's previous ``n`` sales per date, with a rolling mean of the net."""
    with_extremes = RESTAURANT.detail_histories(spark, location).add(
        prior=rolling.extremes("revenue", n, prior=True)
    )
    counts = (
        with_extremes.rows()
        .filter(col("prior.high").isNotNull())
        .groupBy("saledate")
        .agg(
            count("*").alias("n_eligible"),
            count_if(col("revenue") > col("prior.high")).alias("new_highs"),
            count_if(col("revenue") < col("prior.low")).alias("new_lows"),
        )
    )
    return (
        tallies.to_date_histories(counts, RESTAURANT.panel)
        .add(
            balance=col("new_highs") - col("new_lows"),
            high_low_index=rolling.mean("balance", smoothing),
        )
        .rows()
        .drop("balance")
    )


def late_row_restatement(
    spark: SparkSession, location: str, *, on_time_hours: int = 48
) -> DataFrame:
    """Compare each date's row count and net breadth before and after including late-arriving rows."""
    is_on_time = col("loadedat") <= col("saledate") + hours(on_time_hours)
    change_direction = rolling.change("revenue").then(direction)
    with_directions = (
        RESTAURANT.panel.histories(
            RESTAURANT.details(spark, location, is_on_time.alias("on_time"))
        )
        .add(final_move=change_direction)
        .add_among(col("on_time"), first_move=change_direction)
        .rows()
    )
    counts = with_directions.groupBy("saledate").agg(
        count_if("on_time").alias("rows_on_time"),
        count("*").alias("rows_final"),
        coalesce(F.sum("first_move"), lit(0)).alias("net_on_time"),
        coalesce(F.sum("final_move"), lit(0)).alias("net_final"),
    )
    is_restated = (col("rows_on_time") != col("rows_final")) | (
        col("net_on_time") != col("net_final")
    )
    return counts.withColumn("restated", is_restated)


def top_sellers(spark: SparkSession, location: str, *, top_n: int = 10) -> DataFrame:
    """Return each month's top dishes by revenue, with their revenue share and previous month's rank."""
    monthly_revenue = materialize_if_large(
        RESTAURANT.details(spark, location)
        .groupBy(month_start("saledate").alias("sale_month"), "dishid")
        .agg(F.sum("revenue").alias("revenue"))
    )
    rank_order = [desc("revenue"), "dishid"]
    previous_ranks = (
        Histories.of(monthly_revenue, ["sale_month"], rank_order)
        .add(previous_place=col(POSITION).cast("int"))
        .rows()
        .select(
            add_months("sale_month", 1).alias("sale_month"), "dishid", "previous_place"
        )
    )
    month_totals = monthly_revenue.groupBy("sale_month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    share = safe_divide("revenue", "month_revenue").alias("revenue_share")
    return (
        top_per_group(monthly_revenue, ["sale_month"], rank_order, top_n)
        .join(month_totals, "sale_month")
        .join(previous_ranks, ["sale_month", "dishid"], "left")
        .select("sale_month", "place", "dishid", "revenue", share, "previous_place")
    )
