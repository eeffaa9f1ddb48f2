"""Indicators and reports on the supermarket's product sales."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from trendscore.functions.arithmetic import above_mean, cents, relative_deviation
from trendscore.functions.times import epoch_day, month_start
from trendscore.operators import indicators, rolling, tallies
from trendscore.operators.calendar import MergeableAggregate, aggregate_trailing_days
from trendscore.operators.clipping import clipped_moments
from trendscore.operators.histories import Histories
from trendscore.operators.indicators import (
    BASELINE_ROWS,
    BREADTH_ROWS,
    HIGH_LOW_ROWS,
    RSI_PERIOD,
    TREND_ROWS,
)
from trendscore.operators.skew import materialize_if_large
from trendscore.plans.inputs import STORES, SUPERMARKET, BusinessConfig
from trendscore.sources.tables import MONEY_SUM, PRODUCT_SALES

SALE_COLUMNS = ("saleid", "productid", "saledate", "revenue")


def aggregate_daily_revenue(
    spark: SparkSession, business: BusinessConfig, location: str
) -> DataFrame:
    """Compute ``day_revenue`` per entity and ``sale_day`` with sales. Rows per entity are bounded by the date range."""
    return (
        business.details(spark, location)
        .groupBy(*business.panel.keys, to_date(business.panel.time).alias("sale_day"))
        .agg(F.sum(business.panel.amount).alias("day_revenue"))
    )


def high_low_distance(
    spark: SparkSession, location: str, *, n: int = HIGH_LOW_ROWS
) -> DataFrame:
    """Compute each sale's relative deviation from the maximum and minimum of its product's previous ``n`` sales."""
    histories = SUPERMARKET.detail_histories(spark, location).add(
        found=indicators.high_low_distance("revenue", n)
    )
    sales = histories.rows()
    return sales.select(
        *[name for name in SALE_COLUMNS if name in sales.columns], "found.*"
    )


def running_sum(spark: SparkSession, location: str) -> DataFrame:
    """Return dated sales with cumulative net revenue per product, including refunds; null if ``productid`` is null."""
    dated_sales = (
        PRODUCT_SALES.read(spark, location)
        .select(*SALE_COLUMNS)
        .filter(col("saledate").isNotNull())
    )
    running_totals = (
        SUPERMARKET.panel.histories(dated_sales)
        .add(so_far=rolling.running_sum("revenue"))
        .rows()
    )
    cum_revenue = when(col("productid").isNotNull(), col("so_far"))
    return running_totals.select(
        *SALE_COLUMNS, cum_revenue.cast(MONEY_SUM).alias("cum_revenue")
    )


def ewm_mean(
    spark: SparkSession, location: str, *, period: int = RSI_PERIOD
) -> DataFrame:
    """Compute exponentially weighted mean revenue per product. Null or non-positive values only decay prior weights."""
    sales = PRODUCT_SALES.read(spark, location).select(*SALE_COLUMNS)
    valid_sales = sales.filter(
        col("productid").isNotNull() & col("saledate").isNotNull()
    )
    positive_revenue = when(col("revenue") > 0, col("revenue"))
    return (
        SUPERMARKET.panel.histories(valid_sales)
        .add(ewm_revenue=rolling.ewm_mean(positive_revenue, period))
        .rows()
    )


def uptrend_count(
    spark: SparkSession, location: str, *, n: int = BASELINE_ROWS
) -> DataFrame:
    """Count sales above the mean of their product's previous ``n``, per date. Omit dates with no full window."""
    return (
        uptrend_ratio(spark, location, n=n).select("saledate", "uptrend_count").dropna()
    )


def uptrend_ratio(
    spark: SparkSession, location: str, *, n: int = BASELINE_ROWS
) -> DataFrame:
    """Compute the uptrend count per date and its share of all sales, which is a component of the health score."""
    return tallies.aggregate_detail_counts(
        SUPERMARKET.details(spark, location), SUPERMARKET.panel, [n]
    ).select(
        "saledate",
        "n_rows",
        tallies.uptrend_count(n).alias("uptrend_count"),
        tallies.uptrend_ratio(n).alias("uptrend_ratio"),
    )


def uptrend_window_sweep(
    spark: SparkSession,
    location: str,
    *,
    lengths: Sequence[int] = (5, 20, 50, 125, 250),
) -> DataFrame:
    """Compute uptrend counts for several baseline window lengths in a single pass, to help tune the window."""
    window_structs = [
        struct(
            lit(n).alias("window_rows"),
            "saledate",
            col(f"eligible_{n}").alias("n_eligible"),
            col(f"above_{n}").alias("uptrend_count"),
        )
        for n in lengths
    ]
    counts = tallies.aggregate_detail_counts(
        SUPERMARKET.details(spark, location), SUPERMARKET.panel, lengths
    )
    return counts.select(inline(array(*window_structs))).filter(col("n_eligible") > 0)


def advance_decline_line(
    spark: SparkSession, location: str, *, n: int = BREADTH_ROWS
) -> DataFrame:
    """Count sales above and below the product's previous sale per store and date, with cumulative net and breadth."""
    counts = tallies.aggregate_detail_counts(
        STORES.details(spark, location), STORES.panel, baselines=[]
    )
    histories = tallies.breadth_index(counts, STORES.panel, n).add(
        ad_line=rolling.running_sum("net")
    )
    return histories.rows().select(
        "storeid",
        "saledate",
        col("increased").alias("advances"),
        col("decreased").alias("declines"),
        "ad_line",
        col("breadth").alias("breadth_index"),
    )


def high_low_52_weeks(spark: SparkSession, location: str) -> DataFrame:
    """Compare each product's daily revenue with its high and low over days with sales in the previous 52 weeks."""
    trailing_stats = aggregate_trailing_days(
        aggregate_daily_revenue(spark, SUPERMARKET, location),
        ["productid"],
        "sale_day",
        52 * 7,
        prior=True,
        days_sold=MergeableAggregate(lit(True), count, operator.add),
        high_52w=MergeableAggregate("day_revenue", F.max, greatest),
        low_52w=MergeableAggregate("day_revenue", F.min, least),
    )
    return trailing_stats.withColumns(
        {
            "from_high": relative_deviation("day_revenue", "high_52w"),
            "from_low": relative_deviation("day_revenue", "low_52w"),
        }
    )


def uptrend_20_days(spark: SparkSession, location: str, *, days: int = 20) -> DataFrame:
    """Count products above their mean revenue of the previous ``days`` calendar days, per store and day.

    Days without sales count as 0. A product becomes eligible ``days`` days after its first sale in the store.
    """
    product_window = Window.partitionBy("storeid", "productid").orderBy("day")
    daily_revenue = (
        aggregate_daily_revenue(spark, STORES, location)
        .withColumn("day", epoch_day("sale_day"))
        .withColumns(
            {
                "is_eligible": col("day") - first("day").over(product_window) >= days,
                "earlier": coalesce(
                    F.sum("day_revenue").over(product_window.rangeBetween(-days, -1)),
                    lit(0),
                ),
            }
        )
    )
    return daily_revenue.groupBy("storeid", "sale_day").agg(
        count("*").alias("products_sold"),
        count_if("is_eligible").alias("products_eligible"),
        count_if(col("is_eligible") & above_mean("day_revenue", "earlier", days)).alias(
            "products_rising"
        ),
    )


def product_rsi_screen(
    spark: SparkSession, location: str, *, period: int = RSI_PERIOD, n: int = TREND_ROWS
) -> DataFrame:
    """Return the latest RSI and momentum of daily revenue for products with sales on at least ``period`` days."""
    newest_first = Histories.bounded(
        aggregate_daily_revenue(spark, SUPERMARKET, location),
        ["productid"],
        [desc("sale_day")],
    )
    daily_changes = indicators.with_final_moves(newest_first, "day_revenue", period)
    product_stats = daily_changes.groupBy("productid").agg(
        count("*").alias("n_days"),
        F.max("sale_day").alias("last_day"),
        max_by("day_revenue", "sale_day").alias("latest"),
        F.sum(when(col("age") < n, col("day_revenue"))).alias("recent"),
        *indicators.final_move_sums(),
    )
    return product_stats.filter(col("n_days") >= period).select(
        "productid",
        "n_days",
        "last_day",
        indicators.final_rsi("n_days", period).alias("rsi"),
        when(col("n_days") >= n, relative_deviation(col("latest") * n, "recent")).alias(
            "momentum"
        ),
    )


def revenue_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales, distinct products, trading days and revenue per store and month, with all subtotals.

    Sales are pre-aggregated once by store, month and product, before the grouping sets multiply the rows.
    Each month's trading days are encoded as a bitmask, so they can be merged without a distinct count.
    """
    day_bit = expr("shiftleft(1L, dayofmonth(saledate))")
    monthly_sales = materialize_if_large(
        STORES.details(spark, location)
        .groupBy("storeid", month_start("saledate").alias("month"), "productid")
        .agg(
            count("*").alias("n_rows"),
            F.sum("revenue").alias("revenue"),
            bit_or(day_bit).alias("days"),
        )
    )
    grain = ["storeid", "sale_month"]

    def group_by_all_grains(df: DataFrame, detail_col: str) -> GroupedData:
        grouping_sets = [
            [*group_cols, detail_col]
            for group_cols in (grain, ["storeid"], ["sale_month"], [])
        ]
        return df.withColumn("sale_month", col("month")).groupingSets(
            grouping_sets, *grain, detail_col
        )

    product_totals = group_by_all_grains(monthly_sales, "productid").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("revenue").alias("revenue")
    )
    day_bitmasks = monthly_sales.groupBy("storeid", "month").agg(
        bit_or("days").alias("days")
    )
    day_counts = group_by_all_grains(day_bitmasks, "month").agg(
        bit_count(bit_or("days")).alias("n_days")
    )
    totals = (
        product_totals.unionByName(day_counts, allowMissingColumns=True)
        .groupBy(*grain)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("productid").alias("n_products"),
            F.sum("n_days").alias("n_days"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        )
    )
    has_store, has_month = (col(name).isNotNull() for name in grain)
    grain_label = (
        when(has_store & has_month, "store_month")
        .when(has_store, "store")
        .when(has_month, "month")
    )
    return totals.select(grain_label.otherwise("all").alias("grain"), "*")


def clipped_revenue_baseline(
    spark: SparkSession, location: str, *, deviations: int = 3
) -> DataFrame:
    """Compute each product's revenue mean and standard deviation after sigma-clipping outliers such as entry errors."""
    sales = SUPERMARKET.details(spark, location, cents("revenue").alias("cents"))
    return clipped_moments(sales, "productid", "cents", deviations).select(
        "productid",
        "n_rows",
        "n_kept",
        "rounds",
        (col("mean") / 100).alias("baseline"),
        (col("deviation") / 100).alias("deviation"),
    )
