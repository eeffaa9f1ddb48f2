"""Indicators and signals computed on each store's daily revenue series.

A series is the store's summary rows on or after the cutoff. Windows are row-based, so missing dates are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    to_date,
    when,
)

from trendscore.functions.arithmetic import safe_divide, relative_deviation
from trendscore.functions.times import TimeLike
from trendscore.operators import indicators, rolling
from trendscore.operators.calendar import forward_fill_days
from trendscore.operators.histories import Histories
from trendscore.operators.indicators import (
    RSI_PERIOD,
    SMOOTHING_ROWS,
    TREND_ROWS,
    VOLATILITY_ROWS,
)
from trendscore.operators.ranking import top_per_group
from trendscore.operators.skew import find_hot_keys, join_dimension
from trendscore.plans.inputs import STORES, SUMMARY_SINCE, SUPERMARKET
from trendscore.sources.scratch import checkpoint
from trendscore.sources.tables import STORE_SUMMARY


def pct_change(
    spark: SparkSession, location: str, *, since: TimeLike = SUMMARY_SINCE
) -> DataFrame:
    """Compute the revenue change since the store's previous recorded date, as an amount and as a fraction."""
    return (
        STORES.summary_histories(spark, location, since)
        .add(
            pct_change=rolling.pct_change("marketvalue"),
            total_change=rolling.change("marketvalue"),
        )
        .rows()
        .select("storeid", "saledate", "marketvalue", "total_change", "pct_change")
    )


def momentum(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    n: int = TREND_ROWS,
) -> DataFrame:
    """Compute the relative deviation of daily revenue from its trend, the ``n``-row moving average."""
    return (
        STORES.summary_histories(spark, location, since)
        .add(added=rolling.total("marketvalue", n))
        .add(
            trend=safe_divide("added", lit(n)),
            momentum=relative_deviation(col("marketvalue") * n, "added"),
        )
        .rows()
        .drop("added")
    )


def relative_volatility(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    n: int = VOLATILITY_ROWS,
    smoothing: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Compute each store's revenue volatility and its relative deviation from its own moving average."""
    return (
        STORES.summary_histories(spark, location, since)
        .add(volatility=indicators.volatility("marketvalue", n))
        .add(relative_volatility=indicators.momentum("volatility", smoothing))
        .rows()
        .drop("marketvalue")
    )


def rsi(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    period: int = RSI_PERIOD,
) -> DataFrame:
    """Compute the relative strength index (RSI) of each store's revenue."""
    return (
        STORES.summary_histories(spark, location, since)
        .add(rsi=indicators.rsi("marketvalue", period))
        .rows()
    )


def momentum_leaders(
    spark: SparkSession, location: str, *, places: int = 5, **options
) -> DataFrame:
    """Return the top stores by ``momentum`` on each date, with the number of stores ranked."""
    momentum_df = checkpoint(
        momentum(spark, location, **options)
        .select("saledate", "storeid", "momentum")
        .dropna()
    )
    top_df = top_per_group(
        momentum_df, ["saledate"], [desc("momentum"), "storeid"], places
    )
    store_counts = momentum_df.groupBy("saledate").agg(count("*").alias("n_ranked"))
    return top_df.join(store_counts, "saledate").select(
        "saledate", "place", "storeid", "momentum", "n_ranked"
    )


def moving_average_crossovers(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    fast: int = 25,
    slow: int = TREND_ROWS,
) -> DataFrame:
    """Find where the fast moving average crosses above the slow one (``up``) or falls to or below it (``down``)."""
    histories = STORES.summary_histories(spark, location, since).add(
        sums=rolling.totals("marketvalue", [fast, slow]),
        fast_sum=col("sums")[0],
        slow_sum=col("sums")[1],
        is_up=col("fast_sum") * slow > col("slow_sum") * fast,
        was_up=rolling.lagged("is_up"),
    )
    crossovers_df = histories.rows().filter(col("is_up") != col("was_up"))
    return crossovers_df.select(
        "storeid",
        "saledate",
        when(col("is_up"), "up").otherwise("down").alias("direction"),
        safe_divide("fast_sum", lit(fast)).alias("fast_mean"),
        safe_divide("slow_sum", lit(slow)).alias("slow_mean"),
    )


def revenue_anomalies(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    n: int = 50,
    deviations: float = 3.0,
) -> DataFrame:
    """Find revenue outliers by z-score against the store's previous ``n`` rows, skipping zero-variance baselines."""
    return (
        STORES.summary_histories(spark, location, since)
        .add(
            baseline=rolling.mean("marketvalue", n, prior=True),
            deviation=rolling.std("marketvalue", n, prior=True),
            z_score=safe_divide(col("marketvalue") - col("baseline"), "deviation"),
        )
        .rows()
        .filter(F.abs("z_score") > deviations)
    )


def store_chain_beta(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    n: int = TREND_ROWS,
) -> DataFrame:
    """Compute the correlation and beta (regression slope) of a store's last ``n`` growth rates against the chain's.

    Only dates on which both have positive revenue are used. A beta above 1 means the store moves more than the chain.
    """
    # Using whole cents makes equal growth rates produce identical doubles, so a constant rate has zero variance.
    stores_df, chain_df = (
        business.summary(spark, location, since)
        .filter(col("marketvalue") > 0)
        .select(
            *business.series.key, (col("marketvalue") * 100).cast("double").alias(name)
        )
        for business, name in ((STORES, "own"), (SUPERMARKET, "chain"))
    )
    joined_df = join_dimension(stores_df, chain_df, ["saledate"], "inner")
    histories = Histories.of(
        joined_df, ["storeid"], ["saledate"], find_hot_keys(stores_df, ["storeid"])
    ).add(
        before=rolling.lagged(struct("own", "chain")),
        x=relative_deviation("chain", "before.chain"),
        y=relative_deviation("own", "before.own"),
        spread=rolling.covariances(n, xx=("x", "x"), yy=("y", "y"), xy=("x", "y")),
    )
    return histories.rows().select(
        "storeid",
        "saledate",
        safe_divide("spread.xy", sqrt(col("spread.xx") * col("spread.yy"))).alias(
            "correlation"
        ),
        safe_divide("spread.xy", "spread.xx").alias("beta"),
    )


def rsi_signal_backtest(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    period: int = RSI_PERIOD,
    horizon: int = 25,
) -> DataFrame:
    """Compare revenue over the next ``horizon`` rows with the trailing ``horizon`` rows, per 10-point RSI band."""
    histories = STORES.summary_histories(spark, location, since).add(
        past=rolling.total("marketvalue", horizon),
        coming=rolling.lagged("past", -horizon),
        rsi=indicators.rsi("marketvalue", period),
    )
    samples_df = (
        histories.rows().dropna(subset=["rsi", "coming"]).filter(col("past") > 0)
    )
    rsi_band = least(floor(col("rsi") / 10) * 10, lit(90)).cast("int")
    return samples_df.groupBy(rsi_band.alias("rsi_band")).agg(
        count("*").alias("n_cases"),
        avg(relative_deviation("coming", "past")).alias("mean_outcome"),
        avg((col("coming") > col("past")).cast("int")).alias("share_up"),
    )


def store_calendar_fill(spark: SparkSession, location: str) -> DataFrame:
    """Forward-fill revenue to every day in each store's date range, so row-based windows count calendar days."""
    last_non_null = max_by(
        "marketvalue", when(col("marketvalue").isNotNull(), col("saledate"))
    )
    daily_df = (
        STORE_SUMMARY.read(spark, location)
        .groupBy("storeid", to_date("saledate").alias("sale_day"))
        .agg(last_non_null.alias("marketvalue"))
    )
    return forward_fill_days(daily_df, ["storeid"], "sale_day", "marketvalue")
