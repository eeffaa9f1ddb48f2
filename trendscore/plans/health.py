"""Daily health scores for the hospital, the restaurants, the supermarket chain and its stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from trendscore.functions.arithmetic import count_non_null
from trendscore.functions.times import TimeLike, hour_start, moment, run_timestamp
from trendscore.operators.panels import PanelSpec, SeriesSpec
from trendscore.operators.ranking import get_latest_versions, top_per_group
from trendscore.operators.score import (
    POINT_COLUMNS,
    SCORE_COLUMN,
    DEFAULT_WINDOWS,
    ScoreWindows,
    health_score,
)
from trendscore.operators.skew import materialize_if_large
from trendscore.plans.inputs import (
    HOSPITAL,
    HOSPITAL_FACTS,
    RESTAURANT,
    STORES,
    SUMMARY_SINCE,
    SUPERMARKET,
    BusinessConfig,
)
from trendscore.sources.tables import EVENTS, MONEY, MONEY_SUM

EVENT_PANEL = PanelSpec("user_id", "event_hour", "value", ("ts", "event_id", "value"))
# Event values outside this range are not valid monetary amounts.
EVENT_VALUE_RANGE = (0.01, 1e12)


def scores(
    spark: SparkSession,
    business: BusinessConfig,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    windows: ScoreWindows = DEFAULT_WINDOWS,
    with_rsi: bool = False,
) -> DataFrame:
    """Compute the components, points and score for each of a business's summary rows on or after ``since``."""
    details = business.details(spark, location)
    summary = business.summary(spark, location, since)
    return health_score(
        details, business.panel, summary, business.series, windows, with_rsi=with_rsi
    )


def build_health_report(
    spark: SparkSession,
    business: BusinessConfig,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    windows: ScoreWindows = DEFAULT_WINDOWS,
    run_time: TimeLike | None = None,
) -> DataFrame:
    """Return date, score, total, RSI and run timestamp, sorted by date. Warm-up dates are retained with nulls."""
    series = business.series
    return (
        scores(spark, business, location, since=since, windows=windows, with_rsi=True)
        .select(
            *series.key,
            col(SCORE_COLUMN).alias(business.score_name),
            series.total,
            "rsi",
        )
        .withColumn(business.stamp_name, run_timestamp(run_time))
        .orderBy(series.time, *series.by)
    )


def hospital_health(spark: SparkSession, location: str, **options) -> DataFrame:
    """Build the hospital health report from staging, without deduplicating treatment versions."""
    return build_health_report(spark, HOSPITAL, location, **options)


def hospital_metrics(spark: SparkSession, location: str, **options) -> DataFrame:
    """Build the hospital health report from the fact tables, where treatments are already deduplicated."""
    return build_health_report(spark, HOSPITAL_FACTS, location, **options)


def restaurant_health(spark: SparkSession, location: str, **options) -> DataFrame:
    """Build the restaurant health report from dish sales and daily revenue."""
    return build_health_report(spark, RESTAURANT, location, **options)


def supermarket_health(spark: SparkSession, location: str, **options) -> DataFrame:
    """Build the supermarket chain's health report. Each product has a single history across all stores."""
    return build_health_report(spark, SUPERMARKET, location, **options)


def store_health(spark: SparkSession, location: str, **options) -> DataFrame:
    """Compute each store's score and RSI from its own sales and revenue. ``options`` are passed to ``scores``."""
    return scores(spark, STORES, location, with_rsi=True, **options).select(
        "storeid", "saledate", SCORE_COLUMN, "marketvalue", "rsi"
    )


def store_score_leaderboard(
    spark: SparkSession, location: str, *, top_n: int = 5, **options
) -> DataFrame:
    """Return the ``top_n`` stores by health score for each date, breaking ties by lowest store ID."""
    scored = (
        scores(spark, STORES, location, **options)
        .select("saledate", "storeid", SCORE_COLUMN)
        .dropna(subset=SCORE_COLUMN)
    )
    top_stores = top_per_group(
        scored, ["saledate"], [desc(SCORE_COLUMN), "storeid"], top_n
    )
    return top_stores.select("saledate", "place", "storeid", SCORE_COLUMN)


def health_components(
    spark: SparkSession,
    location: str,
    *,
    business: BusinessConfig = RESTAURANT,
    **options,
) -> DataFrame:
    """Return the score breakdown: points per component, the number of non-null components and the final score."""
    return scores(spark, business, location, **options).select(
        *business.series.key,
        *POINT_COLUMNS,
        count_non_null(POINT_COLUMNS).alias("n_components"),
        col(SCORE_COLUMN).alias(business.score_name),
    )


def hospital_score_as_of(
    spark: SparkSession,
    location: str,
    *,
    as_of: TimeLike = "2018-01-01",
    since: TimeLike = SUMMARY_SINCE,
    windows: ScoreWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute the point-in-time hospital score just before ``as_of``, for audits and backtests.

    Uses the latest version of each treatment loaded before ``as_of``. Versions are deduplicated before
    invalid rows are dropped, so a correction to zero cancels the treatment.
    """
    versions = HOSPITAL.detail_table.read(spark, location).filter(
        col("loadedat") < moment(as_of)
    )
    details = materialize_if_large(
        HOSPITAL.panel.usable(
            get_latest_versions(versions, ["treatmentid"], "loadedat")
        )
    )
    summary = HOSPITAL.summary(spark, location, since).filter(
        col("treatmentdate") < moment(as_of)
    )
    scored = health_score(details, HOSPITAL.panel, summary, HOSPITAL.series, windows)
    return scored.select(
        "treatmentdate", col(SCORE_COLUMN).alias(HOSPITAL.score_name), "totalcost"
    )


def event_hourly_health(
    spark: SparkSession, location: str, *, windows: ScoreWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute an hourly health score for an event log, with users as entities and hourly totals as the summary."""
    events = EVENTS.read(spark, location).filter(
        col("value").between(*EVENT_VALUE_RANGE)
    )
    hourly = events.withColumns(
        {"event_hour": hour_start("ts"), "value": col("value").cast(MONEY)}
    )
    details = EVENT_PANEL.usable(hourly)
    summary = materialize_if_large(
        details.groupBy("event_hour").agg(F.sum("value").cast(MONEY_SUM).alias("total"))
    )
    scored = health_score(
        details, EVENT_PANEL, summary, SeriesSpec("event_hour", "total"), windows
    )
    return scored.select("event_hour", SCORE_COLUMN, "total")
