"""Data quality checks for source issues that would cause missing or distorted report values.

Jobs that reject rows write them to the ``quarantine`` table of the store at ``folder``. Each run
overwrites that table.
"""

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    to_date,
    when,
)

from trendscore.functions.arithmetic import first_matching_label, safe_divide
from trendscore.functions.times import TimeLike, moment
from trendscore.operators import rolling
from trendscore.operators.matches import MATCH_COLUMNS
from trendscore.operators.score import DEFAULT_WINDOWS, ScoreWindows
from trendscore.operators.skew import join_dimension, materialize_if_large
from trendscore.plans.inputs import BUSINESSES, STORES, SUMMARY_SINCE, BusinessConfig
from trendscore.sources.store import TableStore
from trendscore.sources.tables import MATCHES, MONEY_SUM, TEAMS

QUARANTINE_TABLE = "quarantine"


def detail_validation(
    spark: SparkSession, location: str, *, folder: str | None = None
) -> DataFrame:
    """Count the rows accepted and rejected for scoring, per detail table and rejection reason.

    A missing or wrongly typed column fails the run before anything is written. The quarantine table
    has the columns of all four tables; columns absent from a row's source table are null.
    """
    report_dfs, rejected_dfs = [], []
    for business in BUSINESSES:
        df = business.detail_table.read(spark, location, strict=True)
        label_cols = [
            lit(business.detail_table.name).alias("source_table"),
            _detail_validation_status(business).alias("verdict"),
        ]
        rejected_dfs.append(
            df.select(*label_cols, "*").filter(col("verdict") != "accepted")
        )
        distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        report_dfs.append(
            distinct_rows.select(
                *label_cols, "copies", col(business.panel.amount).alias("amount")
            )
        )
    _write_quarantine(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rejected_dfs),
        folder,
    )
    return (
        reduce(DataFrame.union, report_dfs)
        .groupBy("source_table", "verdict")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(col("copies") - 1).alias("n_repeats"),
            F.sum(col("amount") * col("copies")).cast(MONEY_SUM).alias("total_amount"),
        )
    )


def match_validation(
    spark: SparkSession, location: str, *, folder: str | None = None
) -> DataFrame:
    """Return each distinct match with its occurrence count and its first failed validation rule, or ``ok``."""
    distinct_matches = materialize_if_large(
        MATCHES.read(spark, location)
        .groupBy(*MATCH_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    fixture_key = ["match_date", "home_team", "away_team"]
    duplicate_fixtures = (
        distinct_matches.groupBy(*fixture_key)
        .agg(F.min("match_id").alias("first_id"), count("*").alias("entered"))
        .filter(col("entered") > 1)
    )
    enriched = join_dimension(distinct_matches, duplicate_fixtures, fixture_key)
    team_counts = TEAMS.read(spark, location).groupBy("team_id").count()
    for team_col in ("home_team", "away_team"):
        enriched = join_dimension(
            enriched,
            team_counts.toDF(team_col, f"{team_col}_rows"),
            [team_col],
            keyed_like=distinct_matches,
        )
    home_goals = col("home_goals")
    away_goals = col("away_goals")
    status = first_matching_label(
        "ok",
        undated=isnull("match_date"),
        missing_team=isnull("home_team") | isnull("away_team"),
        same_team=col("home_team") == col("away_team"),
        unplayed=home_goals.isNull() & away_goals.isNull(),
        bad_goals=home_goals.isNull()
        | away_goals.isNull()
        | (home_goals < 0)
        | (away_goals < 0),
        reentered=col("first_id") < col("match_id"),
        unknown_team=isnull("home_team_rows") | isnull("away_team_rows"),
        ambiguous_team=greatest("home_team_rows", "away_team_rows") > 1,
    )
    validated_matches = materialize_if_large(
        enriched.select(*MATCH_COLUMNS, "copies", status.alias("verdict"))
    )
    _write_quarantine(validated_matches.filter(col("verdict") != "ok"), folder)
    return validated_matches.select("match_id", "copies", "verdict")


def summary_validation(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    windows: ScoreWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Check each store's series for date gaps, nulls, runs of unchanged totals and enough history for a full score."""
    total = col("marketvalue")
    day = to_date("saledate")
    run_lengths = rolling.run_lengths(day=day, filled=total.isNotNull(), stuck=total)
    summary = (
        STORES.summary_histories(spark, location, since).add(run=run_lengths).rows()
    )
    distinct_days = count_if(col("run.day") == 1)
    return summary.groupBy("storeid").agg(
        count("*").alias("n_rows"),
        (datediff(F.max(day), F.min(day)) + 1 - distinct_days).alias("missing_days"),
        count_if(total.isNull()).alias("null_totals"),
        count_if(total <= 0).alias("nonpositive_totals"),
        F.max(when(total.isNotNull(), col("run.filled")).otherwise(0)).alias(
            "longest_filled"
        ),
        F.max(when(total.isNotNull(), col("run.stuck")).otherwise(0)).alias(
            "longest_stuck"
        ),
        (count("*") >= windows.rows_for_all_components).alias("long_enough"),
    )


def store_reconciliation(
    spark: SparkSession, location: str, *, since: TimeLike = SUMMARY_SINCE
) -> DataFrame:
    """Reconcile each store's summary totals with its aggregated sales, for every date in either table."""
    join_keys = STORES.series.key
    detail_totals = (
        STORES.details(spark, location)
        .filter(col("saledate") >= moment(since))
        .groupBy(*join_keys)
        .agg(count("*").alias("n_rows"), F.sum("revenue").alias("revenue"))
    )
    summary_totals = STORES.summary(spark, location, since).withColumn(
        "is_booked", lit(True)
    )
    status = first_matching_label(
        "both", detail_only=isnull("is_booked"), summary_only=isnull("n_rows")
    )
    revenue = coalesce("revenue", lit(0))
    return summary_totals.join(detail_totals, join_keys, "full").select(
        *join_keys,
        status.alias("status"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
        revenue.alias("revenue"),
        "marketvalue",
        (col("marketvalue") - revenue).alias("difference"),
    )


def load_delay_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count valid rows per detail table by load delay in calendar days, with the cumulative share loaded.

    This shows how long a new score stays provisional and how much data a streaming watermark would drop.
    """
    delay_dfs = [
        business.detail_table.read(spark, location)
        .filter(business.panel.is_usable)
        .select(
            lit(business.detail_table.name).alias("source_table"),
            datediff(business.detail_table.loaded, business.panel.time).alias(
                "delay_days"
            ),
        )
        for business in BUSINESSES
    ]
    counts = (
        reduce(DataFrame.union, delay_dfs)
        .groupBy("source_table", "delay_days")
        .agg(count("*").alias("n_rows"))
    )
    table_window = Window.partitionBy("source_table")
    cumulative_count = F.sum("n_rows").over(table_window.orderBy("delay_days"))
    return counts.withColumn(
        "share_loaded",
        safe_divide(cumulative_count, F.sum("n_rows").over(table_window)),
    )


def _detail_validation_status(business: BusinessConfig) -> Column:
    panel = business.panel
    return first_matching_label(
        "accepted",
        null_entity=isnull(panel.entity),
        null_date=isnull(panel.time),
        null_amount=isnull(panel.amount),
        negative_amount=col(panel.amount) < 0,
        zero_amount=col(panel.amount) == 0,
    )


def _write_quarantine(df: DataFrame, folder: str | None) -> None:
    store = TableStore(df.sparkSession, folder)
    with store.batch(f"check-{uuid4().hex}"):
        store.replace(QUARANTINE_TABLE, df)
