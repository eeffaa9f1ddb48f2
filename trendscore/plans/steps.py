"""Individual steps of the health score and team form reports, each exposed as a standalone job.

Use them to debug an unexpected score or to export an intermediate result to other tools.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, to_date

from trendscore.functions import arithmetic
from trendscore.functions.times import TimeLike, run_timestamp
from trendscore.operators import indicators, matches, rolling, score, tallies
from trendscore.operators.indicators import (
    BASELINE_ROWS,
    HIGH_LOW_ROWS,
    RANK_ROWS,
    TREND_ROWS,
    VOLATILITY_ROWS,
)
from trendscore.operators.ranking import sort_globally
from trendscore.plans.football import with_team_labels
from trendscore.plans.health import scores
from trendscore.plans.inputs import (
    HOSPITAL,
    HOSPITAL_FACTS,
    MATCHES_SINCE,
    RESTAURANT,
    STORES,
    SUMMARY_SINCE,
    SUPERMARKET,
    read_matches,
)
from trendscore.sources import dish_feed, tables
from trendscore.sources.tables import Table

DIRECTION_CODES = dict(zip(tallies.DIRECTIONS, (1, -1, 0)))


def table_scan(
    spark: SparkSession, location: str, *, table: Table = tables.STAGED_TREATMENTS
) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return table.read(spark, location)


def project(spark: SparkSession, location: str) -> DataFrame:
    """Select the product, date and revenue of every sale; other columns are pruned from the scan."""
    return tables.PRODUCT_SALES.read(spark, location).select(
        "productid", "saledate", "revenue"
    )


def rename_columns(spark: SparkSession, location: str) -> DataFrame:
    """Rename the staged treatment columns to match the fact table."""
    column_mapping = dict(
        zip(tables.STAGED_TREATMENTS.columns, tables.TREATMENT_FACTS.columns)
    )
    return tables.STAGED_TREATMENTS.read(spark, location).withColumnsRenamed(
        column_mapping
    )


def derive_columns(spark: SparkSession, location: str) -> DataFrame:
    """Add each dish sale's calendar day, load delay in days, and a flag for whether it is valid for scoring."""
    return tables.DISH_SALES.read(spark, location).withColumns(
        {
            "sale_day": to_date("saledate"),
            "days_to_load": expr("datediff(loadedat, saledate)"),
            "is_usable": coalesce(RESTAURANT.panel.is_usable, lit(False)),
        }
    )


def cast_time(spark: SparkSession, location: str) -> DataFrame:
    """Parse the ISO date of each valid export line as a timestamp without time zone."""
    parsed_df = dish_feed.parse_lines(tables.DISH_FEED.read(spark, location))
    return parsed_df.select("line_id", "saledate").dropna()


def audit_timestamp(
    spark: SparkSession, location: str, *, run_time: TimeLike | None = None
) -> DataFrame:
    """Add the same run timestamp to every store summary row."""
    return STORES.summary(spark, location).withColumn(
        "createddatetime", run_timestamp(run_time)
    )


def filter_positive(spark: SparkSession, location: str) -> DataFrame:
    """Keep product sales with positive revenue, dropping refunds, zeros and nulls."""
    return tables.PRODUCT_SALES.read(spark, location).filter(col("revenue") > 0)


def filter_since(
    spark: SparkSession, location: str, *, since: TimeLike = MATCHES_SINCE
) -> DataFrame:
    """Keep matches on or after the cutoff, dropping those with a null date."""
    return read_matches(spark, location, since)


def sort_by_time(spark: SparkSession, location: str) -> DataFrame:
    """Sort matches chronologically."""
    return sort_globally(read_matches(spark, location), *matches.PLAY_ORDER)


def sort_by_entity_time(spark: SparkSession, location: str) -> DataFrame:
    """Sort valid treatments by patient, then by the window ordering used for the indicators."""
    return sort_globally(
        HOSPITAL_FACTS.details(spark, location),
        "patient_id",
        *HOSPITAL_FACTS.panel.order
    )


def union_all(spark: SparkSession, location: str) -> DataFrame:
    """Union the warehouse dish sales with the valid export lines, keeping duplicates."""
    exported_df = dish_feed.parse_lines(tables.DISH_FEED.read(spark, location)).filter(
        col("status") == "ok"
    )
    staged_df = tables.DISH_SALES.read(spark, location)
    return staged_df.select(*dish_feed.FIELDS).unionByName(
        exported_df.select(*dish_feed.FIELDS)
    )


def unpivot_sides(spark: SparkSession, location: str) -> DataFrame:
    """Unpivot each match into two rows, one per team."""
    side = matches.side_label().alias("side")
    team_sides_df = matches.unpivot_matches(read_matches(spark, location))
    return team_sides_df.select(
        "match_id", side, "match_date", "team", "goals", "conceded"
    )


def difference(spark: SparkSession, location: str) -> DataFrame:
    """Add the goal difference for each side of a match."""
    return unpivot_sides(spark, location).withColumn(
        "goal_diff", matches.goal_difference()
    )


def dimension_join(spark: SparkSession, location: str) -> DataFrame:
    """Join each side of a match to the team dimension to add the team's name and country."""
    return with_team_labels(
        unpivot_sides(spark, location), tables.TEAMS.read(spark, location)
    )


def prior_rolling_max(
    spark: SparkSession, location: str, *, n: int = HIGH_LOW_ROWS
) -> DataFrame:
    """Add the maximum revenue over each dish's previous ``n`` sales."""
    prior_max = rolling.extremes("revenue", n, prior=True).then(
        lambda extremes: extremes["high"]
    )
    return RESTAURANT.detail_histories(spark, location).add(prior_max=prior_max).rows()


def prior_rolling_min(
    spark: SparkSession, location: str, *, n: int = HIGH_LOW_ROWS
) -> DataFrame:
    """Add the minimum revenue over each dish's previous ``n`` sales."""
    prior_min = rolling.extremes("revenue", n, prior=True).then(
        lambda extremes: extremes["low"]
    )
    return RESTAURANT.detail_histories(spark, location).add(prior_min=prior_min).rows()


def drop_nulls(
    spark: SparkSession, location: str, *, n: int = BASELINE_ROWS
) -> DataFrame:
    """Keep dish sales with a non-null baseline (the mean revenue of the dish's previous ``n`` sales)."""
    baseline = rolling.mean("revenue", n, prior=True)
    return (
        RESTAURANT.detail_histories(spark, location)
        .add(baseline=baseline)
        .rows()
        .dropna()
    )


def relative_deviation(
    spark: SparkSession, location: str, *, n: int = BASELINE_ROWS
) -> DataFrame:
    """Compute each dish sale's relative deviation from its baseline."""
    deviation = arithmetic.relative_deviation("revenue", "baseline")
    return drop_nulls(spark, location, n=n).withColumn("deviation", deviation)


def above_baseline(
    spark: SparkSession, location: str, *, n: int = BASELINE_ROWS
) -> DataFrame:
    """Flag dish sales strictly above their baseline; the flag is null when there is no baseline."""
    return (
        RESTAURANT.detail_histories(spark, location)
        .add(is_uptrend=rolling.above_prior_mean("revenue", n))
        .rows()
    )


def count_true_by_date(
    spark: SparkSession, location: str, *, n: int = BASELINE_ROWS
) -> DataFrame:
    """Count dish sales above their baseline per date, omitting dates where no sale has a baseline."""
    flagged_df = above_baseline(spark, location, n=n).dropna()
    return flagged_df.groupBy("saledate").agg(count_if("is_uptrend").alias("uptrend"))


def count_by_date(spark: SparkSession, location: str) -> DataFrame:
    """Count valid product sales per date."""
    return (
        SUPERMARKET.details(spark, location)
        .groupBy("saledate")
        .agg(count("productid").alias("num_products_sold"))
    )


def direction_flag(spark: SparkSession, location: str) -> DataFrame:
    """Flag each staged treatment's cost as up (1), down (-1) or unchanged (0) from the patient's previous one."""
    flag = rolling.change("treatmentcost").then(arithmetic.direction)
    return (
        HOSPITAL.detail_histories(spark, location)
        .add(flag=flag)
        .rows()
        .dropna(subset="flag")
    )


def pivot_count(spark: SparkSession, location: str) -> DataFrame:
    """Count treatments per date, pivoted to one column per direction; missing combinations are null."""
    counts = (
        direction_flag(spark, location)
        .groupBy("treatmentdate")
        .pivot("flag", [*DIRECTION_CODES.values()])
        .count()
    )
    return counts.withColumnsRenamed(
        {str(code): name for name, code in DIRECTION_CODES.items()}
    )


def fill_nulls(spark: SparkSession, location: str) -> DataFrame:
    """Count treatments per date and direction, filling null counts with 0."""
    return pivot_count(spark, location).fillna(0, subset=list(DIRECTION_CODES))


def rolling_mean(
    spark: SparkSession, location: str, *, n: int = TREND_ROWS
) -> DataFrame:
    """Compute the rolling mean of each store's last ``n`` totals."""
    return (
        STORES.summary_histories(spark, location)
        .add(rolling_mean=rolling.mean("marketvalue", n))
        .rows()
    )


def rolling_std(
    spark: SparkSession, location: str, *, n: int = VOLATILITY_ROWS
) -> DataFrame:
    """Compute the rolling sample standard deviation of each store's last ``n`` totals."""
    return (
        STORES.summary_histories(spark, location)
        .add(rolling_std=rolling.std("marketvalue", n))
        .rows()
    )


def series_diff(spark: SparkSession, location: str) -> DataFrame:
    """Compute the change in each store's total from its previous row."""
    return (
        STORES.summary_histories(spark, location)
        .add(total_change=rolling.change("marketvalue"))
        .rows()
    )


def gain_loss_split(spark: SparkSession, location: str) -> DataFrame:
    """Split each change in a store's total into the gain and loss used to compute RSI."""
    gain_loss_columns = {
        "gain": arithmetic.gain("total_change"),
        "loss": arithmetic.loss("total_change"),
    }
    return series_diff(spark, location).withColumns(gain_loss_columns)


def pipe_transform(
    spark: SparkSession, location: str, *, since: TimeLike = SUMMARY_SINCE
) -> DataFrame:
    """Compute the store score's summary components (momentum, volatility, RSI) using ``DataFrame.transform``."""

    def with_indicators(summary_df: DataFrame) -> DataFrame:
        measures = {
            "momentum": indicators.momentum("marketvalue"),
            "relative_volatility": indicators.relative_volatility("marketvalue"),
            "rsi": indicators.rsi("marketvalue"),
        }
        return STORES.series.histories(summary_df).add(**measures).rows()

    return (
        tables.STORE_SUMMARY.read(spark, location)
        .transform(STORES.series.since, since)
        .transform(with_indicators)
    )


def spine_join(spark: SparkSession, location: str) -> DataFrame:
    """Left join the store score's detail components onto the summary's date spine; null where a store has no sales."""
    components_df = score.compute_detail_components(
        tallies.aggregate_detail_counts(STORES.details(spark, location), STORES.panel),
        STORES.panel,
    )
    return STORES.summary(spark, location).join(
        components_df, STORES.series.key, "left"
    )


def ratio(spark: SparkSession, location: str) -> DataFrame:
    """Compute the share of all treatments on each date that cost more than the patient's baseline."""
    counts = tallies.aggregate_detail_counts(
        HOSPITAL_FACTS.details(spark, location), HOSPITAL_FACTS.panel
    )
    return counts.select(
        "treatment_date", tallies.uptrend_ratio().alias("ratio_uptrend")
    )


def round_percent(spark: SparkSession, location: str) -> DataFrame:
    """Convert the share of treatments above their baseline to a whole percentage, using the score's rounding."""
    return ratio(spark, location).withColumn(
        "points", arithmetic.round_percent("ratio_uptrend")
    )


def percentile_normalize(
    spark: SparkSession, location: str, *, n: int = RANK_ROWS
) -> DataFrame:
    """Normalize each store's total and momentum to points by percentile rank over its last ``n`` rows."""
    histories = STORES.summary_histories(spark, location).add(
        momentum=indicators.momentum("marketvalue")
    )
    return score.percentile_normalize(histories, ["marketvalue", "momentum"], n)


def row_mean(spark: SparkSession, location: str, **options) -> DataFrame:
    """Compute the unrounded hospital score as the mean of the non-null component points."""
    mean = arithmetic.row_mean(score.POINT_COLUMNS).alias("mean_points")
    return scores(spark, HOSPITAL_FACTS, location, **options).select(
        "treatment_date", *score.POINT_COLUMNS, mean
    )


def composite_score(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return each store's points for the five components and the composite score averaged from them."""
    return scores(spark, STORES, location, **options).select(
        "storeid", "saledate", *score.POINT_COLUMNS, score.SCORE_COLUMN
    )
