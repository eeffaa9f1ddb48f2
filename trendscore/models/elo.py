"""Elo ratings with calendar months as rating periods.

Months must be processed in order, but connected components of the match graph are independent. A component with up
to ``spark.trendscore.hotKeyRows`` pairings is therefore rated in one task. Only larger ones need shuffles per month.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    signum,
    xxhash64,
    zeroifnull,
)

from trendscore.functions.times import TimeLike, epoch_day, month_start
from trendscore.operators.graph import connected_components
from trendscore.operators.matches import goal_difference, unpivot_matches
from trendscore.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_dimension,
    materialize_if_large,
    split_by_key_size,
    get_shuffle_parallelism,
)
from trendscore.plans.inputs import MATCHES_SINCE, read_played_matches
from trendscore.sources.scratch import checkpoint, materialize_to_scratch

INITIAL_RATING = 1500.0
# A lead of this many points makes a win ten times as likely as a loss.
RATING_SCALE = 400

_RATING_COLUMNS = ("team", "n_matches", "rating", "peak_rating")
_PAIRINGS_PER_BUNDLE = 1_000_000
_MONTHS_PER_CHECKPOINT = 3


def team_elo_ratings(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = MATCHES_SINCE,
    k: float = 20,
) -> DataFrame:
    """Return each team's final and peak Elo rating, a measure of performance adjusted for opponent strength.

    At the end of each month, a rating changes by ``k`` times the team's actual score minus its expected score,
    which is based on the ratings at the start of the month.
    """
    pairings = materialize_to_scratch(
        unpivot_matches(read_played_matches(spark, location, since))
        .groupBy(
            epoch_day(month_start("match_date")).alias("month"), "team", "opponent"
        )
        .agg(
            count("*").alias("meetings"),
            F.sum((signum(goal_difference()) + 1) / 2).alias("result"),
        )
    )
    components = connected_components(
        pairings.where(col("team") < col("opponent")), "team", "opponent"
    )
    component_pairings = materialize_if_large(
        join_dimension(pairings, components.toDF("team", "group"), ["team"])
    )
    small_components, large_components = split_by_key_size(
        component_pairings, ["group"]
    )
    ratings = _rate_within_tasks(small_components, k)
    return (
        ratings
        if large_components is None
        else ratings.union(_rate_month_by_month(large_components, k))
    )


def _rate_within_tasks(pairings: DataFrame, k: float) -> DataFrame:
    """Rate components in hash buckets of bounded size, so NumPy can process many small components at once."""

    def rate_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        team_idx, teams = pd.factorize(bucket.team)
        ratings = peak_ratings = np.full(len(teams), INITIAL_RATING)
        for _, month_pdf in bucket.assign(
            own=team_idx, other=teams.get_indexer(bucket.opponent)
        ).groupby("month"):
            expected_score = 1 / (
                1
                + 10
                ** ((ratings[month_pdf.other] - ratings[month_pdf.own]) / RATING_SCALE)
            )
            ratings = ratings + k * np.bincount(
                month_pdf.own,
                month_pdf.result - month_pdf.meetings * expected_score,
                len(teams),
            )
            peak_ratings = np.maximum(peak_ratings, ratings)
        return pd.DataFrame(
            dict(
                zip(
                    _RATING_COLUMNS,
                    (
                        teams,
                        bucket.meetings.groupby(team_idx).sum(),
                        ratings,
                        peak_ratings,
                    ),
                )
            )
        )

    num_buckets = max(
        get_shuffle_parallelism(pairings.sparkSession),
        math.ceil(pairings.count() / _PAIRINGS_PER_BUNDLE),
    )
    team_type = pairings.schema["team"].dataType.simpleString()
    return (
        pairings.withColumn("bundle", pmod(xxhash64("group"), lit(num_buckets)))
        .groupBy("bundle")
        .applyInPandas(
            rate_bucket,
            f"team {team_type}, n_matches bigint, rating double, peak_rating double",
        )
    )


def _rate_month_by_month(pairings: DataFrame, k: float) -> DataFrame:
    pairings = materialize_to_scratch(
        pairings.drop("group").hint("rebalance", "month"), partition_by=["month"]
    )
    months = sorted(row.month for row in pairings.select("month").distinct().collect())
    update_ratings = _make_period_updater(k, find_hot_keys(pairings, ["team"]))
    initial_rating = lit(INITIAL_RATING)
    ratings = (
        pairings.limit(0)
        .select("team", "meetings", initial_rating, initial_rating)
        .toDF(*_RATING_COLUMNS)
    )
    for iteration, month in enumerate(months, 1):
        ratings = update_ratings(ratings, pairings.where(col("month") == month))
        if iteration % _MONTHS_PER_CHECKPOINT == 0:
            ratings = checkpoint(ratings)
    return ratings


def _make_period_updater(
    k: float, hot_keys: HotKeys
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that updates the ratings with one period's pairings.

    Each pairing is shuffled by opponent and then by team to look up both ratings. Ratings and pairings are
    unioned rather than joined, so the query plan references the ratings once and does not double in size with
    each chained period. A hot team's rating is replicated to every salted partition of its pairings.
    """
    rating_exprs = {}
    for key_col, other_col in (("opponent", "team"), ("team", "opponent")):
        partition_cols = [
            col("team") if key_col == "team" else coalesce("opponent", "team")
        ]
        if hot_keys:
            partition_cols.append(
                coalesce("salt", hot_keys.salt([key_col], [other_col]))
            )
        rating_exprs[key_col] = coalesce(
            F.max("rating").over(Window.partitionBy(*partition_cols)),
            lit(INITIAL_RATING),
        )
    expected_score = 1 / (
        1 + F.pow(10, (col("opponent_rating") - col("team_rating")) / RATING_SCALE)
    )
    new_rating = F.max("team_rating") + k * zeroifnull(
        F.sum(col("result") - col("meetings") * expected_score)
    )
    agg_exprs = [
        (zeroifnull(F.max("n_matches")) + zeroifnull(F.sum("meetings"))).alias(
            "n_matches"
        ),
        new_rating.alias("rating"),
        greatest(F.max("peak_rating"), new_rating, lit(INITIAL_RATING)).alias(
            "peak_rating"
        ),
    ]
    all_salts = hot_keys.all_salts(["team"])

    def update_ratings(ratings: DataFrame, pairings: DataFrame) -> DataFrame:
        return (
            (ratings.withColumn("salt", all_salts) if hot_keys else ratings)
            .unionByName(pairings, allowMissingColumns=True)
            .withColumn("opponent_rating", rating_exprs["opponent"])
            .withColumn("team_rating", rating_exprs["team"])
            .groupBy("team")
            .agg(*agg_exprs)
        )

    return update_ratings
