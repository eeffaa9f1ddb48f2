"""Football match forecasts. Each model trains on the matches before ``holdout`` and predicts the rest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    get,
    lit,
    signum,
    when,
    zeroifnull,
)

from trendscore.functions.times import TimeLike, moment
from trendscore.models.logistic import predict_class_probabilities
from trendscore.operators.matches import unpivot_matches, with_pre_match_form
from trendscore.operators.skew import join_dimension, materialize_if_large
from trendscore.plans.inputs import MATCHES_SINCE, read_played_matches
from trendscore.sources.scratch import IterationState, materialize_to_scratch

HOLDOUT = "2023-07-01"
OUTCOMES = ("home", "draw", "away")

_MAX_SWEEPS = 500


def match_outcome_model(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = MATCHES_SINCE,
    holdout: TimeLike = HOLDOUT,
    prior_matches: float = 10,
) -> DataFrame:
    """Return the predicted home win, draw and away win probabilities with the actual outcome.

    Fits a multinomial logistic regression on the home-minus-away difference in two pre-match features: goal
    difference per match, smoothed with a prior of ``prior_matches`` draws, and recent average goals.
    """
    form_df = materialize_to_scratch(
        with_pre_match_form(read_played_matches(spark, location, since))
    )

    def smoothed_goal_diff(venue: str) -> Column:
        return col(f"{venue}_goal_diff") / (col(f"{venue}_played") + prior_matches)

    features = [
        smoothed_goal_diff("home") - smoothed_goal_diff("away"),
        col("home_avg_goals") - col("away_avg_goals"),
    ]
    outcome = (1 - signum(col("home_goals") - col("away_goals"))).cast("int")
    is_train = col("match_date") < moment(holdout)
    return predict_class_probabilities(
        form_df.filter(is_train),
        form_df.filter(~is_train),
        features,
        outcome,
        len(OUTCOMES),
    ).select(
        "match_id",
        get(lit(list(OUTCOMES)), outcome).alias("outcome"),
        *[
            col("chances")[index].alias(f"p_{name}")
            for index, name in enumerate(OUTCOMES)
        ],
    )


def expected_goals_model(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = MATCHES_SINCE,
    holdout: TimeLike = HOLDOUT,
    half_life_days: float = 730,
    prior_goals: float = 8,
    tolerance: float = 0.005,
) -> DataFrame:
    """Predict each team's expected goals with a Poisson model based on Maher (1982).

    Expected goals are the product of the home or away mean, the team's attack factor and the opponent's
    defence factor (``leakiness``). Both factors are 1 for an average or unseen team. They are fitted
    alternately as the ratio of observed to expected goals, with ``prior_goals`` added to both and older
    matches down-weighted, until every factor's relative change is below ``tolerance``.
    """
    matches_df = materialize_if_large(read_played_matches(spark, location, since))
    is_train = col("match_date") < moment(holdout)
    train_df = matches_df.filter(is_train)
    holdout_df = matches_df.filter(~is_train)
    venue_means = [
        (zeroifnull(F.sum(goals_col)) + 1) / (count("*") + 1)
        for goals_col in ("home_goals", "away_goals")
    ]
    home_mean, away_mean = train_df.agg(*venue_means).first()
    decay_weight = F.pow(0.5, datediff(moment(holdout), "match_date") / half_life_days)
    matchups_df = materialize_to_scratch(
        unpivot_matches(train_df)
        .groupBy("team", "opponent")
        .agg(
            F.sum(decay_weight * col("goals")).alias("seen"),
            F.sum(
                decay_weight * when(col("is_away"), away_mean).otherwise(home_mean)
            ).alias("usual"),
        )
    )
    factors = _fit_factors(matchups_df, prior_goals, tolerance)
    team_factors_df = (
        factors["team"]
        .toDF("team", "attack")
        .join(factors["opponent"].toDF("team", "leakiness"), "team")
    )
    forecast_df = holdout_df
    for venue in ("home", "away"):
        join_keys = [f"{venue}_team"]
        venue_factors_df = team_factors_df.toDF(
            *join_keys, f"{venue}_attack", f"{venue}_leakiness"
        )
        forecast_df = join_dimension(
            forecast_df, venue_factors_df, join_keys, keyed_like=holdout_df
        ).fillna(1.0, venue_factors_df.columns[1:])
    return forecast_df.select(
        "match_id",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        (home_mean * col("home_attack") * col("away_leakiness")).alias("expected_home"),
        (away_mean * col("away_attack") * col("home_leakiness")).alias("expected_away"),
    )


def _fit_factors(
    matchups_df: DataFrame, prior_goals: float, tolerance: float
) -> dict[str, DataFrame]:
    """Fit the attack ``factor`` of each ``team`` and the defence ``factor`` of each ``opponent``."""
    factors: dict[str, DataFrame] = {}
    states = {"team": IterationState(), "opponent": IterationState()}
    for role, other_role in [("team", "opponent"), ("opponent", "team")] * _MAX_SWEEPS:
        df, expected_goals = matchups_df, col("usual")
        if other_role in factors:
            df = join_dimension(matchups_df, factors[other_role], [other_role])
            expected_goals = expected_goals * col("factor")
        factor = (F.sum("seen") + prior_goals) / (F.sum(expected_goals) + prior_goals)
        fitted_df = df.groupBy(role).agg(factor.alias("factor"))
        if role not in factors:
            factors[role] = states[role].advance(fitted_df)
            continue
        comparison_df = states[role].advance(
            fitted_df.join(factors[role].toDF(role, "before"), role)
        )
        factors[role] = comparison_df.drop("before")
        # Checking one role is enough: the other's factors are ratios of sums of these, so they would change even less.
        if comparison_df.filter(
            F.abs(col("factor") / col("before") - 1) >= tolerance
        ).isEmpty():
            return factors
    raise RuntimeError(
        f"the factors did not settle to within {tolerance} in {_MAX_SWEEPS} sweeps"
    )
