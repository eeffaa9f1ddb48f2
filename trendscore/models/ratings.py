"""Goal difference adjusted for opponent strength."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trendscore.functions.times import TimeLike
from trendscore.operators.matches import goal_difference, unpivot_matches
from trendscore.operators.skew import find_hot_keys, join_dimension
from trendscore.plans.inputs import MATCHES_SINCE, read_played_matches
from trendscore.sources.scratch import IterationState, materialize_to_scratch

_MAX_SOLVER_STEPS = 1000


def team_adjusted_goal_diff(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = MATCHES_SINCE,
    shrinkage: float = 5,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute each team's goal difference per match against an average opponent, and its strength of schedule.

    Solves ``rating = (cum_goal_diff + opponents' ratings) / (n_matches + shrinkage)`` for all teams
    to within ``tolerance``. Fixed-point iteration can need as many iterations as two teams have matches.
    The system is symmetric positive definite, so the conjugate gradient method converges in a few.
    This uses the Chronopoulos and Gear (1989) variant: one join and one reduction per iteration.
    """
    matchups_df = materialize_to_scratch(
        unpivot_matches(read_played_matches(spark, location, since))
        .groupBy("team", "opponent")
        .agg(count("*").alias("meetings"), F.sum(goal_difference()).alias("margin"))
    )
    hot_keys = find_hot_keys(matchups_df, ["opponent"])
    diagonal = col("n_matches") + shrinkage
    # Jacobi-preconditioned residual of a team's equation. "direction_effect" is the system matrix times "direction".
    scaled_residual = col("residual") / diagonal
    solver_state = IterationState()
    state_df = solver_state.advance(
        matchups_df.groupBy("team")
        .agg(
            F.sum("meetings").alias("n_matches"), F.sum("margin").alias("cum_goal_diff")
        )
        .withColumn("residual", col("cum_goal_diff").cast("double"))
        .withColumns(
            dict.fromkeys(("rating", "direction", "direction_effect"), lit(0.0))
        )
    )
    prev_norm_sq = step_size = None
    for _ in range(_MAX_SOLVER_STEPS):
        joined_df = join_dimension(
            matchups_df,
            state_df.select(
                col("team").alias("opponent"), scaled_residual.alias("gap")
            ),
            ["opponent"],
            hot=hot_keys,
        )
        opponent_sums_df = joined_df.groupBy("team").agg(
            F.sum(col("meetings") * col("gap")).alias("pull")
        )
        state_df = solver_state.advance(
            state_df.drop("pull").join(opponent_sums_df, "team")
        )
        residual_matvec = col("residual") - col("pull")
        max_residual, norm_sq, curvature = state_df.agg(
            F.max(F.abs(scaled_residual)),
            F.sum(scaled_residual * col("residual")),
            F.sum(scaled_residual * residual_matvec),
        ).first()
        if max_residual is None or max_residual < tolerance:
            opponent_rating_sum = (
                diagonal * col("rating") - col("cum_goal_diff") + col("residual")
            )
            schedule_strength = (opponent_rating_sum / col("n_matches")).alias(
                "schedule_strength"
            )
            return state_df.select(
                "team", "n_matches", "cum_goal_diff", "rating", schedule_strength
            )
        beta = norm_sq / prev_norm_sq if step_size else 0.0
        step_size = norm_sq / (
            curvature - (beta * norm_sq / step_size if step_size else 0.0)
        )
        prev_norm_sq = norm_sq
        direction = scaled_residual + beta * col("direction")
        direction_matvec = residual_matvec + beta * col("direction_effect")
        state_df = state_df.withColumns(
            {
                "direction": direction,
                "direction_effect": direction_matvec,
                "rating": col("rating") + step_size * direction,
                "residual": col("residual") - step_size * direction_matvec,
            }
        )
    raise RuntimeError(
        f"the ratings did not settle to within {tolerance} in {_MAX_SOLVER_STEPS} steps"
    )
