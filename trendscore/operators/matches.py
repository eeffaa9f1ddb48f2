"""Per-team results and form statistics for football matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from trendscore.functions.times import TimeLike, moment
from trendscore.operators import rolling
from trendscore.operators.histories import Histories
from trendscore.operators.skew import HotKeys, materialize_if_large

FORM_MATCHES = 5
MATCH_COLUMNS = (
    "match_id",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
)
PLAY_ORDER = ("match_date", "match_id")
SIDE_ORDER = (*PLAY_ORDER, "is_away")


def select_matches_since(
    matches_df: DataFrame, since: TimeLike, *extra_cols: str
) -> DataFrame:
    return matches_df.filter(col("match_date") >= moment(since)).select(
        *MATCH_COLUMNS, *extra_cols
    )


def is_valid_fixture() -> Column:
    """Check that the home and away teams are non-null and different."""
    return col("home_team") != col("away_team")


def has_valid_result() -> Column:
    """Check that the fixture is valid and both scores are non-negative."""
    return is_valid_fixture() & (col("home_goals") >= 0) & (col("away_goals") >= 0)


def unpivot_matches(matches_df: DataFrame) -> DataFrame:
    """Unpivot to two rows per match in one scan, with ``is_away``, ``team``, ``opponent``, ``goals`` and ``conceded``."""

    def build_side_struct(side: str, opponent_side: str) -> Column:
        return struct(
            lit(side == "away").alias("is_away"),
            col(f"{side}_team").alias("team"),
            col(f"{opponent_side}_team").alias("opponent"),
            col(f"{side}_goals").alias("goals"),
            col(f"{opponent_side}_goals").alias("conceded"),
        )

    return matches_df.select(
        *PLAY_ORDER,
        inline(
            array(build_side_struct("home", "away"), build_side_struct("away", "home"))
        ),
    )


def side_label() -> Column:
    return when(col("is_away"), "away").otherwise("home")


def goal_difference() -> Column:
    return col("goals") - col("conceded")


def result_code(difference: Column) -> Column:
    return (
        when(difference > 0, "W").when(difference == 0, "D").when(difference < 0, "L")
    )


def with_team_form(
    team_matches_df: DataFrame,
    n: int = FORM_MATCHES,
    *,
    difference: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``avg_goals`` over the team's previous ``n`` matches and ``cum_goal_diff``; both are null for a null team.

    ``balance`` is the same running sum as ``cum_goal_diff``, but is also populated on rows without a result.
    It sums ``difference``, which a caller can override to resume from an earlier balance.
    """
    form_df = (
        Histories.of(team_matches_df, ["team"], SIDE_ORDER, hot)
        .accumulate(
            sums={"balance": goal_difference() if difference is None else difference}
        )
        .add(avg_goals=rolling.mean("goals", n, prior=True))
        .rows()
    )
    has_team = col("team").isNotNull()
    return form_df.withColumns(
        {
            "avg_goals": when(has_team, col("avg_goals")),
            "cum_goal_diff": when(
                has_team & goal_difference().isNotNull(), col("balance")
            ),
        }
    )


def with_pre_match_form(fixtures_df: DataFrame, n: int = FORM_MATCHES) -> DataFrame:
    """Add pre-match form features to distinct fixtures, using only each team's strictly earlier results.

    The features, prefixed ``home_`` and ``away_``, are ``avg_goals`` over the last ``n`` results, ``goal_diff``
    and ``played`` over all earlier results, and ``rest_days`` since the latest one.
    """
    is_played = (col("goals") >= 0) & (col("conceded") >= 0)
    form_snapshot = struct("match_date", "_avg_goals", "_goal_diff", "_played")
    # Only a team's first fixture at a kick-off time reads the previous row; simultaneous ones reuse its snapshot.
    is_first_at_kickoff = ~col("match_date").eqNullSafe(col("_previous.match_date"))
    prior_form = col("_seen._standing")
    features = {
        "team": col("team"),
        "goals": col("goals"),
        "avg_goals": prior_form["_avg_goals"],
        "goal_diff": coalesce(prior_form["_goal_diff"], lit(0)),
        "played": coalesce(prior_form["_played"], lit(0)),
        "rest_days": datediff("match_date", prior_form["match_date"]),
    }
    pre_match_df = (
        Histories.of(
            unpivot_matches(materialize_if_large(fixtures_df)).drop("opponent"),
            ["team"],
            PLAY_ORDER,
        )
        .accumulate(
            sums={
                "_goal_diff": when(is_played, goal_difference()),
                "_played": is_played.cast("int"),
            }
        )
        .add_among(is_played, _avg_goals=rolling.mean("goals", n))
        .accumulate(latest={"_standing": when(is_played, form_snapshot)})
        .add(_previous=rolling.lagged(struct("match_date", "_standing")))
        .accumulate(latest={"_seen": when(is_first_at_kickoff, col("_previous"))})
        .rows()
    )
    return pre_match_df.groupBy(*PLAY_ORDER).agg(
        *[
            F.max(when(side_label() == side, value)).alias(f"{side}_{name}")
            for name, value in features.items()
            for side in ("home", "away")
        ]
    )
