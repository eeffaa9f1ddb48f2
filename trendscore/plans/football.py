"""Team form and other reports on football results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    max_by,
    signum,
    transform,
    when,
    xxhash64,
)

from trendscore.functions.times import TimeLike, run_timestamp, season
from trendscore.operators import matches, rolling
from trendscore.operators.graph import connected_components
from trendscore.operators.histories import POSITION, Histories
from trendscore.operators.matches import (
    FORM_MATCHES,
    PLAY_ORDER,
    goal_difference,
    result_code,
    unpivot_matches,
)
from trendscore.operators.ranking import sort_globally, last_rows, top_per_group
from trendscore.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_dimension,
    materialize_if_large,
)
from trendscore.plans.inputs import MATCHES_SINCE, read_matches, read_played_matches
from trendscore.sources.scratch import materialize_to_scratch
from trendscore.sources.tables import MATCHES, TEAMS

POINTS_PER_WIN = 3


def with_team_labels(
    df: DataFrame, teams: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join team name and country. Unmatched teams get nulls, and duplicate keys in ``teams`` duplicate rows."""
    return join_dimension(
        df,
        teams.withColumnRenamed("team_id", "team"),
        ["team"],
        hot=hot_keys,
        match_nulls=True,
    )


def team_form(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = MATCHES_SINCE,
    n: int = FORM_MATCHES,
    run_time: TimeLike | None = None,
) -> DataFrame:
    """Return average goals over the previous ``n`` matches and cumulative goal difference per team and match.

    The output is sorted by date. Duplicates, unplayed fixtures and invalid scores are retained;
    ``match_validation`` reports them. Without match IDs, a team's matches with the same kick-off time
    get an arbitrary but deterministic order.
    """
    matches_df = MATCHES.read(spark, location)
    if "match_id" not in matches_df.columns:
        matches_df = matches_df.withColumn("match_id", xxhash64(*matches_df.columns))
    team_matches = unpivot_matches(
        matches.select_matches_since(matches_df, since)
    ).drop("opponent")
    hot_keys = find_hot_keys(team_matches, ["team"])
    labelled = with_team_labels(
        matches.with_team_form(team_matches, n, hot=hot_keys),
        TEAMS.read(spark, location),
        hot_keys,
    )
    return sort_globally(labelled, *matches.SIDE_ORDER).select(
        "match_date",
        "team",
        "team_name",
        "country",
        "goals",
        "conceded",
        col("avg_goals").alias(f"avg_goals_{n}"),
        "cum_goal_diff",
        run_timestamp(run_time).alias("createddatetime"),
    )


def season_standings(
    spark: SparkSession, location: str, *, since: TimeLike = MATCHES_SINCE
) -> DataFrame:
    """Rank teams per season and country by points, goal difference, then goals. Tied teams share a rank."""
    team_stats = (
        unpivot_matches(read_played_matches(spark, location, since))
        .groupBy(season("match_date").alias("season"), "team")
        .agg(
            count("*").alias("played"),
            count_if(goal_difference() > 0).alias("won"),
            count_if(goal_difference() == 0).alias("drawn"),
            count_if(goal_difference() < 0).alias("lost"),
            F.sum("goals").alias("goals"),
            F.sum("conceded").alias("conceded"),
        )
        .withColumn("points", POINTS_PER_WIN * col("won") + col("drawn"))
        .join(_read_team_label(spark, location, "country"), "team", "left")
    )
    rank_columns = [col("points"), goal_difference(), col("goals")]
    return (
        Histories.of(
            materialize_if_large(team_stats),
            ["season", "country"],
            [column.desc() for column in rank_columns],
        )
        .add(place=rolling.rank_with_ties(*rank_columns))
        .rows()
        .withColumn("place", col("place").cast("int"))
        .select(
            "season",
            "team",
            "country",
            "played",
            "won",
            "drawn",
            "lost",
            "goals",
            "conceded",
            "points",
            "place",
        )
    )


def current_form_ranking(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = MATCHES_SINCE,
    n: int = FORM_MATCHES,
    top_n: int = 50,
) -> DataFrame:
    """Return the top teams by goal difference, then goals scored, over their last ``n`` matches."""
    newest_first = [desc(name) for name in PLAY_ORDER]
    goal_diff_column = f"goal_diff_{n}"
    avg_goals_column = f"avg_goals_{n}"
    form = (
        top_per_group(
            unpivot_matches(read_played_matches(spark, location, since)),
            ["team"],
            newest_first,
            n,
        )
        .groupBy("team")
        .agg(
            count("*").alias("played"),
            F.sum(goal_difference()).alias(goal_diff_column),
            avg("goals").alias(avg_goals_column),
            F.max("match_date").alias("last_match_date"),
        )
        .filter(col("played") == n)
    )
    rank_order = [desc(goal_diff_column), desc(avg_goals_column), "team"]
    return (
        top_per_group(form.orderBy(*rank_order).limit(top_n), [], rank_order, top_n)
        .join(_read_team_label(spark, location, "team_name"), "team", "left")
        .select(
            "place",
            "team",
            "team_name",
            goal_diff_column,
            avg_goals_column,
            "last_match_date",
        )
    )


def match_form_comparison(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = MATCHES_SINCE,
    n: int = FORM_MATCHES,
) -> DataFrame:
    """Return every valid fixture, played or not, with both teams' pre-match form."""
    fixtures = (
        read_matches(spark, location, since)
        .filter(matches.is_valid_fixture())
        .distinct()
    )
    team_columns = ("team", "avg_goals", "goal_diff", "rest_days")
    return (
        matches.with_pre_match_form(fixtures, n)
        .select(
            "match_id",
            "match_date",
            *[f"{side}_{name}" for name in team_columns for side in ("home", "away")],
        )
        .withColumnsRenamed(
            {
                "home_avg_goals": f"home_avg_goals_{n}",
                "away_avg_goals": f"away_avg_goals_{n}",
            }
        )
    )


def head_to_head(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = MATCHES_SINCE,
    n_recent: int = 5,
) -> DataFrame:
    """Return each team pair's head-to-head record from the perspective of ``team_a``, which has the lower ID."""
    pair_matches = materialize_if_large(
        unpivot_matches(read_played_matches(spark, location, since))
        .filter(col("team") < col("opponent"))
        .select("team", "opponent", *PLAY_ORDER, goal_difference())
        .toDF("team_a", "team_b", *PLAY_ORDER, "margin")
    )
    pair_keys = ["team_a", "team_b"]
    margin = col("margin")
    pair_stats = pair_matches.groupBy(*pair_keys).agg(
        count("*").alias("meetings"),
        count_if(margin > 0).alias("wins_a"),
        count_if(margin == 0).alias("draws"),
        count_if(margin < 0).alias("wins_b"),
        F.sum(margin).alias("goal_diff_a"),
        F.max("match_date").alias("last_meeting"),
    )
    result_codes = array_join(
        transform("last_rows", lambda row: result_code(row["margin"])), ""
    )
    recent_matches = last_rows(
        pair_matches, pair_keys, PLAY_ORDER, ["margin"], n_recent
    )
    return pair_stats.join(
        recent_matches.select(*pair_keys, result_codes.alias("recent_results")),
        pair_keys,
    )


def team_streaks(
    spark: SparkSession, location: str, *, since: TimeLike = MATCHES_SINCE
) -> DataFrame:
    """Return each team's longest winning, unbeaten and scoring streaks, and its current streak."""
    team_matches = unpivot_matches(
        materialize_if_large(read_played_matches(spark, location, since))
    )
    results = team_matches.select(
        "team", *PLAY_ORDER, signum(goal_difference()).alias("result"), "goals"
    )
    is_unbeaten = col("result") >= 0
    has_scored = col("goals") > 0
    streaks = Histories.of(results, ["team"], PLAY_ORDER).add(
        run=rolling.run_lengths(
            result="result", unbeaten=is_unbeaten, scoring=has_scored
        ),
        number=col(POSITION),
    )
    streak_lengths = {
        "longest_winning": when(col("result") > 0, col("run.result")),
        "longest_unbeaten": when(is_unbeaten, col("run.unbeaten")),
        "longest_scoring": when(has_scored, col("run.scoring")),
    }
    return (
        streaks.rows()
        .groupBy("team")
        .agg(
            *[
                F.max(length.otherwise(0)).alias(name)
                for name, length in streak_lengths.items()
            ],
            result_code(max_by("result", "number")).alias("current_result"),
            max_by("run.result", "number").alias("current_run"),
        )
    )


def team_schedule_groups(
    spark: SparkSession, location: str, *, since: TimeLike = MATCHES_SINCE
) -> DataFrame:
    """Group teams into connected components of the match graph. Ratings are not comparable across groups."""
    team_columns = ("home_team", "away_team")
    edges = materialize_to_scratch(
        read_played_matches(spark, location, since)
        .groupBy(
            least(*team_columns).alias("team"),
            greatest(*team_columns).alias("opponent"),
        )
        .agg(count("*").alias("meetings"))
    )
    match_counts = edges.groupBy("team").agg(F.sum("meetings").alias("meetings"))
    components = connected_components(edges, "team", "opponent").withColumnRenamed(
        "node", "team"
    )
    members = materialize_to_scratch(components.join(match_counts, "team", "left"))
    groups = members.groupBy("component").agg(
        F.min("team").alias("group_id"),
        count("*").alias("group_teams"),
        F.sum("meetings").alias("group_matches"),
    )
    return join_dimension(members, groups, ["component"]).select(
        "team", "group_id", "group_teams", "group_matches"
    )


def _read_team_label(spark: SparkSession, location: str, column: str) -> DataFrame:
    """Read one label per team, deduplicating by the minimum value of ``column``."""
    return (
        TEAMS.read(spark, location)
        .groupBy(col("team_id").alias("team"))
        .agg(F.min(column).alias(column))
    )
