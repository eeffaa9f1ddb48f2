"""Streaming jobs on match results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    when,
)

from trendscore.functions.times import TimeLike
from trendscore.operators import matches
from trendscore.operators.ranking import last_rows
from trendscore.plans.inputs import MATCHES_SINCE
from trendscore.sources.arrivals import DEFAULT_BATCHES, deduplicate_batch
from trendscore.sources.store import TableStore
from trendscore.sources.tables import MATCHES
from trendscore.streaming.jobs import StreamJob


class CurrentFormJob(StreamJob):
    """Maintains each team's totals and last ``n`` matches in ``teams``. Both can be merged in any arrival order."""

    sources = (MATCHES,)

    def __init__(
        self,
        store: TableStore,
        since: TimeLike = MATCHES_SINCE,
        n: int = matches.FORM_MATCHES,
    ):
        super().__init__(store)
        self.since, self.n = since, n

    def prepare(self, results: DataFrame) -> DataFrame:
        return matches.select_matches_since(results, self.since, "loaded_at").filter(
            matches.has_valid_result()
        )

    def update(self, batch: DataFrame) -> None:
        team_matches = matches.unpivot_matches(
            deduplicate_batch(self.store, "matches", batch, "match_id", "loaded_at")
        )
        totals = team_matches.groupBy("team").agg(
            count("*").alias("n_matches"),
            F.sum(matches.goal_difference()).alias("cum_goal_diff"),
        )
        deltas = totals.join(
            last_rows(team_matches, ["team"], matches.PLAY_ORDER, ["goals"], self.n),
            "team",
        )
        stored = self.store.read(
            "teams", like=deltas, matching=totals.select("team")
        ).select(deltas.columns)
        newest_first = sort_array(flatten(collect_list("last_rows")), asc=False)
        teams = (
            stored.unionByName(deltas)
            .groupBy("team")
            .agg(
                F.sum("n_matches").alias("n_matches"),
                F.sum("cum_goal_diff").alias("cum_goal_diff"),
                F.slice(newest_first, 1, self.n).alias("last_rows"),
            )
        )
        recent_goals = aggregate(
            "last_rows.goals", lit(0.0), lambda acc, goals: acc + goals
        )
        form_cols = {
            "last_match_date": array_max("last_rows.match_date"),
            f"avg_goals_{self.n}": when(
                col("n_matches") >= self.n, recent_goals / self.n
            ),
        }
        self.store.upsert("teams", teams.withColumns(form_cols), ["team"])

    def result(self) -> DataFrame:
        teams = self.store.read("teams")
        return teams.select(
            "team",
            "n_matches",
            "last_match_date",
            f"avg_goals_{self.n}",
            "cum_goal_diff",
        )


def stream_team_form(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    **options,
) -> DataFrame:
    """Compute each team's form going into its next match from the stream of results. See ``CurrentFormJob``."""
    return CurrentFormJob(TableStore(spark, folder), **options).replay(
        location, batches
    )
