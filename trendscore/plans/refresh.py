"""Incremental refresh of stored reports, with support for arbitrarily late-arriving data.

Each run processes the rows that its ``TableStore`` has not ingested yet, regardless of load time, so the same
call handles the initial load, the nightly update and resuming after an interruption.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from trendscore.functions.times import TimeLike
from trendscore.operators import matches
from trendscore.operators.panels import PanelSpec
from trendscore.operators.restatement import (
    PRECEDING_ROWS_COLUMN,
    apply_deltas,
    find_affected_rows,
    find_changed_rows,
    compute_count_deltas,
)
from trendscore.operators.score import (
    SCORE_COLUMN,
    DEFAULT_WINDOWS,
    ScoreWindows,
    compute_score_from_counts,
)
from trendscore.operators.tallies import aggregate_detail_counts
from trendscore.plans.inputs import (
    MATCHES_SINCE,
    RESTAURANT,
    SUMMARY_SINCE,
    BusinessConfig,
)
from trendscore.sources.arrivals import (
    DEFAULT_BATCHES,
    deduplicate_batch,
    split_load_time_range,
    is_loaded_within,
    find_unprocessed_rows,
)
from trendscore.sources.scratch import materialize_to_scratch
from trendscore.sources.store import TableStore
from trendscore.sources.tables import MATCHES, Table
from trendscore.sources.tails import HistoryTailCache

BatchUpdateFn = Callable[[TableStore, DataFrame], None]


def apply_batch_once(
    store: TableStore, batch_id: str, update_fn: BatchUpdateFn, batch: DataFrame
) -> None:
    """Run and commit ``update_fn(store, batch)``, unless ``batch_id`` is already committed."""
    if batch_id not in store.batches:
        with store.batch(batch_id):
            update_fn(store, batch)


def process_pending_rows(
    store: TableStore,
    table: Table,
    location: str,
    update_fn: BatchUpdateFn,
    batches: int = DEFAULT_BATCHES,
) -> int:
    """Process rows not yet recorded in ``taken``, in up to ``batches`` batches. Return the number of batches."""
    pending_rows = table.read(store.spark, location)
    is_first_run = not store.has("taken")
    if not is_first_run:
        pending_rows = find_unprocessed_rows(
            pending_rows, store.read("taken"), table.identity, table.loaded
        )
    # The first run processes a batch even if the input is empty, so that the tables are created.
    load_ranges = split_load_time_range(pending_rows.select(table.loaded), batches) or (
        [None] if is_first_run else []
    )
    for load_range in load_ranges:
        batch = pending_rows.filter(is_loaded_within(table.loaded, load_range))
        with store.batch(f"load-{store.batch_count}"):
            update_fn(store, batch)
            store.append("taken", batch.select(*table.identity, table.loaded))
    return len(load_ranges)


def restaurant_health_refresh(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    since: TimeLike = SUMMARY_SINCE,
    windows: ScoreWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Incrementally refresh the stored restaurant scores from the dish sales and the summary, and return them."""
    store = TableStore(spark, folder)
    summary = RESTAURANT.summary(spark, location, since)
    update_fn = partial(
        update_scores, business=RESTAURANT, summary=summary, windows=windows
    )
    if not process_pending_rows(
        store, RESTAURANT.detail_table, location, update_fn, batches
    ):
        rescore_if_changed(store, RESTAURANT, summary, windows)
    return store.read("scores")


def update_detail_counts(
    store: TableStore, batch: DataFrame, panel: PanelSpec, baselines: Sequence[int]
) -> DataFrame:
    """Append a batch's valid rows to ``details``, then update and return the per-date counts in ``tallies``."""
    new_rows = panel.usable(batch)
    tail_cache = HistoryTailCache(
        store, "details", panel.keys, panel.order, max(baselines, default=1)
    )
    stored_rows = tail_cache.context(new_rows) if store.has("details") else None
    new_rows = store.append("details", new_rows, sort_by=panel.keys)
    if stored_rows is None:
        tail_cache.update(new_rows)
        return store.replace(
            "tallies", aggregate_detail_counts(new_rows, panel, baselines)
        )
    tail_cache.update(stored_rows.unionByName(new_rows))
    deltas = compute_count_deltas(stored_rows, new_rows, panel, baselines)
    return store.replace(
        "tallies", apply_deltas(store.read("tallies"), deltas, [*panel.by, panel.time])
    )


def update_scores(
    store: TableStore,
    batch: DataFrame,
    business: BusinessConfig,
    summary: DataFrame,
    windows: ScoreWindows = DEFAULT_WINDOWS,
) -> None:
    """Ingest a batch of detail rows and upsert new or changed ``scores``.

    A late-arriving row can change ranks hundreds of dates later, so all dates are rescored. This needs only
    the aggregated counts, one row per date.
    """
    update_detail_counts(store, batch, business.panel, [windows.baseline])
    changed_scores, deleted_keys = _compute_score_changes(
        store, business, summary, windows
    )
    store.upsert("scores", changed_scores, business.series.key, deleted_keys)


def rescore_if_changed(
    store: TableStore,
    business: BusinessConfig,
    summary: DataFrame,
    windows: ScoreWindows,
) -> None:
    """Update scores for summary rows that were inserted, updated or deleted without any new detail rows."""
    changed_scores, deleted_keys = _compute_score_changes(
        store, business, summary, windows
    )
    changed_scores = materialize_to_scratch(changed_scores)
    if not (changed_scores.isEmpty() and deleted_keys.isEmpty()):
        with store.batch(f"summary-{store.batch_count}"):
            store.upsert("scores", changed_scores, business.series.key, deleted_keys)


def _compute_score_changes(
    store: TableStore,
    business: BusinessConfig,
    summary: DataFrame,
    windows: ScoreWindows,
) -> tuple[DataFrame, DataFrame]:
    """Rescore from the stored counts. Return the new or changed scores and the keys deleted from the summary."""
    series = business.series
    new_scores = compute_score_from_counts(
        store.read("tallies"), business.panel, summary, series, windows
    ).select(*series.key, col(SCORE_COLUMN).alias(business.score_name), series.total)
    if not store.has("scores"):
        return new_scores, summary.select(series.key).limit(0)
    stored_scores = store.read("scores")
    return find_changed_rows(new_scores, stored_scores), stored_scores.select(
        series.key
    ).join(summary, series.key, "anti")


def team_form_refresh(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    since: TimeLike = MATCHES_SINCE,
    n: int = matches.FORM_MATCHES,
) -> DataFrame:
    """Incrementally refresh and return the stored team form. Matches are deduplicated by ``match_id``."""
    store = TableStore(spark, folder)
    process_pending_rows(
        store, MATCHES, location, partial(update_form, since=since, n=n), batches
    )
    return store.read("form").select(
        "match_id",
        matches.side_label().alias("side"),
        "match_date",
        "team",
        "goals",
        "conceded",
        col("avg_goals").alias(f"avg_goals_{n}"),
        "cum_goal_diff",
    )


def update_form(
    store: TableStore,
    batch: DataFrame,
    since: TimeLike = MATCHES_SINCE,
    n: int = matches.FORM_MATCHES,
) -> None:
    """Ingest a batch of matches and upsert their per-team rows into ``form``, along with any later rows they change."""
    new_matches = deduplicate_batch(
        store,
        "matches",
        matches.select_matches_since(batch, since, "loaded_at"),
        "match_id",
        "loaded_at",
    )
    new_rows = matches.unpivot_matches(new_matches).drop("opponent")
    side_key = ["match_id", "is_away"]
    tail_cache = HistoryTailCache(store, "form", ["team"], matches.SIDE_ORDER, n)
    if not store.has("form"):
        tail_cache.update(
            store.upsert(
                "form", matches.with_team_form(new_rows, n), ["team", *side_key]
            )
        )
        return
    stored_rows = tail_cache.context(new_rows)
    form_metrics = struct("avg_goals", "balance")
    affected_rows = find_affected_rows(
        stored_rows, new_rows, ["team"], matches.SIDE_ORDER, n
    )
    affected_rows = affected_rows.select(
        *new_rows.columns, PRECEDING_ROWS_COLUMN, form_metrics.alias("was")
    )
    team_rows = affected_rows.unionByName(
        new_rows.withColumn(PRECEDING_ROWS_COLUMN, lit(0)), allowMissingColumns=True
    )
    # Seed the running goal difference with the stored balance of the last row before the change.
    rows_before_change = col(PRECEDING_ROWS_COLUMN)
    goal_diff = when(rows_before_change == 0, matches.goal_difference()).when(
        rows_before_change == 1, col("was.balance")
    )
    recomputed_rows = matches.with_team_form(team_rows, n, difference=goal_diff)
    changed_rows = recomputed_rows.filter(
        (rows_before_change == 0) & ~form_metrics.eqNullSafe(col("was"))
    )
    changed_rows = store.upsert(
        "form", changed_rows.select(stored_rows.columns), ["team", *side_key]
    )
    tail_cache.update(
        changed_rows.unionByName(
            stored_rows.join(changed_rows.select(side_key), side_key, "anti")
        )
    )
