"""Jobs that load, merge, export and publish tables.

Each job writes its tables under ``folder``, then reads them back and returns the result. Reuse the same
folder to resume an interrupted run or to load incrementally.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when, year

from trendscore.functions.times import TimeLike, run_timestamp
from trendscore.operators.numbering import sort_with_row_numbers
from trendscore.operators.ranking import get_latest_versions
from trendscore.operators.score import SCORE_COLUMN
from trendscore.plans.health import scores
from trendscore.plans.inputs import BUSINESSES, SUPERMARKET, BusinessConfig
from trendscore.plans.products import SALE_COLUMNS
from trendscore.sources import dish_feed
from trendscore.sources.files import Folder
from trendscore.sources.scratch import create_scratch_folder, materialize_to_scratch
from trendscore.sources.store import TableStore
from trendscore.sources.tables import DISH_FEED, STAGED_TREATMENTS, TREATMENT_FACTS


def all_health_scores_publish(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    businesses: Sequence[BusinessConfig] = BUSINESSES,
    run_time: TimeLike | None = None,
    **options,
) -> DataFrame:
    """Publish nightly scores for every business to the ``scores`` folder, partitioned by ``source_table``.

    All inputs are validated before anything is written. Each business's partition is then replaced in
    full. If the previous run is incomplete, it resumes with its original run timestamp and processes only
    the pending businesses; otherwise a new run starts. ``options`` are passed to ``health.scores``.
    """
    for business in businesses:
        business.detail_table.read(spark, location, strict=True)
        business.summary_table.read(spark, location, strict=True)
    store = TableStore(spark, folder)
    target = Folder(spark, f"{store.folder}/scores")

    def get_pending_businesses(run_ts: str) -> list[BusinessConfig]:
        return [
            business
            for business in businesses
            if store.notes.get(business.summary_table.name) != run_ts
        ]

    run_ts = store.notes.get("run_time")
    if run_ts is None or not get_pending_businesses(run_ts):
        run_ts = str(
            spark.range(1, numPartitions=1).select(run_timestamp(run_time)).first()[0]
        )
    columns = ("score_date", SCORE_COLUMN, "total", "createddatetime")
    for business in get_pending_businesses(run_ts):
        table_name = business.summary_table.name
        series = business.series
        with store.batch(f"{run_ts} {table_name}"):
            store.notes.update({"run_time": run_ts, table_name: run_ts})
            scored = scores(spark, business, location, **options).select(
                series.time, SCORE_COLUMN, series.total, run_timestamp(run_ts)
            )
            target.swap_in(scored.toDF(*columns), f"source_table={table_name}")
    return spark.read.parquet(target.path).select("source_table", *columns)


def dish_feed_load(
    spark: SparkSession, location: str, *, folder: str | None = None
) -> DataFrame:
    """Load the dish exports and return every line with its load status. See ``load_dish_lines``."""
    store = TableStore(spark, folder)
    load_dish_lines(store, DISH_FEED.read(spark, location, strict=True))
    loaded = store.read("dish_sales").select(
        "line_id", lit("ok").alias("status"), *dish_feed.FIELDS
    )
    return loaded.unionByName(
        store.read("quarantine").select("line_id", "status"), allowMissingColumns=True
    )


def load_dish_lines(store: TableStore, lines: DataFrame) -> None:
    """Append valid lines to ``dish_sales``, partitioned by year, and the rest to ``quarantine`` with their raw text.

    The load is idempotent on ``line_id``, so a file can be safely reloaded, even after new lines are appended.
    """
    with store.batch(f"load-{uuid4().hex}"):
        for table in filter(store.has, ("dish_sales", "quarantine")):
            lines = lines.join(store.read(table).select("line_id"), "line_id", "anti")
        parsed = materialize_to_scratch(dish_feed.parse_lines(lines))
        is_valid = col("status") == "ok"
        sales = parsed.filter(is_valid).select(
            "line_id", *dish_feed.FIELDS, year("saledate").alias("sale_year")
        )
        store.append("dish_sales", sales, partition_by=["sale_year"])
        store.append(
            "quarantine",
            parsed.filter(~is_valid).select(
                "line_id", "file_name", "line_text", "status"
            ),
        )


def treatment_fact_merge(
    spark: SparkSession, location: str, *, folder: str | None = None
) -> DataFrame:
    """Merge staged treatments into a stored copy of the fact table, creating the copy on the first run.

    Returns the table with each row's ``merge_action`` for this merge. See ``merge_treatments``.
    """
    store = TableStore(spark, folder)
    if not store.has("treatments"):
        with store.batch("copy"):
            merge_defaults = {"merge_action": lit("kept"), "merge_number": lit(0)}
            store.upsert(
                "treatments",
                TREATMENT_FACTS.read(spark, location).withColumns(merge_defaults),
                ["treatment_id"],
            )
    return merge_treatments(store, STAGED_TREATMENTS.read(spark, location))


def merge_treatments(store: TableStore, staged: DataFrame) -> DataFrame:
    """Upsert the latest staged version of each treatment, unless the existing row is at least as recent."""
    latest = get_latest_versions(
        staged.toDF(*TREATMENT_FACTS.columns), ["treatment_id"], "loaded_at"
    )
    existing = store.read("treatments").select(
        "treatment_id", col("loaded_at").alias("held_since")
    )
    action = when(isnull("held_since"), "inserted").when(
        col("loaded_at") > col("held_since"), "updated"
    )
    merge_number = store.batch_count
    changes = latest.join(existing, "treatment_id", "left").select(
        *TREATMENT_FACTS.columns,
        action.alias("merge_action"),
        lit(merge_number).alias("merge_number"),
    )
    with store.batch(f"merge-{merge_number}"):
        store.upsert(
            "treatments", changes.dropna(subset="merge_action"), ["treatment_id"]
        )
    current_action = when(
        col("merge_number") == merge_number, col("merge_action")
    ).otherwise("kept")
    return store.read("treatments").select(
        *TREATMENT_FACTS.columns, current_action.alias("merge_action")
    )


def product_history_export(
    spark: SparkSession, location: str, *, folder: str | None = None
) -> DataFrame:
    """Export valid product sales to the ``history`` folder, sorted by product and date, with row numbers.

    Each file holds a contiguous range of rows. Every run replaces the entire folder.
    """
    target = Folder(spark, folder or create_scratch_folder(spark, "export"))
    sales = SUPERMARKET.details(spark, location)
    panel = SUPERMARKET.panel
    numbered = sort_with_row_numbers(
        sales, panel.entity, panel.order, "row_position", "product_position"
    )
    target.swap_in(
        numbered.select("row_position", "product_position", *SALE_COLUMNS), "history"
    )
    return spark.read.parquet(f"{target.path}/history")
