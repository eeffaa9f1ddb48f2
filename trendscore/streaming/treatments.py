"""Streaming jobs for hospital treatment data. Rows may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    size,
    struct,
    to_date,
    when,
)

from trendscore.functions.times import epoch_day, hours
from trendscore.operators import tallies
from trendscore.operators.indicators import BREADTH_ROWS
from trendscore.operators.ranking import get_latest_versions
from trendscore.operators.restatement import apply_deltas
from trendscore.operators.skew import materialize_if_large
from trendscore.plans.inputs import HOSPITAL, HOSPITAL_FACTS
from trendscore.plans.refresh import update_detail_counts
from trendscore.sources.arrivals import DEFAULT_BATCHES
from trendscore.sources.store import TableStore
from trendscore.sources.tables import MONEY_SUM, STAGED_TREATMENTS, TREATMENT_FACTS
from trendscore.streaming.jobs import StreamJob


class BreadthJob(StreamJob):
    """Maintain per-date direction counts in ``tallies``. A late-arriving row also corrects the next row."""

    sources = (TREATMENT_FACTS,)

    def __init__(self, store: TableStore, n: int = BREADTH_ROWS):
        super().__init__(store)
        self.n = n

    def update(self, batch_df: DataFrame) -> None:
        update_detail_counts(self.store, batch_df, HOSPITAL_FACTS.panel, baselines=[])

    def result(self) -> DataFrame:
        breadth_df = tallies.breadth_index(
            self.store.read("tallies"), HOSPITAL_FACTS.panel, self.n
        ).rows()
        count_renames = {
            direction: f"num_{direction}" for direction in tallies.DIRECTIONS
        }
        return breadth_df.withColumnsRenamed(
            {**count_renames, "net": "net_change", "breadth": "breadth_index"}
        )


class CorrectedCostsJob(StreamJob):
    """Maintain daily charged costs in ``days`` and each treatment's current contribution in ``versions``.

    A newer version retracts the previous version's contribution. Invalid versions contribute nothing.
    """

    sources = (STAGED_TREATMENTS,)

    def prepare(self, treatments_df: DataFrame) -> DataFrame:
        cost = when(HOSPITAL.panel.is_usable, col("treatmentcost"))
        return treatments_df.select(
            "treatmentid",
            "loadedat",
            to_date("treatmentdate").alias("day"),
            cost.alias("cost"),
        )

    def update(self, batch_df: DataFrame) -> None:
        key_cols = ["treatmentid"]
        stored_df = self.store.read(
            "versions", like=batch_df, matching=batch_df.select(key_cols)
        ).select(batch_df.columns)
        stored_df = stored_df.toDF(
            *key_cols, "replaced_loadedat", "replaced_day", "replaced_cost"
        )
        is_newer = coalesce(col("loadedat") > col("replaced_loadedat"), lit(True))
        updates_df = (
            get_latest_versions(batch_df, key_cols, "loadedat")
            .join(stored_df, key_cols, "left")
            .filter(is_newer)
        )
        signed_entries = [
            struct(
                col(day_col).alias("treatment_day"),
                lit(sign).alias("sign"),
                col(cost_col).alias("cost"),
            )
            for day_col, cost_col, sign in (
                ("day", "cost", 1),
                ("replaced_day", "replaced_cost", -1),
            )
        ]
        deltas_df = (
            self.store.upsert("versions", updates_df, key_cols)
            .select(inline(array(*signed_entries)))
            .dropna()
            .select(
                "treatment_day",
                col("sign").cast("bigint").alias("n_treatments"),
                (col("sign") * col("cost")).cast(MONEY_SUM).alias("charged_cost"),
            )
        )
        daily_totals_df = apply_deltas(
            self.store.read("days", like=deltas_df), deltas_df, ["treatment_day"]
        )
        self.store.replace("days", daily_totals_df.filter(col("n_treatments") > 0))

    def result(self) -> DataFrame:
        return self.store.read("days")


class CareEpisodesJob(StreamJob):
    """Sessionize each patient's treatments into ``episodes``, allowing gaps of at most ``gap_days``.

    Episodes are merged as intervals, so individual treatments need not be stored. New treatments are
    pre-aggregated by patient and ``gap_days``-wide time bucket, since treatments in one bucket always
    belong to the same episode. This leaves only a few partial episodes per year, even for high-volume patients.
    """

    sources = (TREATMENT_FACTS,)

    def __init__(self, store: TableStore, gap_days: int = 30):
        super().__init__(store)
        self.gap_days = gap_days

    def prepare(self, treatments_df: DataFrame) -> DataFrame:
        treatment = struct(*HOSPITAL_FACTS.panel.order, "treatment_cost")
        return HOSPITAL_FACTS.panel.usable(treatments_df).select(
            "patient_id",
            floor(epoch_day("treatment_date") / self.gap_days).alias("period"),
            treatment.alias("first"),
            treatment.alias("last"),
            lit(1).alias("n_treatments"),
            col("treatment_cost").alias("episode_cost"),
        )

    def update(self, batch_df: DataFrame) -> None:
        agg_exprs = [
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_treatments").alias("n_treatments"),
            F.sum("episode_cost").cast(MONEY_SUM).alias("episode_cost"),
        ]
        intervals_df = materialize_if_large(
            batch_df.groupBy("patient_id", "period").agg(*agg_exprs).drop("period")
        )
        intervals_df = intervals_df.withColumn(
            "episode_start", lit(None).cast("timestamp_ntz")
        )
        stored_df = self.store.read(
            "episodes", like=intervals_df, matching=intervals_df.select("patient_id")
        )
        intervals_df = intervals_df.unionByName(stored_df).withColumnRenamed(
            "episode_start", "stored_start"
        )

        patient_window = Window.partitionBy("patient_id").orderBy("first")
        interval_start = col("first.treatment_date")
        max_prev_end = F.max("last.treatment_date").over(
            patient_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_episode_start = coalesce(
            interval_start > max_prev_end + hours(24 * self.gap_days), lit(True)
        )
        key_cols = ["patient_id", "episode_start"]
        updates_df = materialize_if_large(
            intervals_df.withColumn("opens", is_episode_start)
            .withColumn(
                "episode_start",
                F.max(when(col("opens"), interval_start)).over(patient_window),
            )
            .groupBy(*key_cols)
            .agg(
                *agg_exprs,
                collect_list("stored_start").alias("absorbed"),
                count("*").alias("pieces"),
            )
            .filter(col("pieces") > size("absorbed"))
        )
        stale_starts = explode(array_remove("absorbed", col("episode_start"))).alias(
            "episode_start"
        )
        self.store.upsert(
            "episodes",
            updates_df.drop("absorbed", "pieces"),
            key_cols,
            updates_df.select("patient_id", stale_starts),
        )

    def result(self) -> DataFrame:
        return self.store.read("episodes").select(
            "patient_id",
            "episode_start",
            col("last.treatment_date").alias("episode_end"),
            "n_treatments",
            "episode_cost",
            (col("last.treatment_cost") - col("first.treatment_cost")).alias(
                "cost_change"
            ),
        )


def stream_breadth(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    **options,
) -> DataFrame:
    """Compute the hospital's breadth index from the treatment stream. See ``BreadthJob``."""
    return BreadthJob(TableStore(spark, folder), **options).replay(location, batches)


def stream_corrected_costs(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Compute daily charged treatment counts and costs from a stream with corrections. See ``CorrectedCostsJob``."""
    return CorrectedCostsJob(TableStore(spark, folder)).replay(location, batches)


def stream_care_episodes(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    **options,
) -> DataFrame:
    """Compute each patient's care episodes and their costs from the treatment stream. See ``CareEpisodesJob``."""
    return CareEpisodesJob(TableStore(spark, folder), **options).replay(
        location, batches
    )
