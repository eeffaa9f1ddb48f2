"""Streaming jobs on the stores' daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, struct

from trendscore.functions.times import TimeLike
from trendscore.operators import indicators
from trendscore.operators.histories import Histories
from trendscore.operators.skew import join_dimension, materialize_if_large
from trendscore.plans.inputs import STORES, SUMMARY_SINCE
from trendscore.sources.arrivals import DEFAULT_BATCHES
from trendscore.sources.scratch import materialize_to_scratch
from trendscore.sources.store import TableStore
from trendscore.sources.tables import STORE_SUMMARY
from trendscore.streaming.jobs import StreamJob

_RSI_STATE_SCHEMA = "struct<n_rows:bigint,gains:double,losses:double,idle:bigint>"


class StoreRsiJob(StreamJob):
    """Maintains each store's latest RSI and its underlying weighted sums in ``strength``.

    If all of a store's new totals are dated after its last one, it is updated incrementally from those sums.
    Only a store with a late-arriving total is recomputed from its rows in ``totals``.
    """

    sources = (STORE_SUMMARY,)

    def __init__(
        self,
        store: TableStore,
        since: TimeLike = SUMMARY_SINCE,
        period: int = indicators.RSI_PERIOD,
    ):
        super().__init__(store)
        self.since, self.period = since, period

    def prepare(self, totals: DataFrame) -> DataFrame:
        return STORES.series.since(totals, self.since)

    def update(self, batch: DataFrame) -> None:
        new_rows = self.store.append("totals", batch, sort_by=STORES.series.key)
        if self.store.has("strength"):
            rows = materialize_if_large(self._with_lead_in(new_rows))
        else:
            rows = new_rows.withColumn("so_far", lit(None).cast(_RSI_STATE_SCHEMA))
        newest_first = Histories.of(rows, ["storeid"], [desc("saledate")])
        moves = indicators.with_final_moves(
            newest_first, "marketvalue", self.period, resumed="so_far"
        )
        rsi_state = moves.groupBy("storeid").agg(
            F.sum(coalesce("so_far.n_rows", lit(1))).alias("n_rows"),
            F.max("saledate").alias("last_saledate"),
            max_by("marketvalue", "saledate").alias("last_total"),
            *indicators.final_move_sums(),
        )
        rsi = indicators.final_rsi("n_rows", self.period)
        self.store.upsert("strength", rsi_state.withColumn("rsi", rsi), ["storeid"])

    def result(self) -> DataFrame:
        return self.store.read("strength").select(
            "storeid", "n_rows", "last_saledate", "rsi"
        )

    def _with_lead_in(self, new_rows: DataFrame) -> DataFrame:
        """Return each store's new rows and previous row with its ``so_far`` state, or all its rows if any is late."""
        first_new_dates = new_rows.groupBy("storeid").agg(
            F.min("saledate").alias("first_new")
        )
        rsi_state = self.store.read(
            "strength", matching=new_rows.select("storeid")
        ).join(first_new_dates, "storeid")
        is_in_order = col("last_saledate") < col("first_new")
        seed_rows = rsi_state.filter(is_in_order).select(
            "storeid",
            col("last_saledate").alias("saledate"),
            col("last_total").alias("marketvalue"),
            struct("n_rows", "gains", "losses", "idle").alias("so_far"),
        )
        late_keys = materialize_to_scratch(
            rsi_state.filter(~is_in_order).select("storeid")
        )
        rows = join_dimension(new_rows, late_keys, ["storeid"], "anti").unionByName(
            self.store.read("totals", matching=late_keys)
        )
        return seed_rows.unionByName(rows, allowMissingColumns=True)


def stream_store_rsi(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    **options
) -> DataFrame:
    """Compute each store's latest RSI from the stream of daily totals, including late ones. See ``StoreRsiJob``."""
    return StoreRsiJob(TableStore(spark, folder), **options).replay(location, batches)
