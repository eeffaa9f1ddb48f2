"""Streaming jobs on product and dish sales.

Each ``stream_*`` function replays the warehouse table through its job, storing the tables under
``folder``. To stream live files instead, instantiate the job and call ``start``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    inline,
    least,
    lit,
    to_date,
    when,
)

from trendscore.functions.arithmetic import safe_divide
from trendscore.functions.times import (
    TimeLike,
    hours,
    moment,
    to_naive_timestamp,
    utc_day,
    utc_midnight,
    week_start,
)
from trendscore.operators import rolling
from trendscore.operators.histories import Histories
from trendscore.operators.indicators import HIGH_LOW_ROWS
from trendscore.operators.ranking import last_rows
from trendscore.operators.restatement import apply_deltas
from trendscore.operators.score import DEFAULT_WINDOWS, ScoreWindows
from trendscore.operators.skew import join_dimension, materialize_if_large
from trendscore.plans.inputs import (
    RESTAURANT,
    STORES,
    SUMMARY_SINCE,
    SUPERMARKET,
    BusinessConfig,
)
from trendscore.plans.refresh import rescore_if_changed, update_scores
from trendscore.sources.arrivals import (
    DEFAULT_BATCHES,
    REDELIVERY_HOURS,
    deduplicate_batch,
)
from trendscore.sources.scratch import materialize_to_scratch
from trendscore.sources.store import TableStore
from trendscore.sources.tables import (
    DISH_SALES,
    MONEY_SUM,
    PRODUCT_SALES,
    STORE_SUMMARY,
)
from trendscore.streaming.jobs import CLOSED, StreamJob


class StoreDailyTotalsJob(StreamJob):
    """Maintains ``totals`` per store and day. A sale loaded over ``late_hours`` after its date goes to ``too_late``."""

    sources = (PRODUCT_SALES,)
    disorder_hours = REDELIVERY_HOURS

    def __init__(self, store: TableStore, late_hours: int = 168):
        super().__init__(store)
        self.late_hours = late_hours

    def prepare(self, sales: DataFrame) -> DataFrame:
        return sales.filter(STORES.panel.is_usable)

    def update(self, batch: DataFrame) -> None:
        batch = deduplicate_batch(
            self.store, "sales", batch, "saleid", "loadedat", REDELIVERY_HOURS
        )
        is_too_late = col("loadedat") > col("saledate") + hours(self.late_hours)
        self.store.append("too_late", batch.filter(is_too_late))
        key = ["storeid", "sale_day"]
        deltas = materialize_if_large(
            batch.filter(~is_too_late)
            .groupBy("storeid", to_date("saledate").alias("sale_day"))
            .agg(count("*").alias("n_sales"), F.sum("revenue").alias("revenue"))
        )
        stored = self.store.read("totals", like=deltas, matching=deltas.select(key))
        self.store.upsert("totals", apply_deltas(stored, deltas, key), key)

    def result(self) -> DataFrame:
        return self.store.read("totals")


class NewHighAlertsJob(StreamJob):
    """Appends to ``alerts`` each sale outside the revenue range of its product's previous ``n`` sales in load order.

    Those sales are stored in ``recent``, so the state is bounded to ``n`` amounts per product.
    """

    sources = (PRODUCT_SALES,)
    disorder_hours = 0
    order = ("loadedat", "saleid")

    def __init__(self, store: TableStore, n: int = HIGH_LOW_ROWS):
        super().__init__(store)
        self.n = n

    def prepare(self, sales: DataFrame) -> DataFrame:
        valid_sales = sales.filter(col("productid").isNotNull() & (col("revenue") > 0))
        return valid_sales.select("saleid", "productid", "loadedat", "revenue")

    def update(self, batch: DataFrame) -> None:
        batch = deduplicate_batch(
            self.store, "sales", batch, "saleid", "loadedat", REDELIVERY_HOURS
        )
        sales = batch.withColumn("is_new", lit(True))
        if self.store.has("recent"):
            recent = self.store.read(
                "recent", matching=batch.select("productid").distinct()
            )
            lookback_rows = materialize_to_scratch(
                recent.select("productid", inline("last_rows"))
            )
            sales = sales.unionByName(lookback_rows.withColumn("is_new", lit(False)))
        prior_extremes = rolling.extremes("revenue", self.n, prior=True)
        with_extremes = Histories.of(sales, ["productid"], self.order).add(
            prior=prior_extremes
        )
        is_high = col("revenue") > col("prior.high")
        is_low = col("revenue") < col("prior.low")
        alert = when(is_high, "high").otherwise("low").alias("alert")
        previous_extreme = (
            when(is_high, col("prior.high"))
            .otherwise(col("prior.low"))
            .alias("previous_extreme")
        )
        breakouts = with_extremes.rows().filter(col("is_new") & (is_high | is_low))
        self.store.append(
            "alerts", breakouts.select(*batch.columns, alert, previous_extreme)
        )
        self.store.upsert(
            "recent",
            last_rows(sales, ["productid"], self.order, ["revenue"], self.n),
            ["productid"],
        )

    def result(self) -> DataFrame:
        return self.store.read("alerts")


class HealthScoresJob(StreamJob):
    """Maintains the ``scores`` of a business from its streamed detail rows and a static summary."""

    def __init__(
        self,
        store: TableStore,
        business: BusinessConfig,
        summary: DataFrame,
        windows: ScoreWindows = DEFAULT_WINDOWS,
    ):
        super().__init__(store)
        self.sources = (business.detail_table,)
        self.business = business
        self.summary = summary
        self.windows = windows

    def update(self, batch: DataFrame) -> None:
        update_scores(self.store, batch, self.business, self.summary, self.windows)

    def result(self) -> DataFrame:
        return self.store.read("scores")


class SlidingActivityJob(StreamJob):
    """Maintains each dish's sales per sliding window of ``weeks`` weeks in ``windows``. A window starts every Monday.

    Sales loaded over ``late_hours`` after their date are dropped, so on a stream in load order a
    watermark can close old windows. A sale dated after its load time would advance the watermark past sales that
    are still valid. It is therefore windowed by its load date and shifted by ``weeks_ahead`` afterwards.
    """

    sources = (DISH_SALES,)
    disorder_hours = 0

    def __init__(self, store: TableStore, weeks: int = 4, late_hours: int = 720):
        super().__init__(store)
        self.weeks, self.late_hours = weeks, late_hours

    def prepare(self, sales: DataFrame) -> DataFrame:
        is_on_time = col("loadedat") <= col("saledate") + hours(self.late_hours)
        capped_date = least("saledate", "loadedat")
        weeks_ahead = (
            datediff(week_start("saledate"), week_start(capped_date)) / 7
        ).cast("int")
        # Windows are aligned to 1970-01-01 in UTC, a Thursday, which is four days before a Monday.
        window = F.window("event_time", f"{self.weeks} weeks", "1 week", "4 days")
        return (
            sales.filter(RESTAURANT.panel.is_usable & is_on_time)
            .withColumns(
                {"event_time": utc_midnight(capped_date), "weeks_ahead": weeks_ahead}
            )
            .withWatermark("event_time", f"{self.late_hours + 24} hours")
            .groupBy("dishid", window, "weeks_ahead")
            .agg(
                count("*").alias("n_sales"),
                F.sum("revenue").alias("revenue"),
                F.max("revenue").alias("best_sale"),
            )
        )

    def update(self, batch: DataFrame) -> None:
        window_start = to_naive_timestamp(
            date_add(utc_day("window.start"), 7 * col("weeks_ahead"))
        )
        windows = batch.withColumn("window_start", window_start).drop("window")
        self.store.upsert("windows", windows, ["dishid", "window_start", "weeks_ahead"])

    def result(self) -> DataFrame:
        return (
            self.store.read("windows")
            .groupBy("dishid", "window_start")
            .agg(
                F.sum("n_sales").alias("n_sales"),
                F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                F.max("best_sale").alias("best_sale"),
            )
        )


class SalesSummaryJoinJob(StreamJob):
    """Appends each sale to ``shares`` once its store's total for that date arrives or the wait times out.

    Both streams are in load order but advance independently. Sales are buffered in ``waiting`` and totals in
    ``totals`` only until the other stream has advanced ``wait_hours`` past them. When the streams end,
    ``close`` flushes the buffered sales, which a stream-stream outer join would hold indefinitely.
    """

    sources = (PRODUCT_SALES, STORE_SUMMARY)
    disorder_hours = 0
    key = ("storeid", "saledate")

    def __init__(
        self, store: TableStore, since: TimeLike = SUMMARY_SINCE, wait_hours: int = 168
    ):
        super().__init__(store)
        self.since, self.wait_hours = since, wait_hours

    def prepare(self, sales: DataFrame, totals: DataFrame) -> DataFrame:
        is_in_range = col("saledate") >= moment(self.since)
        sales = sales.filter(STORES.panel.is_usable & is_in_range).drop("productid")
        totals = totals.filter(is_in_range).withColumnRenamed(
            "loadedat", "total_loadedat"
        )
        return sales.unionByName(totals, allowMissingColumns=True)

    def update(self, batch: DataFrame) -> None:
        max_load_times = batch.agg(
            *[F.max(name).alias(name) for name in ("loadedat", "total_loadedat")]
        ).first()
        self.store.notes.update(
            {name: str(time) for name, time in max_load_times.asDict().items() if time}
        )
        sales = batch.filter(col("saleid").isNotNull()).drop(
            "marketvalue", "total_loadedat"
        )
        sales = deduplicate_batch(
            self.store, "sales", sales, "saleid", "loadedat", REDELIVERY_HOURS
        )
        totals = batch.filter(col("saleid").isNull()).select(
            *self.key, "marketvalue", "total_loadedat"
        )
        sales = sales.unionByName(self.store.read("waiting", like=sales))
        totals = totals.unionByName(self.store.read("totals", like=totals))
        can_match = self._within_reach("loadedat", of="total_loadedat")
        self._publish(
            join_dimension(sales, totals, self.key).filter(
                col("total_loadedat").isNotNull() | ~can_match
            )
        )
        self.store.replace(
            "waiting", join_dimension(sales.filter(can_match), totals, self.key, "anti")
        )
        self.store.replace(
            "totals", totals.filter(self._within_reach("total_loadedat", of="loadedat"))
        )

    def close(self) -> None:
        """Flush the buffered sales as unmatched. Call this only after both streams have ended."""
        buffered_sales = self.store.read("waiting")
        with self.store.batch(f"close-{self.store.batch_count}"):
            self.store.notes[CLOSED] = "yes"
            self._publish(
                buffered_sales.unionByName(
                    self.store.read("totals").limit(0), allowMissingColumns=True
                )
            )
            self.store.replace("waiting", buffered_sales.limit(0))

    def result(self) -> DataFrame:
        return self.store.read("shares")

    def _within_reach(self, load_time_col: str, of: str) -> Column:
        """Return whether the stream with load time column ``of`` can still deliver a match for a row."""
        return col(load_time_col) + hours(self.wait_hours) >= moment(
            self.store.notes.get(of, datetime.min)
        )

    def _publish(self, finalized_sales: DataFrame) -> None:
        is_on_time = F.abs(col("loadedat") - col("total_loadedat")) <= hours(
            self.wait_hours
        )
        total = when(is_on_time, col("marketvalue"))
        shares = finalized_sales.select(
            "saleid",
            *self.key,
            "revenue",
            coalesce(is_on_time, lit(False)).alias("is_matched"),
            total.alias("marketvalue"),
            when(total > 0, safe_divide("revenue", total)).alias("revenue_share"),
        )
        self.store.append("shares", shares)


def stream_store_daily_totals(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    **options,
) -> DataFrame:
    """Aggregate sales and revenue per store and day from the stream of product sales. See ``StoreDailyTotalsJob``."""
    return StoreDailyTotalsJob(TableStore(spark, folder), **options).replay(
        location, batches
    )


def stream_new_high_alerts(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    **options,
) -> DataFrame:
    """Return the sales that set a new high or low for their product on arrival. See ``NewHighAlertsJob``."""
    return NewHighAlertsJob(TableStore(spark, folder), **options).replay(
        location, batches
    )


def stream_supermarket_score(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    since: TimeLike = SUMMARY_SINCE,
    **options,
) -> DataFrame:
    """Compute the supermarket chain's health score from the stream of product sales. See ``HealthScoresJob``."""
    summary = SUPERMARKET.summary(spark, location, since)
    job = HealthScoresJob(TableStore(spark, folder), SUPERMARKET, summary, **options)
    initial_batch_count = job.store.batch_count
    job.replay(location, batches)
    if job.store.batch_count == initial_batch_count:
        rescore_if_changed(job.store, SUPERMARKET, summary, job.windows)
    return job.result()


def stream_sliding_activity(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    **options,
) -> DataFrame:
    """Aggregate each dish's sales over sliding four-week windows. See ``SlidingActivityJob``."""
    return SlidingActivityJob(TableStore(spark, folder), **options).replay(
        location, batches
    )


def stream_sales_summary_join(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    streams_end: bool = True,
    **options,
) -> DataFrame:
    """Compute each sale's share of its store's booked total. Pass ``streams_end=False`` if later runs add rows."""
    job = SalesSummaryJoinJob(TableStore(spark, folder), **options)
    job.replay(location, batches)
    if streams_end:
        job.close()
    return job.result()
