"""Revenue forecasting models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    get,
    log,
    percentile,
    sequence,
    tanh,
    to_date,
    weekday,
    when,
)

from trendscore.functions.arithmetic import above_mean, safe_divide
from trendscore.functions.times import TimeLike, moment
from trendscore.models.logistic import predict_class_probabilities
from trendscore.operators import rolling
from trendscore.operators.histories import POSITION, Histories
from trendscore.operators.indicators import BASELINE_ROWS
from trendscore.plans.inputs import RESTAURANT
from trendscore.plans.products import aggregate_daily_revenue
from trendscore.sources.scratch import materialize_to_scratch
from trendscore.sources.tables import STORE_SUMMARY

WEEKDAYS = 7

# Spark's percentile takes weights as integer frequencies. This is the newest row's weight; the minimum is 1.
_FULL_WEIGHT = 10**9


def store_revenue_forecast(
    spark: SparkSession,
    location: str,
    *,
    origin: TimeLike = "2018-06-03",
    days: int = 28,
    baseline_rows: int = BASELINE_ROWS,
    pattern_half_life: float = 13 * WEEKDAYS,
    level_half_life: float = 2 * WEEKDAYS,
) -> DataFrame:
    """Forecast each active store's revenue for ``days`` days from ``origin``, with its recent mean as a baseline.

    A store is active if it has a baseline and had revenue in the ``days`` days before the origin. The forecast
    is the weekly seasonality (median total per weekday) times the level (median ratio of actual to seasonal
    totals). Both medians cover the full history, with exponentially decaying weights and half-lives measured
    in rows. Unlike means, they are robust to outliers such as tripled or stuck totals.
    """
    start_date = to_date(moment(origin))
    train_df = STORE_SUMMARY.read(spark, location).filter(
        col("saledate") < moment(origin)
    )
    history_df = train_df.filter(col("marketvalue") > 0)
    totals_df = history_df.select(
        "storeid", "saledate", col("marketvalue").cast("double").alias("total")
    )
    ranked_df = (
        Histories.of(totals_df, ["storeid"], [desc("saledate")])
        .add(age=col(POSITION))
        .rows()
    )
    seasonal_df = ranked_df.withColumn("weekday", weekday("saledate")).withColumn(
        "usual",
        _decay_weighted_median(col("total"), pattern_half_life).over(
            Window.partitionBy("storeid", "weekday")
        ),
    )
    stores_df = seasonal_df.groupBy("storeid").agg(
        count("*").alias("n_rows"),
        F.max("saledate").alias("last_date"),
        avg(when(col("age") <= baseline_rows, col("total"))).alias("baseline"),
        _decay_weighted_median(col("total") / col("usual"), level_half_life).alias(
            "level"
        ),
        array(
            *[
                F.max(when(col("weekday") == day, col("usual")))
                for day in range(WEEKDAYS)
            ]
        ).alias("pattern"),
    )
    forecast = coalesce(
        get("pattern", weekday("sale_day")) * col("level"), col("baseline")
    )
    return (
        stores_df.filter(
            (col("n_rows") >= baseline_rows)
            & (to_date("last_date") >= date_sub(start_date, days))
        )
        .withColumn(
            "sale_day", explode(sequence(start_date, date_add(start_date, days - 1)))
        )
        .select("storeid", "sale_day", "baseline", forecast.alias("forecast"))
    )


def _decay_weighted_median(value: Column, half_life: float) -> Column:
    frequency = floor(_FULL_WEIGHT * F.pow(0.5, col("age") / half_life)) + 1
    return percentile(value, 0.5, frequency)


def dish_uptrend_model(
    spark: SparkSession,
    location: str,
    *,
    holdout: TimeLike = "2018-01-01",
    n: int = BASELINE_ROWS,
) -> DataFrame:
    """Predict the probability that a dish's daily revenue exceeds the mean of its previous ``n`` selling days.

    A logistic regression trains on the days before ``holdout`` and predicts the rest. Its features are the
    weekday and the revenue of the last one, three and seven selling days relative to that mean. The
    predicted day's revenue is excluded to avoid target leakage.
    """
    window_sizes = {f"last_{size}": size for size in (1, 3, 7)}
    histories = Histories.bounded(
        aggregate_daily_revenue(spark, RESTAURANT, location), ["dishid"], ["sale_day"]
    ).add(sums=rolling.totals("day_revenue", [n, *window_sizes.values()], prior=True))
    baseline_sum = col("sums")[0]
    # Bound the log ratios with tanh so that a data entry error cannot dominate the fit.
    trend_features = [
        tanh(log(safe_divide(col("sums")[index], baseline_sum) * n / size)).alias(name)
        for index, (name, size) in enumerate(window_sizes.items(), 1)
    ]
    is_uptrend = above_mean("day_revenue", baseline_sum, n).alias("is_uptrend")
    examples_df = materialize_to_scratch(
        histories.rows()
        .select("dishid", "sale_day", is_uptrend, *trend_features)
        .dropna(subset="is_uptrend")
    )
    features = [
        *map(col, window_sizes),
        *[weekday("sale_day") == day for day in range(WEEKDAYS)],
    ]
    is_train = col("sale_day") < to_date(moment(holdout))
    forecast_df = predict_class_probabilities(
        examples_df.filter(is_train),
        examples_df.filter(~is_train),
        features,
        col("is_uptrend"),
        2,
    )
    return forecast_df.select(
        "dishid", "sale_day", "is_uptrend", col("chances")[1].alias("p_uptrend")
    )
