"""Technical indicators computed over one value column of a history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from trendscore.functions.arithmetic import gain, loss, safe_divide, relative_deviation
from trendscore.operators import rolling
from trendscore.operators.histories import POSITION, Histories, Measure

# Standard window lengths, in rows.
TREND_ROWS = 125
VOLATILITY_ROWS = 50
SMOOTHING_ROWS = 125
ACTIVITY_ROWS = 50
BREADTH_ROWS = 25
BASELINE_ROWS = 20
HIGH_LOW_ROWS = 250
RSI_PERIOD = 14
RANK_ROWS = 500


def momentum(value: str, n: int = TREND_ROWS) -> Measure:
    """Return the relative deviation from the ``n``-row mean; exactly 0 for a constant monetary amount."""
    return rolling.total(value, n).then(
        lambda rolling_sum: relative_deviation(col(value) * n, rolling_sum)
    )


def volatility(value: str, n: int = VOLATILITY_ROWS) -> Measure:
    """Return the sample standard deviation of the last ``n`` fractional changes."""
    return rolling.std("_tmp_growth", n).given(_tmp_growth=rolling.pct_change(value))


def relative_volatility(
    value: str, n: int = VOLATILITY_ROWS, smoothing_rows: int = SMOOTHING_ROWS
) -> Measure:
    """Return the relative deviation of volatility from its rolling mean over ``smoothing_rows`` rows."""
    return momentum("_tmp_volatility", smoothing_rows).given(
        _tmp_volatility=volatility(value, n)
    )


def high_low_distance(value: str, n: int = HIGH_LOW_ROWS) -> Measure:
    """Return a struct comparing the value with the extremes of the previous ``n`` rows.

    It holds ``prior_max`` and ``prior_min``, and the relative deviations from them, ``high`` and ``low``.
    """
    return rolling.extremes(value, n, prior=True).then(
        lambda prior: struct(
            prior["high"].alias("prior_max"),
            prior["low"].alias("prior_min"),
            relative_deviation(value, prior["high"]).alias("high"),
            relative_deviation(value, prior["low"]).alias("low"),
        )
    )


def rsi(value: str, period: int = RSI_PERIOD) -> Measure:
    """Return the relative strength index (RSI): weighted gains as a percentage of weighted absolute changes.

    A change ``i`` rows back has weight ``(1 - 1 / period)^i``; a change from or to null counts as no change.
    The index is null before row ``period`` and until the first non-zero change.
    """
    gain_ratio = rolling.ewm_ratio(
        gain("_tmp_move"), F.abs("_tmp_move"), 1 - 1 / period
    )
    change = rolling.change(value).then(lambda delta: delta.cast("double"))
    return gain_ratio.given(_tmp_move=change).then(
        lambda ratio: when(col(POSITION) >= period, 100 * ratio)
    )


def with_final_moves(
    histories_desc: Histories,
    value: str,
    period: int = RSI_PERIOD,
    resumed: str | None = None,
) -> DataFrame:
    """Add each row's ``gain``, ``loss``, ``age`` in rows and ``weight`` in its history's final RSI.

    ``histories_desc`` must be ordered newest first. When only the final RSI is needed, a weighted sum of these
    columns is much cheaper than computing ``rsi`` on every row. Weights decay from the latest non-zero change,
    so trailing unchanged (``idle``) rows cannot make them underflow. A row whose ``resumed`` struct column
    holds earlier ``final_move_sums`` summarizes the history up to that row.
    """
    defaults = {"gains": gain("_move"), "losses": loss("_move"), "idle": lit(0)}
    gains, losses, idle = (
        coalesce(col(resumed)[name], default) if resumed else default
        for name, default in defaults.items()
    )
    with_ages = histories_desc.add(
        _move=rolling.lagged(value, -1).then(lambda previous: col(value) - previous),
        gain=gains,
        loss=losses,
        age=col(POSITION) - 1,
        _move_age=when(
            col("gain") + col("loss") > 0, (col("age") + idle).cast("bigint")
        ),
        _moves=rolling.running_sum(isnotnull("_move_age").cast("int")),
    ).accumulate(latest={"idle": when(col("_moves") == 1, col("_move_age"))})
    weight = F.pow(lit(1 - 1 / period), col("_move_age") - col("idle"))
    return (
        with_ages.rows()
        .withColumn("weight", weight)
        .drop("_move", "_move_age", "_moves")
    )


def final_move_sums() -> Sequence[Column]:
    """Return ``gains``, ``losses`` and ``idle`` aggregates for ``with_final_moves``; null if the value never changed."""
    weighted_sums = [
        F.sum(col(input_col) * col("weight")).alias(name)
        for input_col, name in (("gain", "gains"), ("loss", "losses"))
    ]
    return [*weighted_sums, F.max("idle").alias("idle")]


def final_rsi(row_count_col: str, period: int = RSI_PERIOD) -> Column:
    """Compute the RSI from ``final_move_sums`` and the history's row count."""
    return when(
        col(row_count_col) >= period,
        100 * safe_divide("gains", col("gains") + col("losses")),
    )
