"""Compare window measures with pandas and hand-computed results, with and without hot-key splitting."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import to_money
from trendscore.operators import indicators, percentiles, rolling
from trendscore.operators.histories import POSITION, Histories
from trendscore.operators.skew import HOT_KEY_ROWS_SETTING
from trendscore.sources.scratch import materialize_to_scratch


def evaluate_measure(spark, values, measure, dtype="double"):
    df = spark.createDataFrame(list(enumerate(values)), f"t int, x {dtype}")
    return [
        row.y
        for row in sorted(
            Histories.of(df, [], ["t"]).add(y=measure).rows().select("t", "y").collect()
        )
    ]


def pandas_rsi(x):
    change = x.diff().fillna(0)
    avg_gain, avg_abs_change = (
        series.ewm(alpha=1 / 4, min_periods=4).mean()
        for series in (change.clip(lower=0), change.abs())
    )
    return 100 * avg_gain / avg_abs_change


def pandas_volatility(x):
    return (x.ffill() / x.ffill().shift() - 1).rolling(6).std()


def pandas_runs(x):
    state = x.fillna(-1)
    return state.groupby((state != state.shift()).cumsum()).cumcount() + 1


def sliding_measures():
    cases = {
        "change": (rolling.change("x"), lambda x: x.diff()),
        "ahead": (rolling.lagged("x", -3), lambda x: x.shift(-3)),
        "std_prime": (rolling.std("x", 7), lambda x: x.rolling(7).std()),
        "std_prior": (
            rolling.std("x", 12, prior=True),
            lambda x: x.shift().rolling(12).std(),
        ),
        "momentum": (
            indicators.momentum("x", 9),
            lambda x: x / x.rolling(9).mean() - 1,
        ),
        "double_sum": (
            rolling.total("as_double", 12, prior=True),
            lambda x: x.shift().rolling(12).sum(),
        ),
        "rank": (percentiles.pct_rank("x", 10), lambda x: x.rolling(10).rank(pct=True)),
    }
    for n in (1, 18):
        high = rolling.extremes("x", n, prior=True).then(
            lambda extremes: extremes["high"]
        )
        low = rolling.extremes("x", n).then(lambda extremes: extremes["low"])
        cases[f"high_{n}"] = high, lambda x, n=n: x.shift().rolling(n).max()
        cases[f"low_{n}"] = low, lambda x, n=n: x.rolling(n).min()
        cases[f"mean_{n}"] = (
            rolling.mean("x", n, prior=True),
            lambda x, n=n: x.shift().rolling(n).mean(),
        )
    return cases


def running_measures():
    return {
        "running": (rolling.running_sum("x"), lambda x: x.cumsum()),
        "volatility": (indicators.volatility("x", 6), pandas_volatility),
        "ewm": (
            rolling.ewm_mean("x", 2, min_observations=3),
            lambda x: x.ewm(alpha=0.5, min_periods=3).mean(),
        ),
        "rsi": (indicators.rsi("x", 4), pandas_rsi),
        "run": (
            rolling.run_lengths(same="x").then(lambda run: run["same"]),
            pandas_runs,
        ),
    }


@pytest.mark.parametrize("measures", [sliding_measures, running_measures])
def test_measures_match_pandas(spark, setting, layout, measures):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(3)
    keys = rng.choice([0, 1, 2, 3, 4], 2000, p=[0.2, 0.77, 0.02, 0.009, 0.001])
    pandas_df = pd.DataFrame(
        {
            "k": keys,
            "x": np.where(
                rng.random(2000) < 0.02, np.nan, rng.integers(1, 9, 2000) / 4
            ),
        }
    )
    records = [
        (k or None, t, None if np.isnan(x) else to_money(x))
        for t, k, x in pandas_df.sample(frac=1).itertuples()
    ]
    df = spark.createDataFrame(records, "k int, t int, x decimal(18,2)").selectExpr(
        "*", "double(x) AS as_double"
    )
    histories = Histories.of(materialize_to_scratch(df), ["k"], ["t"])
    assert len(histories.parts) == (2 if layout == "sliced" else 1)
    for name, (measure, reference_fn) in measures().items():
        actual = (
            histories.add(y=measure)
            .rows()
            .select("t", col("y").cast("double"))
            .toPandas()
            .sort_values("t")
        )
        np.testing.assert_allclose(
            actual.y,
            pandas_df.groupby("k").x.transform(reference_fn),
            atol=1e-7,
            err_msg=name,
        )


def test_running_sum_returns_null_for_null_input_then_resumes(spark):
    assert evaluate_measure(
        spark, [10, None, 15, 0, 5], rolling.running_sum("x"), "int"
    ) == [10, None, 25, 25, 30]


def test_pct_change_forward_fills_and_avoids_division_by_zero(spark):
    assert evaluate_measure(
        spark, [10, None, 15, 0, 5], rolling.pct_change("x"), "int"
    ) == [None, 0, 0.5, -1, None]


def test_pct_rank_averages_ties_and_is_null_when_window_contains_null(spark):
    ranks = evaluate_measure(
        spark, [3, 1, 3, 3, 2, None, 5, 6, 7, 4], percentiles.pct_rank("x", 4), "int"
    )
    assert ranks == [None] * 3 + [0.75, 0.5] + [None] * 4 + [0.25]


def test_pct_rank_preserves_decimal_precision(spark):
    amounts = [to_money("9999999999999999.99"), to_money("9999999999999999.98")]
    assert evaluate_measure(
        spark, amounts, percentiles.pct_rank("x", 2), "decimal(18,2)"
    ) == [None, 0.5]


@pytest.mark.parametrize("amount", ["0.10", "9999999999999999.99"])
def test_above_prior_mean_is_false_when_amount_equals_mean(spark, amount):
    actual = evaluate_measure(
        spark,
        [to_money(amount)] * 21,
        rolling.above_prior_mean("x", 20),
        "decimal(18,2)",
    )
    assert actual == [None] * 20 + [False]


def test_std_is_zero_for_constant_window_after_large_values(spark):
    assert (
        evaluate_measure(spark, [1e15, -3e14] + [0.1] * 50, rolling.std("x", 50))[-1]
        == 0
    )


@pytest.mark.parametrize(
    ("values", "last"),
    [
        ([10] * 12 + [12, 11], 65),
        (range(14), 100),
        (range(14, 0, -1), 0),
        ([7] * 14, None),
    ],
)
def test_rsi_starts_on_row_fourteen(spark, values, last):
    assert evaluate_measure(spark, values, indicators.rsi("x"), "int") == [
        None
    ] * 13 + [pytest.approx(last)]


def test_rsi_is_stable_when_weights_underflow_in_long_constant_run(spark, layout):
    rsi_values = evaluate_measure(
        spark, [10] * 12 + [12] + [11] * 15_000 + [10], indicators.rsi("x"), "int"
    )
    assert rsi_values[13:-1] == pytest.approx([65] * 15_000)
    assert rsi_values[-1] == pytest.approx(0)


def test_add_among_skips_rows_not_matching_predicate(spark, layout):
    df = spark.range(400).withColumn("x", col("id") * 2)
    predicate = when(col("id") != 5, col("id").isin(3, 4, 390))
    histories = (
        Histories.of(df, [], ["id"])
        .add_among(predicate, step=rolling.change("x"))
        .add(nth=col(POSITION))
    )
    actual = histories.rows().collect()
    assert {row.id: row.step for row in actual if row.step is not None} == {
        4: 2,
        390: 772,
    }
    assert sorted((row.id, row.nth) for row in actual) == [
        (index, index + 1) for index in range(400)
    ]


def test_duplicate_rows_are_spread_across_partitions_with_correct_running_sum(
    spark, setting
):
    setting(HOT_KEY_ROWS_SETTING, 100)
    duplicates_df = spark.range(0, 20_000, numPartitions=8).select(
        *[(col("id") * 0 + 1).alias(name) for name in "ktx"]
    )
    running_sum_df = (
        Histories.of(duplicates_df, ["k"], ["t"]).add(y=rolling.running_sum("x")).rows()
    )
    actual = running_sum_df.select("y", spark_partition_id().alias("task")).toPandas()
    assert sorted(actual.y) == list(range(1, 20_001))
    assert actual.task.value_counts().max() < 20_000 / 4


def test_rejects_zero_window_size(spark):
    for make_measure in (
        rolling.total,
        rolling.std,
        rolling.extremes,
        percentiles.pct_rank,
    ):
        with pytest.raises(ValueError, match="at least"):
            evaluate_measure(spark, [1.0], make_measure("x", 0))
