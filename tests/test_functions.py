from datetime import date, datetime

import numpy as np
from pyspark.sql.functions import array, col, lit

from trendscore.functions import arithmetic, times
from trendscore.functions.arrays import with_counts_below


def evaluate_expression(spark, expression, dtype, inputs):
    return [
        row[0]
        for row in spark.createDataFrame([(x,) for x in inputs], f"x {dtype}")
        .select(expression)
        .collect()
    ]


def test_round_percent_matches_numpy_for_every_rank(spark):
    ranks = np.arange(2, 1001) / 2 / 500
    assert evaluate_expression(
        spark, arithmetic.round_percent("x"), "double", ranks.tolist()
    ) == list(ranks.round(2) * 100)


def test_division_by_zero_returns_null(spark):
    deviation = arithmetic.relative_deviation(lit(3), "x")
    assert evaluate_expression(spark, deviation, "int", [0, None, 2, -3]) == [
        None,
        None,
        0.5,
        -2.0,
    ]


def test_change_splits_into_direction_gain_and_loss(spark):
    components = array(
        arithmetic.direction("x"), arithmetic.gain("x"), arithmetic.loss("x")
    )
    assert evaluate_expression(spark, components, "int", [4, -3, 0, None]) == [
        [1, 4, 0],
        [-1, 0, 3],
        [0, 0, 0],
        [None, 0, 0],
    ]


def test_row_mean_skips_nulls(spark):
    mean = arithmetic.row_mean(col("x")[index] for index in range(3))
    assert evaluate_expression(
        spark, mean, "array<double>", [[10.0, None, 15.0], [None] * 3]
    ) == [12.5, None]


def test_time_functions_ignore_dst_gap(spark):
    dst_gap_time = datetime(2015, 10, 18, 0, 40, 5)
    timestamps = array(
        times.hour_start("x"), col("x") + times.hours(24), times.moment(dst_gap_time)
    )
    assert evaluate_expression(spark, timestamps, "timestamp_ntz", [dst_gap_time]) == [
        [datetime(2015, 10, 18), datetime(2015, 10, 19, 0, 40, 5), dst_gap_time]
    ]


def test_season_starts_in_july(spark):
    assert evaluate_expression(
        spark, times.season("x"), "date", [date(2021, 6, 30), date(2021, 7, 1)]
    ) == [2020, 2021]


def test_counts_below_match_linear_search(spark):
    for entries in ([5], [1, 3, 3, 3, 7, 9], list(range(8))):
        result_df = with_counts_below(
            spark.range(-1, 11), lit(entries), len(entries), below=col("id")
        )
        assert result_df.collect() == [
            (x, sum(entry < x for entry in entries)) for x in range(-1, 11)
        ]
