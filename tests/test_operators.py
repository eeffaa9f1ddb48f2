import operator
import random
from datetime import date, timedelta
from fractions import Fraction
from statistics import mean, stdev, variance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, connect_duckdb, day, warehouse
from trendscore.operators.calendar import MergeableAggregate, aggregate_trailing_days
from trendscore.operators.graph import connected_components
from trendscore.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    join_dimension,
)
from trendscore.plans.inputs_sql import PRODUCT_SALES
from trendscore.plans.products import clipped_revenue_baseline
from trendscore.sources import tables


def make_skewed_df(spark, num_rows=30_000):
    """Build a DataFrame where a third of the rows have key 7, a third have null keys and the rest have unique keys."""
    bucket = col("id") % 3
    return spark.range(num_rows).withColumn(
        "k", when(bucket == 0, 7).when(bucket == 1, col("id"))
    )


def test_find_hot_keys_flags_only_keys_above_per_task_threshold(spark, setting):
    setting(HOT_KEY_ROWS_SETTING, 1000)
    df = make_skewed_df(spark)
    hot_keys = find_hot_keys(df, ["k"])
    assert {
        row.k
        for row in df.filter(hot_keys.holds(["k"])).select("k").distinct().collect()
    } == {7, None}
    assert not find_hot_keys(df, ["id"])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, setting, how):
    setting(HOT_KEY_ROWS_SETTING, 10)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = make_skewed_df(spark, 600)
    dim_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "k int, label string"
    )
    assert_same_rows(
        join_dimension(fact_df, dim_df, ["k"], how).collect(),
        fact_df.join(dim_df, "k", how).collect(),
    )


def test_join_dimension_spreads_hot_key_across_partitions_without_broadcast(
    spark, setting
):
    setting(HOT_KEY_ROWS_SETTING, 100)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = join_dimension(
        make_skewed_df(spark), spark.range(100).toDF("k"), ["k"]
    ).withColumn("task", spark_partition_id())
    assert joined_df.filter("k = 7").select("task").distinct().count() >= 4


@pytest.mark.parametrize("prior", [False, True])
def test_aggregate_trailing_days_matches_brute_force(spark, prior):
    rng = random.Random(5)
    daily_values = {
        date(1969, 11, 1) + timedelta(offset): rng.randint(1, 99)
        for offset in rng.sample(range(150), 50)
    }
    df = spark.createDataFrame(list(daily_values.items()), "day date, x int")
    actual_df = aggregate_trailing_days(
        df,
        [],
        "day",
        7,
        prior=prior,
        added=MergeableAggregate("x", F.sum, operator.add),
    )
    windows = {
        end: [
            x
            for row_date, x in daily_values.items()
            if prior <= (end - row_date).days < 7 + prior
        ]
        for end in daily_values
    }
    assert_same_rows(
        actual_df.collect(),
        [
            (end, daily_values[end], sum(values) or None)
            for end, values in windows.items()
        ],
    )


def test_connected_components_handles_long_chains_across_partitions(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    rng = random.Random(2)
    nodes = rng.sample(range(-(2**61), 2**61), 1500)
    chains = [nodes[:1400], nodes[1400:1498], nodes[1498:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (nodes[0], nodes[0])
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "u bigint, v bigint"), "u", "v"
    )
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in members) == sorted(map(sorted, chains))


def reference_clipped_moments(amounts):
    retained, iterations = [Fraction(amount) for amount in amounts], 0
    while len(retained) > 1:
        sample_mean, max_squared_deviation = mean(retained), 9 * variance(retained)
        inliers = [
            amount
            for amount in retained
            if (amount - sample_mean) ** 2 <= max_squared_deviation
        ]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(amounts),
        len(retained),
        iterations,
        float(mean(retained)),
        stdev(retained) if len(retained) > 1 else None,
    )


def assert_clipping_matches_reference(spark, location):
    product_amounts = (
        connect_duckdb(location)
        .sql(f"SELECT productid, list(revenue) FROM {PRODUCT_SALES} GROUP BY ALL")
        .fetchall()
    )
    actual = clipped_revenue_baseline(spark, location).collect()
    assert_same_rows(
        actual,
        [
            (product, *reference_clipped_moments(amounts))
            for product, amounts in product_amounts
        ],
    )
    return {row.productid: row for row in actual}


def test_clipping_on_sample_tables(spark, tiny):
    assert any(
        row.rounds for row in assert_clipping_matches_reference(spark, tiny).values()
    )


def test_clipping_on_boundary_and_extreme_amounts(spark, layout, tmp_path):
    product_amounts = {
        1: [5],
        2: [0.1] * 30,
        3: [0.3] * 17 + [0.2, 0.4],
        4: [*range(1, 300), 2000, 10**6, 10**12, "9999999999999999.99", None, -4],
        5: [1] * 50 + [4**power for power in range(1, 15)],
    }
    sales = [
        (0, 1, product, day(0), amount, day(1))
        for product, amounts in product_amounts.items()
        for amount in amounts
    ]
    sales_with_ids = [(index, *sale[1:]) for index, sale in enumerate(sales)]
    actual = assert_clipping_matches_reference(
        spark, warehouse(tmp_path, {tables.PRODUCT_SALES: sales_with_ids})
    )
    assert [actual[product].rounds for product in (1, 2, 3, 4)] == [0, 0, 0, 4]
