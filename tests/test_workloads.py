"""Bounds on the rows read and shuffled by the hot-key path and by an incremental refresh batch."""

import pytest
from pyspark.sql.functions import col, expr

from tests.support import RUN_TIME_COLUMNS, assert_same_rows
from tests.workload import logged_workload
from trendscore.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_rows
from trendscore.plans import health, products, refresh
from trendscore.plans.inputs import RESTAURANT
from trendscore.sources import tables
from trendscore.sources.scratch import materialize_to_scratch
from trendscore.sources.store import TableStore

ENTITIES, DAYS = 200, 1000
HISTORY_ROWS = ENTITIES * DAYS


def cast_to_table_schema(rows, table):
    return rows.select(
        [
            rows[index].cast(dtype).alias(name)
            for index, (name, dtype) in enumerate(table.columns.items())
        ]
    )


def dish_sales(rows):
    return cast_to_table_schema(
        rows.selectExpr("id", "entity", "dated", "1 + id % 7", "dated AS loaded"),
        tables.DISH_SALES,
    )


def matches(rows):
    columns = [
        "id",
        "dated",
        "entity",
        f"entity + {ENTITIES}",
        "id % 3",
        "id % 4",
        "dated AS loaded",
    ]
    return cast_to_table_schema(rows.selectExpr(*columns), tables.MATCHES)


def take_sales(store, rows):
    refresh.update_detail_counts(store, dish_sales(rows), RESTAURANT.panel, [20])


def take_matches(store, rows):
    refresh.update_form(store, matches(rows))


@pytest.mark.parametrize("job", [health.supermarket_health, products.ewm_mean])
def test_hot_key_path_scans_sales_twice_and_returns_the_same_rows(
    spark, setting, small, tmp_path, job
):
    sales_count = tables.PRODUCT_SALES.read(spark, small).count()
    expected = job(spark, small).drop(*RUN_TIME_COLUMNS).collect()
    setting(HOT_KEY_ROWS_SETTING, 2000)
    with logged_workload(spark, tmp_path) as workload:
        actual = job(spark, small).drop(*RUN_TIME_COLUMNS).collect()
    assert_same_rows(actual, expected)
    assert 2 * sales_count < workload.read < 3 * sales_count


@pytest.mark.parametrize(
    ("is_hot", "set_aside"),
    [("id % 3 = 0", True), ("id % 5 = 0 OR id >= 20000", False)],
)
def test_finds_all_hot_key_rows_regardless_of_position(
    spark, setting, is_hot, set_aside
):
    setting(HOT_KEY_ROWS_SETTING, 2000)
    hot_key = "NULL" if set_aside else "IF(id < 20000, -1, -2)"
    rows = materialize_to_scratch(
        spark.range(30_000, numPartitions=1).selectExpr(
            "id", f"IF({is_hot}, {hot_key}, id) AS k"
        )
    )
    hot_keys, candidates_df = find_hot_rows(rows, ["k"])
    assert_same_rows(
        candidates_df.filter(hot_keys.holds(["k"])).collect(),
        rows.filter(is_hot).collect(),
    )
    assert (candidates_df.count() < 15_000) == set_aside


@pytest.mark.parametrize("update", [take_sales, take_matches])
def test_single_row_update_reads_and_shuffles_a_fraction_of_history(
    spark, tmp_path, update
):
    store = TableStore(spark, str(tmp_path / "store"))

    def run_batch(start, end, day):
        event_time = expr(f"timestampadd(DAY, int({day}), TIMESTAMP_NTZ '2021-01-01')")
        rows = spark.range(start, end).withColumns(
            {"entity": col("id") % ENTITIES, "dated": event_time}
        )
        with logged_workload(spark, tmp_path) as workload, store.batch(f"from {start}"):
            update(store, rows)
        return workload

    assert run_batch(0, HISTORY_ROWS, f"id DIV {ENTITIES}").shuffled >= HISTORY_ROWS
    in_order_workload = run_batch(HISTORY_ROWS, HISTORY_ROWS + 1, DAYS)
    late_workload = run_batch(HISTORY_ROWS + 1, HISTORY_ROWS + 2, DAYS - 100)
    assert (
        in_order_workload.read < HISTORY_ROWS / 20
        and in_order_workload.shuffled < 2 * DAYS
    )
    assert late_workload.read < HISTORY_ROWS / 10 and late_workload.shuffled < 4 * DAYS
