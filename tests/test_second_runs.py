"""Incremental runs must ingest all rows added since the previous run and read only the stored history they need."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    to_money,
    get_reference_sql,
    warehouse,
)
from trendscore.jobs import all_jobs
from trendscore.operators.tallies import aggregate_detail_counts
from trendscore.plans import refresh
from trendscore.plans.inputs import RESTAURANT
from trendscore.sources import tables
from trendscore.sources.store import TableStore

INCREMENTAL_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if name.startswith("stream_") or name.endswith("_refresh")
}


@pytest.fixture(scope="module")
def second_runs(request, spark, odd, tmp_path_factory):
    """Run each selected job twice: first without every seventh row (regardless of load time), then on all rows."""
    partial_tables = {
        table: [row for i, row in enumerate(rows) if i % 7]
        for table, rows in make_edge_case_tables().items()
    }
    partial_warehouse = warehouse(tmp_path_factory.mktemp("thinned"), partial_tables)

    def run_twice(job, store_dir):
        job(spark, partial_warehouse, folder=store_dir, batches=1)
        return assert_matches_sql(
            job(spark, odd, folder=store_dir, batches=1), get_reference_sql(job), odd
        )

    selected_tests = [
        test
        for test in request.session.items
        if test.function is test_backdated_rows_are_taken_in
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_twice, INCREMENTAL_JOBS[name], str(tmp_path_factory.mktemp(name))
            )
            for name in job_names
        }


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_backdated_rows_are_taken_in(second_runs, name):
    assert second_runs[name].result()


def test_summary_changes_are_scored_without_new_details(spark, tmp_path):
    sales_rows = [(1, 1, day(0), 5, day(1))]
    for summary_rows in (
        [(day(0), 1), (day(1), 2), (day(2), 3)],
        [(day(0), 1), (day(2), 9), (day(3), 4)],
    ):
        location = warehouse(
            tmp_path / "in",
            {tables.DISH_SALES: sales_rows, tables.RESTAURANT_SUMMARY: summary_rows},
        )
        result_df = refresh.restaurant_health_refresh(
            spark, location, folder=str(tmp_path / "store")
        )
        assert_same_rows(
            result_df.collect(),
            [
                (summary_date, None, to_money(total))
                for summary_date, total in summary_rows
            ],
        )


def test_in_order_batch_does_not_read_stored_history(spark, tmp_path):
    def make_sales_df(days):
        rows = [
            (3 * n + dish_id, dish_id, day(n), to_money(1 + n * dish_id % 7), day(n))
            for n in days
            for dish_id in range(3)
        ]
        return spark.createDataFrame(rows, tables.DISH_SALES.schema)

    def process_batch(batch_label, days):
        with store.batch(batch_label):
            return refresh.update_detail_counts(
                store, make_sales_df(days), RESTAURANT.panel, [20]
            )

    store = TableStore(spark, str(tmp_path))
    process_batch("first", range(100))
    for parquet_file in tmp_path.glob("details/*/*.parquet"):
        # Corrupt the stored history so that any attempt to read it fails.
        parquet_file.write_bytes(b"unreadable")
    expected_df = aggregate_detail_counts(
        RESTAURANT.panel.usable(make_sales_df([*range(100), 95, 100])),
        RESTAURANT.panel,
        [20],
    )
    assert_same_rows(
        process_batch("new and slightly late", [95, 100]).collect(),
        expected_df.collect(),
    )
    with pytest.raises(Exception, match="details"):
        process_batch("very late", [5])


def test_single_key_lookup_avoids_full_table_scan(spark, setting, tmp_path):
    setting("spark.sql.adaptive.enabled", "false")
    store = TableStore(spark, str(tmp_path))
    with store.batch("first"):
        store.append(
            "t",
            spark.range(200_000, numPartitions=2).selectExpr("id % 5000 AS k", "id"),
            sort_by=["k"],
        )
    result_df = store.read("t", matching=spark.range(77, 78).toDF("k"))
    assert len(result_df.collect()) == 40
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 8000
