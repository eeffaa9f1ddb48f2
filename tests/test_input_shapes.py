"""Test indicators on tables without row IDs, sub-cent amounts, long constant runs and hot keys."""

from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from tests.support import assert_same_rows, day, warehouse
from trendscore.operators.skew import HOT_KEY_ROWS_SETTING
from trendscore.operators.tallies import aggregate_detail_counts
from trendscore.plans import dishes, patients, products, steps
from trendscore.plans.inputs import HOSPITAL, RESTAURANT, SUPERMARKET
from trendscore.sources import tables


@pytest.mark.parametrize(
    ("job", "business", "column", "expected"),
    [
        (products.uptrend_ratio, SUPERMARKET, "uptrend_ratio", [None, 0.5, 0.0]),
        (
            products.high_low_distance,
            SUPERMARKET,
            "high",
            [None, None, 1.004 / 1.001 - 1, 1.002 / 1.004 - 1],
        ),
        (dishes.breadth_index, RESTAURANT, "net_demand", [2, -1]),
        (patients.activity_index, HOSPITAL, "num_patients", [1, 2, 1]),
    ],
)
def test_supports_minimal_schema_with_sub_cent_amounts(
    spark, tmp_path, job, business, column, expected
):
    rows = [
        (7, "2015-01-01", 0.004),
        (7, "2015-01-02", 1.004),
        (7, "2015-01-02", 1.001),
        (7, "2015-01-03", 1.002),
    ]
    details = spark.createDataFrame(
        rows, [business.panel.entity, business.panel.time, business.panel.amount]
    )
    details.write.parquet(str(tmp_path / f"{business.detail_table.name}.parquet"))
    assert_same_rows(
        job(spark, str(tmp_path), n=2).select(column).collect(), zip(expected)
    )


def test_rsi_screen_is_stable_over_long_constant_run(spark, tmp_path):
    sales = [
        (n, 1, 1, day(n), amount, day(n))
        for n, amount in enumerate([10] * 12 + [12] + [11] * 10_500)
    ]
    result_df = products.product_rsi_screen(
        spark, warehouse(tmp_path, {tables.PRODUCT_SALES: sales})
    )
    assert result_df.first().rsi == pytest.approx(65)


def test_all_rows_share_one_audit_timestamp_from_current_run(spark, tiny):
    def now():
        return datetime.now(
            ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
        ).replace(tzinfo=None)

    start_time = now()
    (timestamp,) = {
        row.createddatetime for row in steps.audit_timestamp(spark, tiny).collect()
    }
    assert start_time <= timestamp <= now()


def test_hot_key_splitting_scans_table_three_times_and_preserves_results(
    spark, setting, odd
):
    sales = SUPERMARKET.details(spark, odd)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    expected = aggregate_detail_counts(sales, SUPERMARKET.panel).collect()
    setting(HOT_KEY_ROWS_SETTING, 100)
    assert_same_rows(
        aggregate_detail_counts(
            sales.mapInArrow(count_rows, sales.schema), SUPERMARKET.panel
        ).collect(),
        expected,
    )
    # The first scan stops after a few rows and does not update the accumulator. The other two are full table scans.
    assert rows_read.value == 2 * sales.count()
