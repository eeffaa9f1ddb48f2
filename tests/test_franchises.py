"""Check that task sizes in the lead-lag report stay bounded as the number of stores grows."""

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from tests.workload import logged_workload
from trendscore.operators.skew import HOT_KEY_ROWS_SETTING
from trendscore.plans.franchises import LEADING_INDICATORS, LEADS, indicator_lead_lag
from trendscore.sources import tables


def write_franchises(spark, folder, stores: int, days: int, sales_a_day: int) -> str:
    date_expr = f"timestampadd(DAY, int(id DIV {stores} % {days}), TIMESTAMP_NTZ '2021-01-01') AS saledate"
    key_exprs = (f"id % {stores} AS storeid", date_expr)
    amount_expr = "1 + pmod(hash(id), 1000)"
    sales = spark.range(stores * days * sales_a_day).selectExpr(
        *key_exprs,
        "id % 7 AS productid",
        f"CAST({amount_expr} AS {tables.NET_MONEY}) AS revenue",
    )
    summary = spark.range(stores * days).selectExpr(
        *key_exprs, f"CAST({amount_expr} AS {tables.MONEY}) AS marketvalue"
    )
    sales.write.parquet(str(folder / f"{tables.FRANCHISE_SALES.name}.parquet"))
    summary.write.parquet(str(folder / f"{tables.FRANCHISE_SUMMARY.name}.parquet"))
    return str(folder)


def test_window_tasks_stay_near_configured_row_count(spark, setting, tmp_path):
    location = write_franchises(spark, tmp_path, stores=40, days=200, sales_a_day=10)
    setting(HOT_KEY_ROWS_SETTING, 1000)
    setting("spark.trendscore.taskRows", 5000)
    with logged_workload(spark, tmp_path) as workload:
        rows = assert_matches_sql(
            indicator_lead_lag(spark, location),
            get_reference_sql(indicator_lead_lag),
            location,
        )
    assert any(row.correlation is not None for row in rows)
    assert workload.most_in_a_window_task < 2 * 5000


def test_per_store_aggregates_are_not_shuffled(spark, setting, tmp_path):
    stores, days = 300, 4
    location = write_franchises(spark, tmp_path, stores, days, sales_a_day=1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    with logged_workload(spark, tmp_path) as workload:
        rows = indicator_lead_lag(spark, location).collect()
    assert (
        workload.shuffled < len(rows) == stores * len(LEADING_INDICATORS) * len(LEADS)
    )
