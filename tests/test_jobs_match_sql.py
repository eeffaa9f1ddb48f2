"""Compare every job that has reference SQL with the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from trendscore.jobs import all_jobs
from trendscore.operators.skew import HOT_KEY_ROWS_SETTING

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}

# Together, these jobs cover every operator that splits hot keys and every rule for handling edge-case rows.
EDGE_CASE_JOBS = [
    "active_patients",
    "advance_decline_line",
    "dish_feed_load",
    "ewm_mean",
    "head_to_head",
    "high_low_52_weeks",
    "high_low_distance",
    "hospital_health",
    "late_row_restatement",
    "match_form_comparison",
    "match_validation",
    "product_history_export",
    "revenue_rollup",
    "rolling_pct_rank",
    "rsi_signal_backtest",
    "running_sum",
    "season_standings",
    "store_calendar_fill",
    "store_chain_beta",
    "store_health",
    "stream_breadth",
    "stream_care_episodes",
    "stream_corrected_costs",
    "stream_new_high_alerts",
    "stream_sales_summary_join",
    "stream_sliding_activity",
    "stream_store_daily_totals",
    "stream_store_rsi",
    "summary_validation",
    "team_form",
    "team_form_refresh",
    "team_streaks",
    "top_sellers",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small, odd):
    """Yield a mapping from each selected test to the future for its SQL comparison.

    Query planning dominates the runtime of small jobs, so several run concurrently.
    """
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_KEY_ROWS_SETTING, "5")
    hot_key_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def compare(test):
        session, location = (
            (spark, small)
            if test.function is test_on_sample_tables
            else (hot_key_session, odd)
        )
        job = JOBS[test.callspec.params["name"]]
        return assert_matches_sql(
            job(session, location), get_reference_sql(job), location
        )

    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(compare, test)
        for test in request.session.items
        if test.module is request.module
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_on_sample_tables(request, comparisons, name):
    rows = comparisons[request.node].result()
    assert rows
    assert all(any(value is not None for value in column) for column in zip(*rows))


@pytest.mark.parametrize("name", EDGE_CASE_JOBS)
def test_on_edge_case_tables_with_hot_key_splitting(request, comparisons, name):
    assert comparisons[request.node].result()
