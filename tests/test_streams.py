"""Batch-by-batch tests of the streaming jobs. Each delivery stops the query and resumes it from its checkpoint."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    to_money,
    stopping_at_commit,
    write_rows,
)
from trendscore.sources.store import TableStore
from trendscore.streaming import football, sales, sales_sql, stores, treatments


@pytest.fixture
def deliver(spark, tmp_path):
    """Write one new file per source, run the job until all available data is processed, and return the job."""

    def run_job(job_type, *rows_per_source, **options):
        job = job_type(TableStore(spark, str(tmp_path / "store")), **options)
        for table, rows in zip(job.sources, rows_per_source):
            write_rows(
                tmp_path / table.name / f"{len(job.store.batches)}.parquet", table, rows
            )
        job.start(
            [str(tmp_path / table.name) for table in job.sources], availableNow=True
        ).awaitTermination()
        return job

    return run_job


def test_replay_resumes_after_interruption(spark, odd, tmp_path):
    with stopping_at_commit(2):
        sales.stream_store_daily_totals(spark, odd, folder=str(tmp_path))
    assert TableStore(spark, str(tmp_path)).batches == ["stream-0"]
    resumed_df = sales.stream_store_daily_totals(
        spark, odd, folder=str(tmp_path), batches=1
    )
    assert_matches_sql(resumed_df, sales_sql.STREAM_STORE_DAILY_TOTALS, odd)
    assert TableStore(spark, str(tmp_path)).batches == [
        "stream-0",
        "stream-1",
        "stream-2",
    ]


def test_totals_deduplicate_sales_and_are_idempotent_on_batch_retry(deliver, tmp_path):
    sale = (1, 7, 1, day(0), 5, day(1))
    at_cutoff = (2, 7, 1, day(0), 3, day(7))
    past_cutoff = (3, 7, 1, day(0), 9, day(7.01))
    deliver(sales.StoreDailyTotalsJob, [sale, sale])
    for name in ("0", ".0.crc"):
        (tmp_path / "store" / "stream" / "commits" / name).unlink(missing_ok=True)
    deliver(sales.StoreDailyTotalsJob)
    job = deliver(sales.StoreDailyTotalsJob, [sale, at_cutoff, past_cutoff])
    assert job.result().collect() == [(7, day(0).date(), 2, to_money(8))]
    assert [row.saleid for row in job.store.read("too_late").collect()] == [3]


def test_alerts_compare_against_only_the_last_n_sales(deliver):
    deliver(
        sales.NewHighAlertsJob,
        [(n, 1, 1, None, amount, day(n)) for n, amount in enumerate([9, 4, 5])],
        n=2,
    )
    job = deliver(
        sales.NewHighAlertsJob,
        [(n, 1, 1, None, amount, day(n)) for n, amount in enumerate([6, 6, 1], 3)],
        n=2,
    )
    actual = job.result().select("saleid", "alert", "previous_extreme").collect()
    assert_same_rows(actual, [(3, "high", to_money(5)), (5, "low", to_money(6))])


def test_unmatched_sales_are_buffered_until_the_lateness_cutoff(deliver):
    def collect_results(job):
        return sorted(
            map(
                tuple,
                job.result().select("saleid", "is_matched", "revenue_share").collect(),
            )
        )

    job = deliver(
        sales.SalesSummaryJoinJob,
        [(1, 7, 1, day(0), 5, day(1)), (2, 8, 1, day(0), 5, day(1))],
        [],
    )
    assert collect_results(job) == []
    totals = [(7, day(0), 20, day(8)), (9, day(8), 0, day(9))]
    job = deliver(sales.SalesSummaryJoinJob, [(3, 7, 1, day(8), 5, day(9))], totals)
    assert collect_results(job) == [(1, True, 0.25), (2, False, None)]
    job = deliver(sales.SalesSummaryJoinJob, [(4, 9, 1, day(8), 5, day(16))], [])
    assert [row.storeid for row in job.store.read("totals").collect()] == [9]
    job.close()
    assert collect_results(job) == [
        (1, True, 0.25),
        (2, False, None),
        (3, False, None),
        (4, True, None),
    ]


def test_late_treatment_updates_the_next_comparison(deliver):
    job = deliver(
        treatments.BreadthJob, [(1, 1, day(0), 10, day(1)), (3, 1, day(9), 20, day(10))]
    )
    assert job.result().collect() == [(day(9), 1, 0, 0, 1, None)]
    job = deliver(treatments.BreadthJob, [(2, 1, day(5), 30, day(40))])
    assert sorted(job.result().collect()) == [
        (day(5), 1, 0, 0, 1, None),
        (day(9), 0, 1, 0, -1, None),
    ]


def test_corrections_move_and_void_costs_regardless_of_arrival_order(deliver):
    first_batch = [
        (1, 1, day(0), 10, day(1)),
        (2, 1, day(1), 20, day(2)),
        (3, 1, day(2), 0, day(9)),
    ]
    deliver(treatments.CorrectedCostsJob, first_batch)
    second_batch = [
        (1, 1, day(4), 11, day(5)),
        (2, None, day(1), 20, day(5)),
        (3, 1, day(2), 30, day(3)),
    ]
    assert deliver(treatments.CorrectedCostsJob, second_batch).result().collect() == [
        (day(4).date(), 1, to_money(11))
    ]


def test_late_treatment_merges_two_episodes(deliver):
    job = deliver(
        treatments.CareEpisodesJob,
        [(1, 1, day(10), 10, day(11)), (2, 1, day(70), 25, day(71))],
    )
    assert job.result().count() == 2
    job = deliver(
        treatments.CareEpisodesJob,
        [(3, 1, day(40), 1, day(90)), (4, 1, day(5), 2, day(90))],
    )
    assert job.result().collect() == [
        (1, day(5), day(70), 4, to_money(38), to_money(23))
    ]


def test_form_handles_late_and_duplicate_results_and_writes_only_affected_teams(
    spark, deliver
):
    recent_matches = [
        (n, day(n, 2021), 1, 2 + n, 2, 0, day(50, 2021)) for n in range(1, 6)
    ]
    deliver(football.CurrentFormJob, recent_matches)
    job = deliver(
        football.CurrentFormJob,
        [recent_matches[0], (9, day(0, 2021), 1, 99, 7, 0, day(1, 2021))],
    )
    assert job.result().filter("team = 1").collect() == [(1, 6, day(5, 2021), 2.0, 17)]
    assert {
        row.team
        for row in spark.read.parquet(job.store.layer_paths("teams")[-1]).collect()
    } == {1, 99}


def test_rsi_matches_for_in_order_and_late_totals(deliver):
    totals = {
        store: [(store, day(n), x, day(20)) for n, x in enumerate([10] * 12 + [12, 11])]
        for store in (1, 2)
    }
    delayed_totals = [totals[1].pop(13), totals[2].pop(12)]
    deliver(stores.StoreRsiJob, totals[1] + totals[2])
    actual = deliver(stores.StoreRsiJob, delayed_totals).result().collect()
    assert_same_rows(actual, [(1, 14, day(13), 65.0), (2, 14, day(13), 65.0)])


def test_rsi_is_stable_over_a_long_run_of_constant_totals(deliver):
    totals = [
        (1, day(n), x, day(n))
        for n, x in enumerate([10] * 12 + [12] + [11] * 21_000 + [12])
    ]
    for batch in (totals[:10_513], totals[10_513:-1]):
        assert deliver(stores.StoreRsiJob, batch).result().first().rsi == pytest.approx(
            65
        )
    assert deliver(
        stores.StoreRsiJob, totals[-1:]
    ).result().first().rsi == pytest.approx(100)
