"""Test the persisted output, failure recovery and idempotency of the load, publish and refresh jobs."""

from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    stopping_at_commit,
    warehouse,
)
from trendscore.plans import loads, loads_sql, quality, refresh, refresh_sql
from trendscore.plans.inputs import HOSPITAL_FACTS, RESTAURANT
from trendscore.sources import tables
from trendscore.sources.files import Folder
from trendscore.sources.store import TableStore
from trendscore.sources.tables import SchemaError


def test_publish_resumes_pending_businesses_without_duplicates(spark, tiny, tmp_path):
    def publish(run_time):
        businesses = [RESTAURANT, HOSPITAL_FACTS]
        published_df = loads.all_health_scores_publish(
            spark, tiny, folder=str(tmp_path), businesses=businesses, run_time=run_time
        )
        return published_df.collect()

    with stopping_at_commit(2):
        publish("2020-01-01")
    published_files = list(tmp_path.glob("scores/source_table=stg_summary/*.parquet"))
    resumed_rows = publish("2020-01-02")
    assert published_files and all(file.exists() for file in published_files)
    assert {(row.source_table, row.createddatetime) for row in resumed_rows} == {
        ("stg_summary", datetime(2020, 1, 1)),
        ("fact_hospital_summary", datetime(2020, 1, 1)),
    }
    assert_same_rows(
        publish("2020-01-03"),
        [(*row[:-1], datetime(2020, 1, 3)) for row in resumed_rows],
    )
    assert pq.read_table(tmp_path / "scores").num_rows == len(resumed_rows)


@pytest.mark.parametrize(
    "job", [loads.all_health_scores_publish, quality.detail_validation]
)
def test_type_mismatch_fails_before_writing(spark, tmp_path, job):
    location = warehouse(
        tmp_path,
        {
            table: []
            for table in make_edge_case_tables()
            if table is not tables.PRODUCT_SALES
        },
    )
    wrong_type_df = spark.createDataFrame(
        [], tables.PRODUCT_SALES.schema.replace(tables.MONEY, "double")
    )
    wrong_type_df.write.parquet(f"{location}/stg_sales_product.parquet")
    with pytest.raises(SchemaError, match="stg_sales_product.revenue"):
        job(spark, location, folder=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejected_details_and_matches_are_quarantined(spark, odd, tmp_path):
    report_df = quality.detail_validation(
        spark, odd, folder=str(tmp_path / "details")
    ).filter("verdict <> 'accepted'")
    quarantine_df = TableStore(spark, str(tmp_path / "details")).read("quarantine")
    counts_df = quarantine_df.groupBy("source_table", "verdict").count()
    assert_same_rows(counts_df.collect(), [row[:3] for row in report_df.collect()])
    invalid_sales_df = tables.DISH_SALES.read(spark, odd).filter(
        ~RESTAURANT.panel.is_usable.eqNullSafe(True)
    )
    quarantined_sales_df = quarantine_df.filter("source_table = 'stg_sales'").select(
        invalid_sales_df.columns
    )
    assert_same_rows(quarantined_sales_df.collect(), invalid_sales_df.collect())

    invalid_matches_df = quality.match_validation(
        spark, odd, folder=str(tmp_path / "matches")
    ).filter("verdict <> 'ok'")
    quarantine_df = TableStore(spark, str(tmp_path / "matches")).read("quarantine")
    assert_same_rows(
        quarantine_df.select(invalid_matches_df.columns).collect(),
        invalid_matches_df.collect(),
    )


def test_feed_lines_are_loaded_exactly_once_when_file_grows(spark, odd, tmp_path):
    lines_df = tables.DISH_FEED.read(spark, odd)
    loads.load_dish_lines(
        TableStore(spark, str(tmp_path)),
        lines_df.filter("file_name = 'dishes_0.csv' OR line_id < 20"),
    )
    for _ in range(2):
        assert_matches_sql(
            loads.dish_feed_load(spark, odd, folder=str(tmp_path)),
            loads_sql.DISH_FEED_LOAD,
            odd,
        )
    assert list(tmp_path.glob("dish_sales/*/sale_year=2015"))
    quarantined_rows = (
        TableStore(spark, str(tmp_path))
        .read("quarantine")
        .select(lines_df.columns)
        .collect()
    )
    assert quarantined_rows and set(quarantined_rows) < set(lines_df.collect())


def test_merge_is_atomic_and_idempotent(spark, odd, tmp_path):
    output_dir = str(tmp_path)
    with stopping_at_commit(2):
        loads.treatment_fact_merge(spark, odd, folder=output_dir)
    fact_df = tables.TREATMENT_FACTS.read(spark, odd)
    assert_same_rows(
        TableStore(spark, output_dir)
        .read("treatments")
        .select(fact_df.columns)
        .collect(),
        fact_df.collect(),
    )
    merged_df = loads.treatment_fact_merge(spark, odd, folder=output_dir)
    merged_rows = assert_matches_sql(merged_df, loads_sql.TREATMENT_FACT_MERGE, odd)
    assert {row.merge_action for row in merged_rows} == {"inserted", "updated", "kept"}
    rerun_df = loads.treatment_fact_merge(spark, odd, folder=output_dir)
    assert_same_rows(rerun_df.collect(), [(*row[:-1], "kept") for row in merged_rows])


def test_export_writes_one_sorted_range_per_file_and_overwrites_on_rerun(
    spark, odd, tmp_path
):
    row_counts = [
        loads.product_history_export(spark, odd, folder=str(tmp_path)).count()
        for _ in range(2)
    ]
    with patch.object(Folder, "move_in", side_effect=OSError), pytest.raises(OSError):
        Folder(spark, str(tmp_path)).swap_in(spark.range(1), "history")
    positions_per_file = [
        pq.read_table(path)["row_position"].to_pylist()
        for path in sorted(tmp_path.glob("history/**/*.parquet"))
    ]
    assert (
        row_counts[0] == row_counts[1]
        and max(map(len, positions_per_file)) < row_counts[0] / 4
    )
    assert [
        position for positions in positions_per_file for position in positions
    ] == list(range(1, row_counts[0] + 1))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (refresh.restaurant_health_refresh, refresh_sql.RESTAURANT_HEALTH_REFRESH),
        (refresh.team_form_refresh, refresh_sql.TEAM_FORM_REFRESH),
    ],
    ids=["scores", "form"],
)
def test_refresh_resumes_after_interruption_and_rerun_is_noop(
    spark, odd, tmp_path, job, sql
):
    with stopping_at_commit(2):
        job(spark, odd, folder=str(tmp_path))
    assert len(TableStore(spark, str(tmp_path)).batches) == 1
    for _ in range(2):
        assert_matches_sql(job(spark, odd, folder=str(tmp_path), batches=2), sql, odd)
        assert len(TableStore(spark, str(tmp_path)).batches) == 3


def test_late_match_rewrites_only_subsequent_rows_of_affected_teams(spark, tmp_path):
    def process_batch(label, *matches):
        rows = [
            (match_id, day(n, 2020), *teams, 2, 0, day(99, 2020))
            for match_id, n, *teams in matches
        ]
        refresh.apply_batch_once(
            store,
            label,
            refresh.update_form,
            spark.createDataFrame(rows, tables.MATCHES.schema),
        )
        latest_layer_df = spark.read.parquet(store.layer_paths("form")[-1])
        return sorted(
            map(
                tuple,
                latest_layer_df.select("match_id", "team", "cum_goal_diff").collect(),
            )
        )

    store = TableStore(spark, str(tmp_path))
    process_batch("first", (1, 1, 10, 20), (2, 9, 10, 20))
    upserted_rows = process_batch("late", (3, 5, 10, 30))
    assert upserted_rows == [(2, 10, 6), (3, 10, 4), (3, 30, -2)]
    assert process_batch("late", (3, 5, 10, 30)) == upserted_rows and store.batches == [
        "first",
        "late",
    ]
    assert process_batch("redelivered", (3, 5, 10, 30), (1, 1, 10, 20)) == []
