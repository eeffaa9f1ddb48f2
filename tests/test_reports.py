"""Test the health score and team form reports against invariants and hand-computed examples."""

import random
from datetime import datetime

import numpy as np
import pytest

from tests.support import assert_same_rows, day, physical_plan, warehouse
from trendscore.jobs import all_jobs
from trendscore.operators.score import (
    POINT_COLUMNS,
    SCORE_COLUMN,
    DEFAULT_WINDOWS,
    ScoreWindows,
    composite_score,
)
from trendscore.plans import football, health, products, score_analysis, steps
from trendscore.plans.inputs import STORES
from trendscore.sources import tables

SHORT_WINDOWS = ScoreWindows(
    trend=4, volatility=3, smoothing=2, activity=3, breadth=2, baseline=2, rsi=3, rank=5
)


def write_restaurant_tables(output_dir, num_days, days_without_sales=()):
    rng = random.Random(4)
    sales = [
        (3 * n + dish, dish, day(n), rng.randint(1, 99), day(n + 1))
        for n in range(num_days)
        for dish in range(3)
    ]
    totals = [(day(n), random.Random(n).randint(100, 999)) for n in range(num_days)]
    filtered_sales = [
        sale for sale in sales if sale[2] not in map(day, days_without_sales)
    ]
    return warehouse(
        output_dir,
        {tables.DISH_SALES: filtered_sales, tables.RESTAURANT_SUMMARY: totals},
    )


def test_components_are_null_during_warm_up(spark, tmp_path):
    rows = sorted(
        health.health_components(
            spark, write_restaurant_tables(tmp_path, 700)
        ).collect()
    )
    first_non_null = {
        name: next(n for n, row in enumerate(rows, 1) if row[name] is not None)
        for name in POINT_COLUMNS
    }
    assert list(first_non_null.values()) == [624, 674, 520, 525, 549]
    assert DEFAULT_WINDOWS.rows_for_all_components == 674
    assert [row.restaurant_health_score is None for row in rows] == [True] * 519 + [
        False
    ] * 181
    assert all(0 <= row.restaurant_health_score <= 100 for row in rows[519:])


def test_date_without_details_nulls_three_components_for_one_rank_window(
    spark, tmp_path
):
    rows = sorted(
        health.health_components(
            spark, write_restaurant_tables(tmp_path, 30, [20]), windows=SHORT_WINDOWS
        ).collect()
    )
    assert [row.n_components for row in rows[19:26]] == [5, 2, 2, 2, 2, 2, 5]


def test_report_is_sorted_timestamped_and_unaffected_by_later_dates(spark, tmp_path):
    short_df, long_df = (
        health.restaurant_health(
            spark,
            write_restaurant_tables(tmp_path / str(num_days), num_days),
            windows=SHORT_WINDOWS,
            run_time="2020-05-05",
        )
        for num_days in (25, 40)
    )
    rows = long_df.collect()
    assert rows[:25] == short_df.collect()
    assert [(row.saledate, row.createddatetime) for row in rows] == [
        (day(n), datetime(2020, 5, 5)) for n in range(40)
    ]


def test_composite_score_averages_non_nulls_and_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(10.0, None, 15.0), (None, None, None)], "a double, b double, c double"
    )
    assert [row[0] for row in df.select(composite_score("abc")).collect()] == [12, None]


def test_team_form_matches_hand_computed_values(spark, tmp_path):
    scores = [
        (9, 0),
        (1, 0),
        (2, 2),
        (0, 3),
        (4, 1),
        (3, 0),
        (1, 1),
        (None, None),
        (0, 2),
    ]
    matches = [
        (50 - n, day(n - 1, 2020), 1, 2, *score, day(n, 2020))
        for n, score in enumerate(scores)
    ]
    location = warehouse(
        tmp_path, {tables.MATCHES: matches, tables.TEAMS: [(1, "Hosts", "Here")]}
    )
    rows = football.team_form(spark, location).collect()
    home_rows, away_rows = rows[::2], rows[1::2]
    assert [row.avg_goals_5 for row in home_rows] == [None] * 5 + [2.0, 2.0, None]
    assert [row.cum_goal_diff for row in home_rows] == [1, 1, -2, 1, 4, 4, None, 2]
    assert (
        away_rows[5].avg_goals_5,
        away_rows[5].team_name,
        home_rows[5].team_name,
    ) == (1.2, None, "Hosts")
    assert len({row.createddatetime for row in rows}) == 1


def test_reports_run_on_catalog_tables_with_string_keys_and_no_row_ids(spark, tmp_path):
    def register_view(table, df):
        df.createOrReplaceGlobalTempView(table.name)

    location = write_restaurant_tables(tmp_path, 30)
    sales_df = tables.DISH_SALES.read(spark, location)
    register_view(
        tables.DISH_SALES,
        sales_df.selectExpr(
            "'d' || dishid AS dishid", "date(saledate)", "double(revenue)"
        ),
    )
    register_view(
        tables.RESTAURANT_SUMMARY, tables.RESTAURANT_SUMMARY.read(spark, location)
    )
    catalog_rows, parquet_rows = (
        health.restaurant_health(
            spark, source, windows=SHORT_WINDOWS, run_time=day(0)
        ).collect()
        for source in ("catalog:global_temp", location)
    )
    assert catalog_rows == parquet_rows

    matches = [("2020-01-01", "north", "south", 3, 1)]
    register_view(
        tables.MATCHES,
        spark.createDataFrame(matches, list(tables.MATCHES.columns)[1:-1]),
    )
    register_view(
        tables.TEAMS,
        spark.createDataFrame([("north", "North", "Here")], list(tables.TEAMS.columns)),
    )
    form_df = football.team_form(spark, "catalog:global_temp").select(
        "team", "team_name", "cum_goal_diff"
    )
    assert form_df.collect() == [("north", "North", 2), ("south", None, -2)]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (football.team_form, ["match_date"]),
        (steps.sort_by_time, ["match_date", "match_id"]),
        (steps.sort_by_entity_time, ["patient_id", "treatment_date", "treatment_id"]),
    ],
)
def test_sorted_output(spark, small, job, order):
    sort_keys = [[row[name] for name in order] for row in job(spark, small).collect()]
    assert sort_keys == sorted(sort_keys)


def test_health_score_scans_sales_once_with_predicate_pushdown_and_column_pruning(
    spark, setting, tiny
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(health.supermarket_health(spark, tiny))
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "stg_sales_product" in line
    ]
    assert (
        "GreaterThan(revenue,0" in scan
        and "loadedat" not in scan
        and "storeid" not in scan
    )
    assert "GreaterThanOrEqual(saledate" not in scan
    assert plan.count("Exchange hashpartitioning(productid") == 1


@pytest.mark.parametrize(
    "job", [products.high_low_distance, products.ewm_mean, products.running_sum]
)
def test_entity_windows_use_one_shuffle_and_no_python_udfs(spark, tiny, job):
    plan = physical_plan(job(spark, tiny))
    assert plan.count("Exchange") == 1
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_regime_spells_match_hand_computed_values(spark, layout):
    scores = [50, 30.000000000000004, 12, None, 20, 70, 95, 69] + [10] * 40
    rows = [
        (1, day(n), score and float(score), 40.0, 5.0, None, 99.0, 5.0)
        for n, score in enumerate(scores)
    ]
    schema = "storeid int, saledate timestamp_ntz, " + ", ".join(
        f"{name} double" for name in (SCORE_COLUMN, *POINT_COLUMNS)
    )
    assert_same_rows(
        score_analysis.find_regime_spells(
            spark.createDataFrame(rows, schema), 30, 70
        ).collect(),
        [
            (1, "low", day(1), day(2), 2, 21.0, 18.0, "volatility", 5.0),
            (1, "low", day(4), day(4), 1, 20.0, 10.0, "volatility", 5.0),
            (1, "high", day(5), day(6), 2, 82.5, 25.0, "breadth", 99.0),
            (1, "low", day(8), day(47), 40, 10.0, 20.0, "volatility", 5.0),
        ],
    )


def test_score_sensitivity_matches_pandas_reference(spark, small):
    actual = score_analysis.score_sensitivity(
        spark, small, variants={"tiny": SHORT_WINDOWS}
    ).collect()
    baseline_pdf, short_windows_pdf = (
        health.scores(spark, STORES, small, windows=windows)
        .toPandas()
        .set_index(["saledate", "storeid"])
        for windows in (DEFAULT_WINDOWS, SHORT_WINDOWS)
    )
    variants = {"tiny": short_windows_pdf[SCORE_COLUMN]}
    for name in POINT_COLUMNS:
        remaining_pdf = baseline_pdf[
            [column for column in POINT_COLUMNS if column != name]
        ]
        variants[f"without_{name.removesuffix('_points')}"] = (
            remaining_pdf.mean(axis=1) / 100 * 100
        )
    expected = []
    for variant, variant_scores in variants.items():
        score_pairs = np.rint(
            baseline_pdf[[SCORE_COLUMN]].assign(after=variant_scores).dropna()
        )
        ranks = score_pairs.groupby("saledate").rank(method="min", ascending=False)
        score_shift = score_pairs.after - score_pairs[SCORE_COLUMN]
        rank_shift = (ranks.after - ranks[SCORE_COLUMN]).abs()
        top_rank_retention = (ranks.after[ranks[SCORE_COLUMN] == 1] == 1).mean()
        shift_stats = (
            score_shift.mean(),
            score_shift.abs().mean(),
            score_shift.abs().max(),
        )
        expected.append(
            (
                variant,
                len(score_pairs),
                *shift_stats,
                rank_shift.mean(),
                int(rank_shift.max()),
                top_rank_retention,
            )
        )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "team_form",
        "hospital_health",
        "dish_feed_load",
        "product_history_export",
        "team_form_refresh",
        "stream_sales_summary_join",
        "team_schedule_groups",
        "team_elo_ratings",
        "team_adjusted_goal_diff",
        "match_outcome_model",
        "expected_goals_model",
        "store_segments",
        "approx_percentile_normalize",
    ],
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert all_jobs()[name](spark, empty).collect() == []
