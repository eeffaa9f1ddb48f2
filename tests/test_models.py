"""Test ratings against brute-force references, and forecasts by their accuracy on holdout data."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from tests.support import assert_same_rows, connect_duckdb, day, warehouse
from trendscore.models import costs, elo, football, ratings, revenue, segments, weights
from trendscore.operators.score import POINT_COLUMNS
from trendscore.plans.inputs_sql import (
    WINDOWED_TREATMENTS,
    DISH_SALES,
    PLAYED_MATCHES,
    windowed_from_sql,
    full,
)
from trendscore.sources import tables


def fetch(location, sql):
    return connect_duckdb(location).sql(sql).fetchall()


def results(location):
    """Return (date, team, opponent, margin) for both teams in every played match, sorted by date."""
    matches = fetch(
        location,
        f"SELECT match_date, home_team, away_team, home_goals - away_goals FROM {PLAYED_MATCHES}",
    )
    return sorted(
        matches
        + [
            (match_date, away, home, -margin)
            for match_date, home, away, margin in matches
        ]
    )


def copy_with_replaced_columns(output_dir, location, table, replacements):
    """Write a copy of one table with the given columns replaced and return its location."""
    return warehouse(
        output_dir,
        {
            table: fetch(
                location, f"SELECT * REPLACE ({replacements}) FROM {table.name}"
            )
        },
    )


def test_elo_matches_reference_implementation(spark, layout, odd):
    rating = defaultdict(lambda: 1500.0)
    peak = defaultdict(lambda: 1500.0)
    match_counts = Counter()
    for _, month_results in groupby(
        results(odd), lambda result: (result[0].year, result[0].month)
    ):
        deltas = Counter()
        for _, team, opponent, margin in month_results:
            deltas[team] += 20 * (
                (np.sign(margin) + 1) / 2
                - 1 / (1 + 10 ** ((rating[opponent] - rating[team]) / 400))
            )
            match_counts[team] += 1
        for team, delta in deltas.items():
            rating[team] += delta
            peak[team] = max(peak[team], rating[team])
    actual = elo.team_elo_ratings(spark, odd).collect()
    assert_same_rows(
        actual,
        [(team, match_counts[team], rating[team], peak[team]) for team in match_counts],
    )


def assert_equations_hold(spark, location):
    actual = {
        row.team: row
        for row in ratings.team_adjusted_goal_diff(spark, location).collect()
    }
    match_counts = Counter()
    margin_sums = Counter()
    opponent_rating_sums = Counter()
    for _, team, opponent, margin in results(location):
        match_counts[team] += 1
        margin_sums[team] += margin
        opponent_rating_sums[team] += actual[opponent].rating
    assert set(actual) == set(match_counts)
    for team, row in actual.items():
        assert (row.n_matches, row.cum_goal_diff) == (
            match_counts[team],
            margin_sums[team],
        )
        assert (
            abs(
                row.rating
                - (margin_sums[team] + opponent_rating_sums[team])
                / (match_counts[team] + 5)
            )
            <= 0.005
        )
        assert row.schedule_strength == pytest.approx(
            opponent_rating_sums[team] / match_counts[team], abs=1e-9
        )


def test_adjusted_ratings_satisfy_rating_equations(spark, layout, odd):
    assert_equations_hold(spark, odd)


def test_adjusted_ratings_converge_with_skewed_matchups(spark, tmp_path):
    pairs = [(1, 2)] * 5000 + [(team, team + 1) for team in range(2, 12)]
    matches = [
        (n, day(0, 2021), *pair, 3, 0, day(1, 2021)) for n, pair in enumerate(pairs)
    ]
    assert_equations_hold(spark, warehouse(tmp_path, {tables.MATCHES: matches}))


def test_match_outcome_model_outperforms_base_rates(spark, small):
    outcome_sql = "['away', 'draw', 'home'][sign(home_goals - away_goals) + 2]"
    train_counts = dict(
        fetch(
            small,
            f"SELECT {outcome_sql}, count(*) FROM {PLAYED_MATCHES} WHERE match_date < '2023-07-01' GROUP BY 1",
        )
    )
    actual = football.match_outcome_model(spark, small).collect()
    holdout = fetch(
        small,
        f"SELECT match_id, {outcome_sql} FROM {PLAYED_MATCHES} WHERE match_date >= '2023-07-01'",
    )
    assert_same_rows([row[:2] for row in actual], holdout)
    assert all(
        sum(row[2:]) == pytest.approx(1, abs=1e-9) and min(row[2:]) > 0
        for row in actual
    )
    log_loss = -sum(math.log(row[f"p_{row.outcome}"]) for row in actual)
    assert log_loss <= 0.97 * -sum(
        math.log(train_counts[row.outcome] / sum(train_counts.values()))
        for row in actual
    )


def test_match_outcome_model_does_not_leak_current_or_future_results(
    spark, tiny, tmp_path
):
    ((cutoff,),) = fetch(
        tiny,
        f"SELECT min(match_date) FROM {PLAYED_MATCHES} WHERE match_date >= '2024-01-01'",
    )
    perturbation_sql = f"home_goals + 9 * (match_date >= '{cutoff}')::INT AS home_goals"
    perturbed_location = copy_with_replaced_columns(
        tmp_path, tiny, tables.MATCHES, perturbation_sql
    )
    unaffected_ids = {
        row[0]
        for row in fetch(
            tiny,
            f"SELECT match_id FROM {PLAYED_MATCHES} WHERE match_date <= '{cutoff}'",
        )
    }
    forecasts = (
        football.match_outcome_model(spark, location).drop("outcome").collect()
        for location in (tiny, perturbed_location)
    )
    assert_same_rows(
        *([row for row in rows if row.match_id in unaffected_ids] for rows in forecasts)
    )


def test_expected_goals_model_outperforms_mean_without_holdout_leakage(
    spark, small, tmp_path
):
    (train_means,) = fetch(
        small,
        f"SELECT avg(home_goals), avg(away_goals) FROM {PLAYED_MATCHES} WHERE match_date < '2023-07-01'",
    )
    actual = football.expected_goals_model(spark, small).collect()
    holdout = fetch(
        small,
        f"SELECT * EXCLUDE (match_date) FROM {PLAYED_MATCHES} WHERE match_date >= '2023-07-01'",
    )
    assert_same_rows([row[:5] for row in actual], holdout)
    goals = np.array([row[3:5] for row in actual])
    forecast = np.array([row[5:] for row in actual])
    assert (
        forecast.min() > 0
        and ((goals - forecast) ** 2).mean()
        <= 0.95 * ((goals - train_means) ** 2).mean()
    )
    perturbation_sql = (
        "home_goals + 9 * (match_date >= '2023-07-01')::INT AS home_goals"
    )
    perturbed_location = copy_with_replaced_columns(
        tmp_path, small, tables.MATCHES, perturbation_sql
    )
    perturbed_rows = football.expected_goals_model(spark, perturbed_location).collect()
    assert_same_rows(
        *(
            [(row.match_id, *row[5:]) for row in rows]
            for rows in (actual, perturbed_rows)
        )
    )


def test_store_forecast_outperforms_baseline_without_holdout_leakage(
    spark, small, tmp_path
):
    actual = revenue.store_revenue_forecast(spark, small).collect()
    baseline_sql = """SELECT storeid, DATE '2018-06-03' + unnest(range(28))::INT,
            list_avg(list(marketvalue::DOUBLE ORDER BY saledate DESC)[:20])
        FROM stg_store_summary WHERE saledate < '2018-06-03' AND marketvalue > 0
        GROUP BY storeid HAVING count(*) >= 20 AND max(saledate) >= '2018-05-06'"""
    assert_same_rows([row[:3] for row in actual], fetch(small, baseline_sql))
    totals_sql = "SELECT storeid, saledate::DATE, marketvalue::DOUBLE FROM stg_store_summary WHERE marketvalue > 0"
    observed = {row[:2]: row[2] for row in fetch(small, totals_sql)}
    baseline_error, forecast_error = np.abs(
        [
            np.subtract(row[2:], observed[row[:2]])
            for row in actual
            if row[:2] in observed
        ]
    ).sum(0)
    assert (
        forecast_error <= 0.8 * baseline_error
        and min(row.forecast for row in actual) >= 0
    )
    perturbation_sql = "if(saledate < '2018-06-03', marketvalue, 1) AS marketvalue"
    perturbed_location = copy_with_replaced_columns(
        tmp_path, small, tables.STORE_SUMMARY, perturbation_sql
    )
    assert_same_rows(
        actual, revenue.store_revenue_forecast(spark, perturbed_location).collect()
    )


def test_dish_uptrend_model_outperforms_base_rate(spark, small):
    daily_sql = f"(SELECT dishid, saledate::DATE AS sale_day, sum(revenue) AS sold FROM {DISH_SALES} GROUP BY ALL)"
    labels_sql = f"""(SELECT dishid, sale_day, sold * 20 > {full("sum", "sold", 20, prior=True)} AS is_up
        FROM {windowed_from_sql(daily_sql, "dishid", "sale_day")} QUALIFY nth > 20)"""
    ((base_rate,),) = fetch(
        small, f"SELECT avg(is_up::INT) FROM {labels_sql} WHERE sale_day < '2018-01-01'"
    )
    actual = revenue.dish_uptrend_model(spark, small).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        fetch(small, f"FROM {labels_sql} WHERE sale_day >= '2018-01-01'"),
    )
    squared_error = sum((row.p_uptrend - row.is_uptrend) ** 2 for row in actual)
    assert squared_error <= 0.95 * sum(
        (base_rate - row.is_uptrend) ** 2 for row in actual
    )


def test_dish_uptrend_model_does_not_leak_same_day_revenue(spark, odd, tmp_path):
    perturbed_location = copy_with_replaced_columns(
        tmp_path,
        odd,
        tables.DISH_SALES,
        "revenue * if(saledate >= '2016-09-01', 50, 1) AS revenue",
    )
    forecasts = (
        revenue.dish_uptrend_model(spark, location, holdout="2016-06-01")
        for location in (odd, perturbed_location)
    )
    assert_same_rows(
        *(
            df.filter("sale_day <= '2016-09-01'").drop("is_uptrend").collect()
            for df in forecasts
        )
    )


def test_cost_model_matches_least_squares(spark, small):
    samples_sql = f"""SELECT year(treatment_date), 1, ln(lag(treatment_cost) OVER w),
            ln({full("avg", "treatment_cost", 20, prior=True)}), ln(treatment_cost)
        FROM {WINDOWED_TREATMENTS} QUALIFY nth > 20"""
    expected = []
    for year, rows in groupby(sorted(fetch(small, samples_sql)), lambda row: row[0]):
        matrix = np.array(list(rows))
        coefficients, (squared_error,), *_ = np.linalg.lstsq(
            matrix[:, 1:4], matrix[:, 4]
        )
        expected.append(
            (year, len(matrix), *coefficients, math.sqrt(squared_error / len(matrix)))
        )
    assert_same_rows(costs.treatment_cost_model(spark, small).collect(), expected)


def test_cost_model_returns_nulls_without_unique_solution(spark, tmp_path):
    costs_by_year = {
        2015: [7.1] * 40,
        2016: list(range(1, 23)),
        2017: [2**n for n in range(30)],
        2018: [3, 8] * 20,
    }
    treatments = [
        (year * 100 + n, year, day(n, year), cost, day(n, year))
        for year in costs_by_year
        for n, cost in enumerate(costs_by_year[year])
    ]
    actual = costs.treatment_cost_model(
        spark, warehouse(tmp_path, {tables.TREATMENT_FACTS: treatments})
    ).collect()
    assert_same_rows(
        actual,
        [
            (year, len(amounts) - 20, None, None, None, None)
            for year, amounts in costs_by_year.items()
        ],
    )


def test_store_segments_assign_each_store_to_nearest_centroid(spark, data_root):
    location = f"{data_root}/sf0.1"
    shares_sql = ", ".join(
        f"sum(if(isodow(saledate) = {n}, marketvalue, 0)) / sum(marketvalue)"
        for n in range(1, 8)
    )
    stores = fetch(
        location,
        f"""SELECT storeid, count(*), {shares_sql} FROM stg_store_summary WHERE saledate >= '2015-01-01' AND marketvalue > 0
        GROUP BY storeid HAVING count(*) >= 50 ORDER BY storeid""",
    )
    actual = sorted(segments.store_segments(spark, location).collect())
    assert [row[:2] for row in actual] == [store[:2] for store in stores]
    profiles = np.array([store[2:] for store in stores], float)
    labels = np.array([row.segment - 1 for row in actual])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles[:, None] - [profiles[labels == n].mean(0) for n in range(4)], axis=2
    )
    assert list(distances.argmin(1)) == list(labels)
    np.testing.assert_allclose(
        [row.distance for row in actual], distances.min(1), atol=1e-12
    )


def test_two_weekday_profiles_produce_two_segments(spark, tmp_path):
    totals = [
        (
            store,
            day(n),
            store * 1.1 * (3 if store % 2 and n % 7 == 0 else 1),
            day(n + 1),
        )
        for store in range(1, 8)
        for n in range(49 if store == 7 else 56)
    ]
    actual = segments.store_segments(
        spark, warehouse(tmp_path, {tables.STORE_SUMMARY: totals})
    ).collect()
    assert_same_rows(actual, [(store, 56, 2 - store % 2, 0.0) for store in range(1, 7)])


def test_fit_weights_recovers_non_negative_weights(spark):
    points = np.random.default_rng(0).uniform(0, 100, (3000, 5))
    growth = points @ [3, 0, 1, -2, 0]
    rows = [
        ("training" if n % 2 else "holdout", *sample)
        for n, sample in enumerate(np.c_[points, growth].tolist())
    ]
    actual = weights.fit_weights(
        spark.createDataFrame(rows, ["part", *POINT_COLUMNS, "growth"])
    ).collect()
    assert [row.weight for row in actual] == pytest.approx(
        [0.75, 0, 0.25, 0, 0], abs=0.03
    )
    assert (
        actual[3].weight == 0
        and actual[0].holdout_correlation > 0.8 > actual[0].holdout_correlation_equal
    )


def test_fit_weights_excludes_null_components_from_score(spark):
    rng = np.random.default_rng(1)
    points = np.where(
        rng.random((2000, 5)) < [0.5, 0.5, 0, 0, 0],
        np.nan,
        rng.uniform(0, 100, (2000, 5)),
    )
    true_weights = np.array([0.5, 0.1, 0.3, 0.1, 0])
    growth = np.nansum(points * true_weights, axis=1) / (
        ~np.isnan(points) @ true_weights
    )
    rows = [
        ("training", *(None if math.isnan(x) else x for x in sample))
        for sample in np.c_[points, growth].tolist()
    ]
    actual = weights.fit_weights(
        spark.createDataFrame(rows, ["part", *POINT_COLUMNS, "growth"])
    ).collect()
    assert [row.weight for row in actual] == pytest.approx(true_weights, abs=0.01)
    assert (
        actual[0].training_correlation > 0.9999
        and actual[0].holdout_correlation is None
    )


def test_fitted_weights_capture_franchise_signal_without_holdout_leakage(
    spark, small, tmp_path
):
    actual = weights.score_weights_fit(spark, small, franchises=True).collect()
    assert sum(row.weight for row in actual) == pytest.approx(1)
    assert actual[0].holdout_correlation > max(0.2, actual[0].holdout_correlation_equal)
    perturbation_sql = "marketvalue * if(saledate < '2018-01-01', 1, dayofyear(saledate) + 9) AS marketvalue"
    perturbed_location = copy_with_replaced_columns(
        tmp_path, small, tables.FRANCHISE_SUMMARY, perturbation_sql
    )
    (tmp_path / "stg_franchise_sales.parquet").symlink_to(
        f"{small}/stg_franchise_sales.parquet"
    )
    perturbed_rows = weights.score_weights_fit(
        spark, perturbed_location, franchises=True
    ).collect()
    assert [row.weight for row in perturbed_rows] == pytest.approx(
        [row.weight for row in actual]
    )
    assert perturbed_rows[0].holdout_correlation != pytest.approx(
        actual[0].holdout_correlation
    )


def test_expected_goals_model_raises_on_non_convergence(spark, tiny, monkeypatch):
    monkeypatch.setattr(football, "_MAX_SWEEPS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        football.expected_goals_model(spark, tiny, tolerance=1e-9)


def test_store_forecast_uses_full_history(spark, tmp_path):
    totals = [
        (1, day(152 - age, 2018), 100 if age < 200 else 300, day(0))
        for age in range(900)
    ]
    location = warehouse(tmp_path, {tables.STORE_SUMMARY: totals})
    slow_decay_df = revenue.store_revenue_forecast(
        spark, location, pattern_half_life=1e4, level_half_life=1e4
    )
    assert {(row.baseline, row.forecast) for row in slow_decay_df.collect()} == {
        (100, 300)
    }
