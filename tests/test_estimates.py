"""Check that approximate reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import connect_duckdb
from trendscore.plans import estimates
from trendscore.plans.inputs_sql import PRODUCT_SALES, STORE_SALES, TREATMENTS


@pytest.fixture(params=["large", "odd"])
def location(request, data_root, odd):
    """Return the path to either a dataset large enough to make the sketches lossy or the edge-case dataset."""
    return odd if request.param == "odd" else f"{data_root}/sf0.1"


def test_active_patients(spark, location):
    sql = f"SELECT treatment_date::DATE, list(patient_id) FROM {TREATMENTS} GROUP BY 1 ORDER BY 1"
    daily_patients = connect_duckdb(location).sql(sql).fetchall()
    actual = sorted(estimates.approx_active_patients(spark, location).collect())
    window_counts, window_start = Counter(), 0
    for row, (current_day, patients) in zip(actual, daily_patients, strict=True):
        window_counts.update(patients)
        while (current_day - daily_patients[window_start][0]).days > 363:
            for patient in daily_patients[window_start][1]:
                window_counts[patient] -= 1
                if not window_counts[patient]:
                    del window_counts[patient]
            window_start += 1
        assert (row.treatment_day, row.n_treatments) == (
            current_day,
            window_counts.total(),
        )
        assert abs(row.active_patients - len(window_counts)) <= max(
            2, 0.05 * len(window_counts)
        )


def test_revenue_quantiles(spark, location):
    sql = f"""SELECT year(saledate) AS y, storeid, list(revenue ORDER BY revenue) FROM {STORE_SALES}
        GROUP BY GROUPING SETS ((y, storeid), (y))"""
    groups = {
        (year, store): amounts
        for year, store, amounts in connect_duckdb(location).sql(sql).fetchall()
    }
    for row in estimates.approx_revenue_quantiles(spark, location).collect():
        amounts = groups.pop((row.sale_year, row.storeid))
        assert row.n_rows == len(amounts)
        for name, quantile in estimates.QUANTILES.items():
            lower_rank = bisect_left(amounts, row[name])
            upper_rank = bisect_right(amounts, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * len(amounts) + 1
                and upper_rank >= (quantile - 0.002) * len(amounts) - 1
            )
    assert not groups


@pytest.mark.parametrize("share", [0.002, 0.05])
def test_top_products(spark, location, share):
    counts = Counter(
        connect_duckdb(location)
        .sql(f"SELECT year(saledate), productid FROM {PRODUCT_SALES}")
        .fetchall()
    )
    yearly_counts = Counter(year for year, _ in counts.elements())
    actual = {
        row[:2]: row
        for row in estimates.approx_top_products(spark, location, share=share).collect()
    }
    assert actual and {
        key for key, count in counts.items() if count >= share * yearly_counts[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.year_rows == yearly_counts[row.sale_year]
        assert (
            abs(row.estimated_rows - counts[key])
            <= share / 2 * row.year_rows
            <= counts[key]
        )


def test_cost_percentiles(spark, location):
    actual = estimates.approx_percentile_normalize(spark, location).collect()
    expected = connect_duckdb(location).sql(
        f"SELECT treatment_id, treatment_date, treatment_cost FROM {TREATMENTS}"
    )
    assert sorted(row[:3] for row in actual) == sorted(expected.fetchall())
    rows_by_month = defaultdict(list)
    for _, treatment_date, cost, n_peers, percentile in actual:
        rows_by_month[treatment_date.year * 12 + treatment_date.month].append(
            (float(cost), percentile, n_peers)
        )
    for month, rows in rows_by_month.items():
        peer_costs = sorted(
            row[0] for lag in range(12) for row in rows_by_month.get(month - lag, [])
        )
        for cost, percentile, n_peers in rows:
            exact = (
                50
                * (bisect_left(peer_costs, cost) + bisect_right(peer_costs, cost) + 1)
                / len(peer_costs)
            )
            assert (
                n_peers == len(peer_costs)
                and abs(percentile - exact) <= 1
                and 0 <= percentile <= 100
            )
        percentiles_by_cost = [row[1] for row in sorted(rows)]
        assert percentiles_by_cost == sorted(percentiles_by_cost) and len(
            set(rows)
        ) == len({row[0] for row in rows})
