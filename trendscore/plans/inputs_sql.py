"""DuckDB SQL for the inputs and formulas that several jobs share.

The SQL in this package favours readability over speed: it uses full windows, without slicing or running sums.
"""

from trendscore.plans.inputs import (
    HOSPITAL,
    HOSPITAL_FACTS,
    RESTAURANT,
    STORES,
    SUPERMARKET,
    BusinessConfig,
)


def valid_rows_sql(business: BusinessConfig) -> str:
    panel = business.panel
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in (*panel.keys, panel.time)
    )
    return f"(SELECT * FROM {business.detail_table.name} WHERE {not_null_filter} AND {panel.amount} > 0)"


def summary_rows_sql(business: BusinessConfig) -> str:
    series = business.series
    columns = ", ".join([*series.key, series.total])
    return f"(SELECT {columns} FROM {business.summary_table.name} WHERE {series.time} >= '2015-01-01')"


def full(agg_func: str, value: str, n: int, prior: bool = False) -> str:
    """Build a rolling aggregate over ``n`` rows of window ``w`` that is null unless all ``n`` values are non-null."""
    frame = (
        f"(w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        if prior
        else f"(w ROWS {n - 1} PRECEDING)"
    )
    return f"(CASE WHEN count({value}) OVER {frame} = {n} THEN {agg_func}({value}) OVER {frame} END)"


def deviation(value: str, baseline: str) -> str:
    return f"(({value})::DOUBLE / nullif(({baseline})::DOUBLE, 0) - 1)"


def momentum_sql(value: str) -> str:
    return deviation(f"{value} * 125", full("sum", value, 125))


def pct_rank(value: str, n: int = 500) -> str:
    frame = f"(w ROWS {n - 1} PRECEDING)"
    min_rank = f"rank(ORDER BY {value}) OVER {frame}"
    max_rank = f"{n + 1} - rank(ORDER BY {value} DESC) OVER {frame}"
    return f"(CASE WHEN count({value}) OVER {frame} = {n} THEN ({min_rank} + {max_rank}) / 2 / {n} END)"


def points(fraction: str) -> str:
    return f"(round_even({fraction} * 100, 0) / 100 * 100)"


def decayed_sum_sql(values: str) -> str:
    """Build an exponentially weighted list sum, where the element ``i`` positions from the end has weight (13/14)^i."""
    return f"list_reduce({values}, lambda so_far, entry: so_far * 13 / 14 + entry)"


def rsi_sql(source: str, partition_by: str, order_by: str, value: str) -> str:
    """Build a subquery that adds an ``rsi`` column to ``source``."""
    window = f"WINDOW w AS (PARTITION BY {partition_by} ORDER BY {order_by})"
    gains, abs_changes = (
        decayed_sum_sql(f"list({expr}) OVER w")
        for expr in ("greatest(move, 0)", "abs(move)")
    )
    return f"""(
        SELECT * EXCLUDE (move), CASE WHEN row_number() OVER w >= 14 THEN 100 * {gains} / nullif({abs_changes}, 0) END AS rsi
        FROM (SELECT *, coalesce({value} - lag({value}) OVER w, 0)::DOUBLE AS move FROM {source} {window}) {window})"""


def volatility_sql(source: str, partition_by: str, order_by: str, value: str) -> str:
    """Build a subquery that adds ``growth`` (fractional change) and ``volatility`` (its 50-row standard deviation)."""
    window = f"WINDOW w AS (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"""(
        SELECT *, {full("stddev_samp", "growth", 50)} AS volatility
        FROM (
            SELECT *, {deviation("known", "lag(known) OVER w")} AS growth
            FROM (SELECT *, last_value({value} IGNORE NULLS) OVER w AS known FROM {source} {window}) {window}
        ) {window})"""


def windowed_from_sql(source: str, partition_by: str, order_by: str) -> str:
    """Build a FROM clause defining window ``w``. Rows are numbered first so all frames order ties consistently."""
    return f"""(SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS nth FROM {source})
        WINDOW w AS (PARTITION BY {partition_by} ORDER BY nth)"""


STAGED_TREATMENTS = valid_rows_sql(HOSPITAL)
TREATMENTS = valid_rows_sql(HOSPITAL_FACTS)
DISH_SALES = valid_rows_sql(RESTAURANT)
PRODUCT_SALES = valid_rows_sql(SUPERMARKET)
STORE_SALES = valid_rows_sql(STORES)
STORE_TOTALS = summary_rows_sql(STORES)

WINDOWED_TREATMENTS = windowed_from_sql(
    TREATMENTS, "patient_id", "treatment_date, treatment_id"
)
WINDOWED_DISH_SALES = windowed_from_sql(DISH_SALES, "dishid", "saledate, saleid")
WINDOWED_PRODUCT_SALES = windowed_from_sql(
    PRODUCT_SALES, "productid", "saledate, saleid"
)
WINDOWED_STORE_TOTALS = windowed_from_sql(STORE_TOTALS, "storeid", "saledate")

MATCH_ROWS = "(SELECT * EXCLUDE (loaded_at) FROM stg_football_matches WHERE match_date >= '2020-01-01')"
PLAYED_MATCHES = f"(SELECT DISTINCT * FROM {MATCH_ROWS} WHERE home_team <> away_team AND home_goals >= 0 AND away_goals >= 0)"


def unpivot_matches_sql(matches: str) -> str:
    return f"""(
        SELECT match_id, 'home' AS side, match_date, home_team AS team, home_goals AS goals, away_goals AS conceded
        FROM {matches}
        UNION ALL SELECT match_id, 'away', match_date, away_team, away_goals, home_goals FROM {matches})"""


def team_form_sql(matches: str) -> str:
    return f"""(
        SELECT * EXCLUDE (nth),
            CASE WHEN team IS NOT NULL THEN {full("avg", "goals", 5, prior=True)} END AS avg_goals_5,
            CASE WHEN team IS NOT NULL AND goals - conceded IS NOT NULL
                THEN sum(goals - conceded) OVER w END::BIGINT AS cum_goal_diff
        FROM {windowed_from_sql(unpivot_matches_sql(matches), "team", "match_date, match_id, side DESC")})"""
