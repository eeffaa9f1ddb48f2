"""DuckDB SQL for the data quality checks."""

from trendscore.plans.inputs import BUSINESSES
from trendscore.plans.inputs_sql import (
    WINDOWED_STORE_TOTALS,
    STORE_SALES,
    STORE_TOTALS,
    valid_rows_sql,
)

DETAIL_VALIDATION = " UNION ALL ".join(f"""
    SELECT '{business.detail_table.name}' AS source_table,
        CASE WHEN {business.panel.entity} IS NULL THEN 'null_entity'
            WHEN {business.panel.time} IS NULL THEN 'null_date'
            WHEN {business.panel.amount} IS NULL THEN 'null_amount'
            WHEN {business.panel.amount} < 0 THEN 'negative_amount'
            WHEN {business.panel.amount} = 0 THEN 'zero_amount'
            ELSE 'accepted' END AS verdict,
        count(*) AS n_rows, count(*) - count(DISTINCT whole_row) AS n_repeats,
        sum({business.panel.amount})::DECIMAL(28, 2) AS total_amount
    FROM {business.detail_table.name} whole_row GROUP BY ALL
    """ for business in BUSINESSES)

MATCH_VALIDATION = """
WITH listed AS (SELECT team_id, count(*) AS n FROM stg_football_teams GROUP BY ALL)
SELECT match_id, copies,
    CASE WHEN match_date IS NULL THEN 'undated'
        WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
        WHEN home_team = away_team THEN 'same_team'
        WHEN home_goals IS NULL AND away_goals IS NULL THEN 'unplayed'
        WHEN (home_goals >= 0 AND away_goals >= 0) IS NOT TRUE THEN 'bad_goals'
        WHEN match_id > min(match_id) OVER (PARTITION BY match_date, home_team, away_team) THEN 'reentered'
        WHEN h.n IS NULL OR a.n IS NULL THEN 'unknown_team'
        WHEN h.n > 1 OR a.n > 1 THEN 'ambiguous_team'
        ELSE 'ok' END AS verdict
FROM (SELECT *, count(*) AS copies FROM stg_football_matches GROUP BY ALL)
LEFT JOIN listed h ON h.team_id = home_team LEFT JOIN listed a ON a.team_id = away_team
"""

SUMMARY_VALIDATION = f"""
WITH islands AS (
    SELECT *, nth - count(marketvalue) OVER w AS filled_run,
        nth - row_number() OVER (PARTITION BY storeid, marketvalue ORDER BY nth) AS stuck_run
    FROM {WINDOWED_STORE_TOTALS}
), sized AS (
    SELECT *, count(marketvalue) OVER (PARTITION BY storeid, filled_run) AS filled,
        count(marketvalue) OVER (PARTITION BY storeid, marketvalue, stuck_run) AS stuck
    FROM islands
)
SELECT storeid, count(*) AS n_rows,
    max(saledate)::DATE - min(saledate)::DATE + 1 - count(DISTINCT saledate::DATE) AS missing_days,
    count(*) - count(marketvalue) AS null_totals, count(*) FILTER (marketvalue <= 0) AS nonpositive_totals,
    max(filled) AS longest_filled, max(stuck) AS longest_stuck, count(*) >= 674 AS long_enough
FROM sized GROUP BY storeid
"""

STORE_RECONCILIATION = f"""
WITH sold AS (
    SELECT storeid, saledate, count(*) AS n, sum(revenue) AS taken
    FROM {STORE_SALES} WHERE saledate >= '2015-01-01' GROUP BY ALL
)
SELECT storeid, saledate,
    CASE WHEN booked.storeid IS NULL THEN 'detail_only' WHEN n IS NULL THEN 'summary_only' ELSE 'both' END AS status,
    coalesce(n, 0) AS n_rows, coalesce(taken, 0)::DECIMAL(28, 2) AS revenue, marketvalue,
    (marketvalue - coalesce(taken, 0))::DECIMAL(29, 2) AS difference
FROM {STORE_TOTALS} booked FULL JOIN sold USING (storeid, saledate)
"""

LOAD_DELAY_PROFILE = " UNION ALL ".join(f"""
    SELECT '{business.detail_table.name}' AS source_table,
        ({business.detail_table.loaded}::DATE - {business.panel.time}::DATE)::INT AS delay_days, count(*) AS n_rows,
        sum(n_rows) OVER (ORDER BY delay_days) / sum(n_rows) OVER () AS share_loaded
    FROM {valid_rows_sql(business)} GROUP BY delay_days
    """ for business in BUSINESSES)
