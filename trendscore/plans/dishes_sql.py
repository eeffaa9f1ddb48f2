"""DuckDB reference queries for the indicators and reports on dish sales."""

from trendscore.plans.inputs_sql import (
    WINDOWED_DISH_SALES,
    DISH_SALES,
    windowed_from_sql,
    full,
    pct_rank,
    points,
)

ENTITY_DIFF = f"""
SELECT saleid, dishid, saledate, revenue, (revenue - lag(revenue) OVER w)::DECIMAL(19, 2) AS revenue_change,
    sign(revenue_change)::INT AS direction, greatest(revenue_change, 0) AS gain, greatest(-revenue_change, 0) AS loss
FROM {WINDOWED_DISH_SALES}
"""

ROLLING_PCT_RANK = f"""
SELECT *, {points("pct_rank")} AS points
FROM (SELECT saleid, dishid, saledate, revenue, {pct_rank("revenue")} AS pct_rank FROM {WINDOWED_DISH_SALES})
"""

BREADTH_INDEX = f"""
SELECT *, {full("avg", "net_demand", 25)} AS demand_index
FROM (
    SELECT saledate, count(*) FILTER (direction = 1) AS increased, count(*) FILTER (direction = -1) AS decreased,
        count(*) FILTER (direction = 0) AS stable, increased - decreased AS net_demand
    FROM ({ENTITY_DIFF}) WHERE direction IS NOT NULL GROUP BY saledate
) WINDOW w AS (ORDER BY saledate)
"""

NEW_HIGHS_LOWS_INDEX = f"""
WITH compared AS (
    SELECT saledate, revenue > {full("max", "revenue", 250, prior=True)} AS is_high,
        revenue < {full("min", "revenue", 250, prior=True)} AS is_low
    FROM {WINDOWED_DISH_SALES}
), dates AS (
    SELECT saledate, count(*) AS n_eligible, count(*) FILTER (is_high) AS new_highs,
        count(*) FILTER (is_low) AS new_lows
    FROM compared WHERE is_high IS NOT NULL GROUP BY saledate
)
SELECT *, {full("avg", "new_highs - new_lows", 50)} AS high_low_index FROM dates WINDOW w AS (ORDER BY saledate)
"""

LATE_ROW_RESTATEMENT = f"""
WITH sales AS (
    SELECT *, false AS first_report FROM {DISH_SALES}
    UNION ALL SELECT *, true FROM {DISH_SALES} WHERE loadedat <= saledate + INTERVAL 48 HOURS
), moves AS (
    SELECT saledate, first_report, sign(revenue - lag(revenue) OVER w) AS move
    FROM {windowed_from_sql("sales", "first_report, dishid", "saledate, saleid")}
)
SELECT saledate, count(*) FILTER (first_report) AS rows_on_time, count(*) FILTER (NOT first_report) AS rows_final,
    coalesce(sum(move) FILTER (first_report), 0)::BIGINT AS net_on_time,
    coalesce(sum(move) FILTER (NOT first_report), 0)::BIGINT AS net_final,
    rows_on_time <> rows_final OR net_on_time <> net_final AS restated
FROM moves GROUP BY saledate
"""

TOP_SELLERS = f"""
WITH monthly AS (
    SELECT date_trunc('month', saledate)::DATE AS sale_month, dishid, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM {DISH_SALES} GROUP BY ALL
), placed AS (
    SELECT sale_month, row_number() OVER (PARTITION BY sale_month ORDER BY revenue DESC, dishid)::INT AS place,
        dishid, revenue, revenue::DOUBLE / sum(revenue) OVER (PARTITION BY sale_month) AS revenue_share
    FROM monthly
)
SELECT p.*, earlier.place AS previous_place
FROM placed p LEFT JOIN placed earlier
    ON earlier.dishid = p.dishid AND earlier.sale_month + INTERVAL 1 MONTH = p.sale_month
WHERE p.place <= 10
"""
