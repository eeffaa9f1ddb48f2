"""DuckDB SQL that computes the final result of each sales stream as a single batch query."""

from trendscore.plans.health_sql import report_sql
from trendscore.plans.inputs import SUPERMARKET
from trendscore.plans.inputs_sql import DISH_SALES, STORE_SALES, windowed_from_sql, full

STREAM_STORE_DAILY_TOTALS = f"""
SELECT storeid, saledate::DATE AS sale_day, count(*) AS n_sales, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM (SELECT DISTINCT * FROM {STORE_SALES}) WHERE loadedat <= saledate + INTERVAL 168 HOURS GROUP BY ALL
"""

STREAM_NEW_HIGH_ALERTS = f"""
WITH sales AS (
    SELECT DISTINCT * FROM stg_sales_product WHERE productid IS NOT NULL AND revenue > 0
), ranged AS (
    SELECT *, {full("max", "revenue", 250, prior=True)} AS high, {full("min", "revenue", 250, prior=True)} AS low
    FROM {windowed_from_sql("sales", "productid", "loadedat, saleid")}
)
SELECT saleid, productid, loadedat, revenue, if(revenue > high, 'high', 'low') AS alert,
    if(revenue > high, high, low) AS previous_extreme
FROM ranged WHERE revenue > high OR revenue < low
"""

STREAM_SUPERMARKET_SCORE = report_sql(SUPERMARKET)

STREAM_SLIDING_ACTIVITY = f"""
SELECT dishid, date_trunc('week', saledate)::TIMESTAMP - to_weeks(back::INT) AS window_start, count(*) AS n_sales,
    sum(revenue)::DECIMAL(28, 2) AS revenue, max(revenue) AS best_sale
FROM (SELECT *, unnest(range(4)) AS back FROM {DISH_SALES})
WHERE loadedat <= saledate + INTERVAL 720 HOURS GROUP BY 1, 2
"""

STREAM_SALES_SUMMARY_JOIN = f"""
SELECT saleid, s.storeid, s.saledate, revenue, t.storeid IS NOT NULL AS is_matched, marketvalue,
    CASE WHEN marketvalue > 0 THEN revenue::DOUBLE / marketvalue END AS revenue_share
FROM (SELECT DISTINCT * FROM {STORE_SALES} WHERE saledate >= '2015-01-01') s
LEFT JOIN stg_store_summary t ON t.storeid = s.storeid AND t.saledate = s.saledate
    AND t.loadedat BETWEEN s.loadedat - INTERVAL 168 HOURS AND s.loadedat + INTERVAL 168 HOURS
"""
