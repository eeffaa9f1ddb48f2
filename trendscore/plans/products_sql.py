"""DuckDB SQL for the indicators and reports on product sales."""

from trendscore.plans.inputs_sql import (
    WINDOWED_PRODUCT_SALES,
    PRODUCT_SALES,
    STORE_SALES,
    windowed_from_sql,
    decayed_sum_sql,
    deviation,
    full,
    momentum_sql,
    rsi_sql,
)

_DAILY = f"""(
    SELECT productid, saledate::DATE AS sale_day, sum(revenue)::DECIMAL(28, 2) AS day_revenue
    FROM {PRODUCT_SALES} GROUP BY ALL)"""

HIGH_LOW_DISTANCE = f"""
SELECT saleid, productid, saledate, revenue,
    {full("max", "revenue", 250, prior=True)} AS prior_max, {full("min", "revenue", 250, prior=True)} AS prior_min,
    {deviation("revenue", "prior_max")} AS high, {deviation("revenue", "prior_min")} AS low
FROM {WINDOWED_PRODUCT_SALES}
"""

RUNNING_SUM = f"""
SELECT saleid, productid, saledate, revenue,
    CASE WHEN productid IS NOT NULL AND revenue IS NOT NULL THEN sum(revenue) OVER w END::DECIMAL(28, 2) AS cum_revenue
FROM {windowed_from_sql("(FROM stg_sales_product WHERE saledate IS NOT NULL)", "productid", "saledate, saleid")}
"""

# Limit the lookback to 600 rows, where the weight (5e-20) is negligible at double precision.
EWM_MEAN = f"""
WITH sales AS (
    SELECT *, coalesce(revenue > 0, false)::INT::DOUBLE AS observed, greatest(revenue, 0)::DOUBLE AS amount
    FROM stg_sales_product WHERE productid IS NOT NULL AND saledate IS NOT NULL
)
SELECT saleid, productid, saledate, revenue,
    CASE WHEN sum(observed) OVER w >= 14 THEN {decayed_sum_sql("list(amount) OVER (w ROWS 600 PRECEDING)")}
        / {decayed_sum_sql("list(observed) OVER (w ROWS 600 PRECEDING)")} END AS ewm_revenue
FROM {windowed_from_sql("sales", "productid", "saledate, saleid")}
"""

UPTREND_RATIO = f"""
SELECT saledate, count(*) AS n_rows, sum(is_above::INT)::BIGINT AS uptrend_count,
    uptrend_count / n_rows AS uptrend_ratio
FROM (SELECT saledate, revenue * 20 > {full("sum", "revenue", 20, prior=True)} AS is_above FROM {WINDOWED_PRODUCT_SALES})
GROUP BY saledate
"""

UPTREND_COUNT = f"SELECT saledate, uptrend_count FROM ({UPTREND_RATIO}) WHERE uptrend_count IS NOT NULL"

UPTREND_WINDOW_SWEEP = " UNION ALL ".join(f"""
    SELECT {n} AS window_rows, saledate, count(*) AS n_eligible, sum(is_above::INT)::BIGINT AS uptrend_count
    FROM (SELECT saledate, revenue * {n} > {full("sum", "revenue", n, prior=True)} AS is_above FROM {WINDOWED_PRODUCT_SALES})
    WHERE is_above IS NOT NULL GROUP BY saledate
    """ for n in (5, 20, 50, 125, 250))

ADVANCE_DECLINE_LINE = f"""
WITH moves AS (
    SELECT storeid, saledate, revenue - lag(revenue) OVER w AS move
    FROM {windowed_from_sql(STORE_SALES, "storeid, productid", "saledate, saleid")}
), dates AS (
    SELECT storeid, saledate, count(*) FILTER (move > 0) AS advances, count(*) FILTER (move < 0) AS declines
    FROM moves WHERE move IS NOT NULL GROUP BY ALL
)
SELECT storeid, saledate, advances, declines, (sum(advances - declines) OVER w)::BIGINT AS ad_line,
    {full("avg", "advances - declines", 25)} AS breadth_index
FROM {windowed_from_sql("dates", "storeid", "saledate")}
"""

HIGH_LOW_52_WEEKS = f"""
SELECT *, count(*) OVER w AS days_sold, max(day_revenue) OVER w AS high_52w, min(day_revenue) OVER w AS low_52w,
    {deviation("day_revenue", "high_52w")} AS from_high, {deviation("day_revenue", "low_52w")} AS from_low
FROM {_DAILY}
WINDOW w AS (PARTITION BY productid ORDER BY sale_day
    RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

UPTREND_20_DAYS = f"""
WITH daily AS (
    SELECT storeid, productid, saledate::DATE AS sale_day, sum(revenue) AS sold FROM {STORE_SALES} GROUP BY ALL
), compared AS (
    SELECT *, sale_day - min(sale_day) OVER w >= 20 AS is_eligible,
        sum(sold) OVER (w RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS earlier
    FROM daily WINDOW w AS (PARTITION BY storeid, productid ORDER BY sale_day)
)
SELECT storeid, sale_day, count(*) AS products_sold, count(*) FILTER (is_eligible) AS products_eligible,
    count(*) FILTER (is_eligible AND sold * 20 > coalesce(earlier, 0)) AS products_rising
FROM compared GROUP BY ALL
"""

PRODUCT_RSI_SCREEN = f"""
SELECT productid, nth AS n_days, sale_day AS last_day, rsi, {momentum_sql("day_revenue")} AS momentum
FROM {windowed_from_sql(rsi_sql(_DAILY, "productid", "sale_day", "day_revenue"), "productid", "sale_day")}
QUALIFY lead(sale_day) OVER w IS NULL AND nth >= 14
"""

REVENUE_ROLLUP = f"""
SELECT ['store_month', 'store', 'month', 'all'][grouping(storeid, sale_month) + 1] AS grain, storeid, sale_month,
    count(*) AS n_rows, count(DISTINCT productid) AS n_products, count(DISTINCT saledate::DATE) AS n_days,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, date_trunc('month', saledate)::DATE AS sale_month FROM {STORE_SALES})
GROUP BY CUBE (storeid, sale_month) HAVING count(*) > 0
"""
