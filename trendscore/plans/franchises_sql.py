"""DuckDB SQL for the reports on franchise stores."""

from trendscore.plans.inputs import FRANCHISES
from trendscore.plans.inputs_sql import (
    windowed_from_sql,
    deviation,
    full,
    momentum_sql,
    summary_rows_sql,
    valid_rows_sql,
)

INDICATOR_LEAD_LAG = f"""
    WITH compared AS (
        SELECT storeid, saledate, revenue * 20 > {full("sum", "revenue", 20, prior=True)} AS is_up,
            sign(revenue - lag(revenue) OVER w) AS direction,
            {deviation("revenue", full("max", "revenue", 250, prior=True))} AS high,
            {deviation("revenue", full("min", "revenue", 250, prior=True))} AS low
        FROM {windowed_from_sql(valid_rows_sql(FRANCHISES), "storeid, productid", "saledate, revenue")}),
    dates AS (
        SELECT storeid, saledate, count(*) AS n_rows, sum(is_up::INT) / count(*) AS uptrend, sum(direction) AS net,
            avg(high) AS high, avg(low) AS low
        FROM compared GROUP BY ALL),
    active AS (SELECT *, {full("avg", "n_rows", 50)} AS activity FROM {windowed_from_sql("dates", "storeid", "saledate")}),
    broad AS (
        SELECT storeid, saledate, {full("avg", "net", 25)} AS breadth
        FROM {windowed_from_sql("(FROM dates WHERE net IS NOT NULL)", "storeid", "saledate")}),
    totals AS (
        SELECT storeid, saledate, nth, {momentum_sql("marketvalue")} AS momentum
        FROM {windowed_from_sql(summary_rows_sql(FRANCHISES), "storeid", "saledate")}),
    signals AS (
        SELECT storeid, totals.nth, unnest(['uptrend', 'breadth', 'activity', 'high', 'low']) AS indicator,
            unnest([uptrend, breadth, activity, high, low]) AS x
        FROM totals LEFT JOIN active USING (storeid, saledate) LEFT JOIN broad USING (storeid, saledate)),
    led AS (SELECT *, unnest(range(0, 57, 7))::INT AS lead_rows FROM signals)
    SELECT led.storeid, indicator, lead_rows, count(x + momentum) AS n_pairs,
        CASE WHEN n_pairs >= 50 AND isfinite(corr(x, momentum)) THEN corr(x, momentum) END AS correlation
    FROM led LEFT JOIN totals ON totals.storeid = led.storeid AND totals.nth = led.nth + lead_rows
    GROUP BY 1, 2, 3"""
