"""DuckDB SQL for the store revenue indicators."""

from trendscore.plans.inputs_sql import (
    WINDOWED_STORE_TOTALS,
    STORE_TOTALS,
    windowed_from_sql,
    deviation,
    full,
    momentum_sql,
    rsi_sql,
    volatility_sql,
)

_VOLATILE = volatility_sql(STORE_TOTALS, "storeid", "saledate", "marketvalue")

PCT_CHANGE = f"""
SELECT storeid, saledate, marketvalue, (marketvalue - lag(marketvalue) OVER w)::DECIMAL(19, 2) AS total_change,
    growth AS pct_change
FROM {windowed_from_sql(_VOLATILE, "storeid", "saledate")}
"""

MOMENTUM = f"""
SELECT storeid, saledate, marketvalue, {full("avg", "marketvalue", 125)}::DOUBLE AS trend,
    {momentum_sql("marketvalue")} AS momentum
FROM {WINDOWED_STORE_TOTALS}
"""

RELATIVE_VOLATILITY = f"""
SELECT storeid, saledate, volatility, {momentum_sql("volatility")} AS relative_volatility
FROM {windowed_from_sql(_VOLATILE, "storeid", "saledate")}
"""

RSI = f"SELECT * FROM {rsi_sql(STORE_TOTALS, 'storeid', 'saledate', 'marketvalue')}"

MOMENTUM_LEADERS = f"""
SELECT saledate, row_number() OVER (PARTITION BY saledate ORDER BY momentum DESC, storeid)::INT AS place,
    storeid, momentum, count(*) OVER (PARTITION BY saledate) AS n_ranked
FROM ({MOMENTUM}) WHERE momentum IS NOT NULL QUALIFY place <= 5
"""

MOVING_AVERAGE_CROSSOVERS = f"""
WITH sums AS (
    SELECT storeid, saledate, {full("sum", "marketvalue", 25)} AS fast, {full("sum", "marketvalue", 125)} AS slow
    FROM {WINDOWED_STORE_TOTALS}
)
SELECT storeid, saledate, CASE WHEN fast * 5 > slow THEN 'up' ELSE 'down' END AS direction,
    fast::DOUBLE / 25 AS fast_mean, slow::DOUBLE / 125 AS slow_mean
FROM {windowed_from_sql("sums", "storeid", "saledate")}
QUALIFY (fast * 5 > slow) <> lag(fast * 5 > slow) OVER w
"""

REVENUE_ANOMALIES = f"""
SELECT *, (marketvalue - baseline) / nullif(deviation, 0) AS z_score
FROM (
    SELECT storeid, saledate, marketvalue, {full("avg", "marketvalue", 50, prior=True)}::DOUBLE AS baseline,
        {full("stddev_samp", "marketvalue * 100", 50, prior=True)} / 100 AS deviation
    FROM {WINDOWED_STORE_TOTALS}
) WHERE abs(z_score) > 3
"""

STORE_CHAIN_BETA = f"""
WITH pairs AS (
    SELECT storeid, saledate, s.marketvalue AS own, m.marketvalue AS market
    FROM {STORE_TOTALS} s JOIN stg_market_summary m USING (saledate) WHERE own > 0 AND market > 0
), changes AS (
    SELECT storeid, saledate, {deviation("own", "lag(own) OVER w")} AS y,
        {deviation("market", "lag(market) OVER w")} AS x
    FROM {windowed_from_sql("pairs", "storeid", "saledate")}
), spreads AS (
    SELECT storeid, saledate, {full("var_pop", "x", 125)} AS xx, {full("var_pop", "y", 125)} AS yy,
        covar_pop(x, y) OVER (w ROWS 124 PRECEDING) AS xy
    FROM {windowed_from_sql("changes", "storeid", "saledate")}
)
SELECT storeid, saledate, xy / nullif(sqrt(xx * yy), 0) AS correlation, xy / nullif(xx, 0) AS beta FROM spreads
"""

RSI_SIGNAL_BACKTEST = f"""
SELECT least(floor(rsi / 10) * 10, 90)::INT AS rsi_band, count(*) AS n_cases,
    avg({deviation("coming", "past")}) AS mean_outcome, avg((coming > past)::INT) AS share_up
FROM (
    SELECT rsi, {full("sum", "marketvalue", 25)} AS past,
        sum(marketvalue) OVER (w ROWS BETWEEN 1 FOLLOWING AND 25 FOLLOWING) AS coming,
        count(marketvalue) OVER (w ROWS BETWEEN 1 FOLLOWING AND 25 FOLLOWING) AS n_coming
    FROM {windowed_from_sql(f"({RSI})", "storeid", "saledate")}
) WHERE rsi IS NOT NULL AND past > 0 AND n_coming = 25 GROUP BY ALL
"""

STORE_CALENDAR_FILL = """
WITH days AS (
    SELECT storeid, unnest(generate_series(min(saledate)::DATE, max(saledate)::DATE, INTERVAL 1 DAY))::DATE AS sale_day
    FROM stg_store_summary GROUP BY storeid
)
SELECT d.storeid, sale_day,
    EXISTS (FROM stg_store_summary b WHERE b.storeid = d.storeid AND b.saledate::DATE = sale_day) AS booked,
    marketvalue, (sale_day - k.saledate::DATE)::INT AS age_days
FROM days d ASOF LEFT JOIN (FROM stg_store_summary WHERE marketvalue IS NOT NULL) k
    ON d.storeid = k.storeid AND sale_day + INTERVAL 1 DAY > k.saledate
"""
