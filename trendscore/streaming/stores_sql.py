"""DuckDB SQL that computes the final result of the store totals stream as a single batch query."""

from trendscore.plans.stores_sql import RSI

STREAM_STORE_RSI = f"""
SELECT storeid, count(*) AS n_rows, max(saledate) AS last_saledate, last(rsi ORDER BY saledate) AS rsi
FROM ({RSI}) GROUP BY storeid
"""
