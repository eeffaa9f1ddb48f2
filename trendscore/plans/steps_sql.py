"""DuckDB SQL for the individual report steps."""

from trendscore.plans.health_sql import POINT_COLUMNS, scored
from trendscore.plans.inputs import HOSPITAL_FACTS, STORES
from trendscore.plans.inputs_sql import (
    WINDOWED_DISH_SALES,
    WINDOWED_STORE_TOTALS,
    MATCH_ROWS,
    PRODUCT_SALES,
    STAGED_TREATMENTS,
    STORE_TOTALS,
    TREATMENTS,
    windowed_from_sql,
    deviation,
    full,
    pct_rank,
    points,
    unpivot_matches_sql,
)
from trendscore.plans.loads_sql import DISH_FEED_LOAD
from trendscore.plans.patients_sql import PRIOR_ROLLING_MEAN
from trendscore.plans.stores_sql import MOMENTUM, PCT_CHANGE, RELATIVE_VOLATILITY, RSI

_DISH_SALE = "dishid, saledate, saleid, revenue"
_STORE_TOTAL = "storeid, saledate, marketvalue"

TABLE_SCAN = "SELECT * FROM stg_patient_treatment"

PROJECT = "SELECT productid, saledate, revenue FROM stg_sales_product"

RENAME_COLUMNS = """
SELECT * FROM stg_patient_treatment AS renamed (treatment_id, patient_id, treatment_date, treatment_cost, loaded_at)
"""

DERIVE_COLUMNS = """
SELECT *, saledate::DATE AS sale_day, (loadedat::DATE - saledate::DATE)::INT AS days_to_load,
    dishid IS NOT NULL AND saledate IS NOT NULL AND (revenue > 0) IS TRUE AS is_usable
FROM stg_sales
"""

CAST_TIME = f"SELECT line_id, saledate FROM ({DISH_FEED_LOAD}) WHERE status = 'ok'"

AUDIT_TIMESTAMP = f"SELECT *, localtimestamp AS createddatetime FROM {STORE_TOTALS}"

FILTER_POSITIVE = "SELECT * FROM stg_sales_product WHERE revenue > 0"

FILTER_SINCE = f"SELECT * FROM {MATCH_ROWS}"

SORT_BY_TIME = f"SELECT * FROM {MATCH_ROWS} ORDER BY match_date, match_id"

SORT_BY_ENTITY_TIME = f"SELECT patient_id, treatment_date, treatment_id, treatment_cost FROM {TREATMENTS} ORDER BY ALL"

UNION_ALL = f"""
SELECT dishid, saledate, revenue FROM stg_sales
UNION ALL SELECT dishid, saledate, revenue FROM ({DISH_FEED_LOAD}) WHERE status = 'ok'
"""

UNPIVOT_SIDES = f"SELECT * FROM {unpivot_matches_sql(MATCH_ROWS)}"

DIFFERENCE = (
    f"SELECT *, goals - conceded AS goal_diff FROM {unpivot_matches_sql(MATCH_ROWS)}"
)

DIMENSION_JOIN = f"""
SELECT * EXCLUDE (team_id) FROM {unpivot_matches_sql(MATCH_ROWS)} LEFT JOIN stg_football_teams ON team IS NOT DISTINCT FROM team_id
"""

PRIOR_ROLLING_MAX = f"SELECT {_DISH_SALE}, {full('max', 'revenue', 250, prior=True)} AS prior_max FROM {WINDOWED_DISH_SALES}"

PRIOR_ROLLING_MIN = f"SELECT {_DISH_SALE}, {full('min', 'revenue', 250, prior=True)} AS prior_min FROM {WINDOWED_DISH_SALES}"

DROP_NULLS = f"""
SELECT {_DISH_SALE}, {full("avg", "revenue", 20, prior=True)}::DOUBLE AS baseline
FROM {WINDOWED_DISH_SALES} QUALIFY baseline IS NOT NULL
"""

RELATIVE_DEVIATION = (
    f"SELECT *, {deviation('revenue', 'baseline')} AS deviation FROM ({DROP_NULLS})"
)

ABOVE_BASELINE = f"""
SELECT {_DISH_SALE}, revenue * 20 > {full("sum", "revenue", 20, prior=True)} AS is_uptrend FROM {WINDOWED_DISH_SALES}
"""

COUNT_TRUE_BY_DATE = f"""
SELECT saledate, count(*) FILTER (is_uptrend) AS uptrend
FROM ({ABOVE_BASELINE}) WHERE is_uptrend IS NOT NULL GROUP BY ALL
"""

COUNT_BY_DATE = (
    f"SELECT saledate, count(*) AS num_products_sold FROM {PRODUCT_SALES} GROUP BY ALL"
)

DIRECTION_FLAG = f"""
SELECT patientid, treatmentdate, treatmentid, loadedat, treatmentcost,
    sign(treatmentcost - lag(treatmentcost) OVER w)::INT AS flag
FROM {windowed_from_sql(STAGED_TREATMENTS, "patientid", "treatmentdate, treatmentid, loadedat")} QUALIFY flag IS NOT NULL
"""

PIVOT_COUNT = f"""
SELECT treatmentdate, nullif(count(*) FILTER (flag = 1), 0) AS increased,
    nullif(count(*) FILTER (flag = -1), 0) AS decreased, nullif(count(*) FILTER (flag = 0), 0) AS stable
FROM ({DIRECTION_FLAG}) GROUP BY ALL
"""

FILL_NULLS = f"""
SELECT treatmentdate, coalesce(increased, 0) AS increased, coalesce(decreased, 0) AS decreased,
    coalesce(stable, 0) AS stable
FROM ({PIVOT_COUNT})
"""

ROLLING_MEAN = f"SELECT {_STORE_TOTAL}, {full('avg', 'marketvalue', 125)}::DOUBLE AS rolling_mean FROM {WINDOWED_STORE_TOTALS}"

ROLLING_STD = f"SELECT {_STORE_TOTAL}, {full('stddev_samp', 'marketvalue', 50)} AS rolling_std FROM {WINDOWED_STORE_TOTALS}"

SERIES_DIFF = f"SELECT {_STORE_TOTAL}, total_change FROM ({PCT_CHANGE})"

GAIN_LOSS_SPLIT = f"""
SELECT *, greatest(total_change, 0) AS gain, greatest(-total_change, 0) AS loss FROM ({SERIES_DIFF})
"""

PIPE_TRANSFORM = f"""
SELECT storeid, saledate, m.marketvalue, momentum, relative_volatility, rsi
FROM ({MOMENTUM}) m JOIN ({RELATIVE_VOLATILITY}) USING (storeid, saledate) JOIN ({RSI}) USING (storeid, saledate)
"""

SPINE_JOIN = f"""
SELECT series AS storeid, dated AS saledate, total AS marketvalue, uptrend, breadth, activity FROM {scored(STORES)}
"""

RATIO = f"""
SELECT treatment_date, sum(is_uptrend::INT) / count(*) AS ratio_uptrend FROM ({PRIOR_ROLLING_MEAN}) GROUP BY ALL
"""

ROUND_PERCENT = f"SELECT *, {points('ratio_uptrend')} AS points FROM ({RATIO})"

PERCENTILE_NORMALIZE = f"""
SELECT {_STORE_TOTAL}, momentum, {points(pct_rank("marketvalue"))} AS marketvalue_points,
    {points(pct_rank("momentum"))} AS momentum_points
FROM {windowed_from_sql(f"({MOMENTUM})", "storeid", "saledate")}
"""

ROW_MEAN = f"SELECT dated AS treatment_date, {POINT_COLUMNS}, mean_points FROM {scored(HOSPITAL_FACTS)}"

COMPOSITE_SCORE = f"""
SELECT series AS storeid, dated AS saledate, {POINT_COLUMNS}, score AS health_score FROM {scored(STORES)}
"""
