"""DuckDB SQL for the health scores."""

from trendscore.plans.inputs import (
    HOSPITAL,
    HOSPITAL_FACTS,
    RESTAURANT,
    STORES,
    SUPERMARKET,
    BusinessConfig,
)
from trendscore.plans.inputs_sql import (
    windowed_from_sql,
    full,
    momentum_sql,
    pct_rank,
    points,
    summary_rows_sql,
    valid_rows_sql,
    rsi_sql,
    volatility_sql,
)

POINT_COLUMNS = "momentum_points, volatility_points, uptrend_points, breadth_points, activity_points"


def score_rows_sql(details: str, summary: str) -> str:
    """Build SQL to score ``summary`` (series, dated, total) using ``details`` (series, entity, dated, turn, amount)."""
    point_columns = POINT_COLUMNS.split(", ")
    points_sum = " + ".join(f"coalesce({name}, 0)" for name in point_columns)
    non_null_count = " + ".join(f"({name} IS NOT NULL)::INT" for name in point_columns)
    window = "WINDOW w AS (PARTITION BY series ORDER BY dated)"
    return f"""(
        WITH compared AS (
            SELECT series, dated, amount * 20 > {full("sum", "amount", 20, prior=True)} AS is_above,
                sign(amount - lag(amount) OVER w) AS direction
            FROM {windowed_from_sql(details, "series, entity", "dated, turn")}
        ), daily AS (
            SELECT series, dated, count(*) AS n_rows, sum(is_above::INT) / count(*) AS uptrend, sum(direction) AS net
            FROM compared GROUP BY ALL
        ), activity AS (
            SELECT series, dated, uptrend, {full("sum", "n_rows", 50)} / 50 AS activity FROM daily {window}
        ), breadth AS (
            SELECT series, dated, {full("sum", "net", 25)} / 25 AS breadth FROM daily WHERE net IS NOT NULL {window}
        ), totals AS (
            SELECT series, dated, total, rsi, {momentum_sql("total")} AS momentum, {momentum_sql("volatility")} AS unrest
            FROM {volatility_sql(rsi_sql(summary, "series", "dated", "total"), "series", "dated", "total")} {window}
        ), ranked AS (
            SELECT series, dated, total, rsi, uptrend, breadth, activity,
                {points(pct_rank("momentum"))} AS momentum_points,
                {points(pct_rank("unrest"))} AS volatility_points,
                {points(pct_rank("uptrend"))} AS uptrend_points,
                {points(pct_rank("breadth"))} AS breadth_points,
                {points(pct_rank("activity"))} AS activity_points
            FROM totals LEFT JOIN activity USING (series, dated) LEFT JOIN breadth USING (series, dated) {window}
        )
        SELECT *, {non_null_count} AS n_components, ({points_sum}) / nullif(n_components, 0) AS mean_points,
            {points("mean_points / 100")} AS score
        FROM ranked)"""


def scored(business: BusinessConfig) -> str:
    panel, series = business.panel, business.series
    group_key = series.by[0] if series.by else "0"
    return score_rows_sql(
        f"""(SELECT {group_key} AS series, {panel.entity} AS entity, {panel.time} AS dated,
            row({", ".join(panel.tiebreak)}) AS turn, {panel.amount} AS amount FROM {valid_rows_sql(business)})""",
        f"(SELECT {group_key} AS series, {series.time} AS dated, {series.total} AS total FROM {summary_rows_sql(business)})",
    )


def report_sql(business: BusinessConfig, *extra_columns: str) -> str:
    series = business.series
    columns = [
        f"dated AS {series.time}",
        f"score AS {business.score_name}",
        f"total AS {series.total}",
        *extra_columns,
    ]
    return f"SELECT {', '.join([f'series AS {name}' for name in series.by] + columns)} FROM {scored(business)}"


HOSPITAL_HEALTH = report_sql(HOSPITAL, "rsi", "localtimestamp AS createddatetime")
HOSPITAL_METRICS = report_sql(
    HOSPITAL_FACTS, "rsi", "localtimestamp AS created_datetime"
)
RESTAURANT_HEALTH = report_sql(RESTAURANT, "rsi", "localtimestamp AS createddatetime")
SUPERMARKET_HEALTH = report_sql(SUPERMARKET, "rsi", "localtimestamp AS createddatetime")
STORE_HEALTH = report_sql(STORES, "rsi")

STORE_SCORE_LEADERBOARD = f"""
SELECT saledate, row_number() OVER (PARTITION BY saledate ORDER BY health_score DESC, storeid)::INT AS place,
    storeid, health_score
FROM ({STORE_HEALTH}) WHERE health_score IS NOT NULL QUALIFY place <= 5
"""

HEALTH_COMPONENTS = f"""
SELECT dated AS saledate, {POINT_COLUMNS}, n_components, score AS restaurant_health_score FROM {scored(RESTAURANT)}
"""

HOSPITAL_SCORE_AS_OF = f"""
WITH known AS (
    SELECT * FROM stg_patient_treatment WHERE loadedat < '2018-01-01'
    QUALIFY row_number() OVER (PARTITION BY treatmentid ORDER BY loadedat DESC) = 1
), details AS (
    SELECT 0 AS series, patientid AS entity, treatmentdate AS dated, treatmentid AS turn, treatmentcost AS amount
    FROM known WHERE patientid IS NOT NULL AND treatmentdate IS NOT NULL AND treatmentcost > 0
), summary AS (
    SELECT 0 AS series, treatmentdate AS dated, totalcost AS total
    FROM {summary_rows_sql(HOSPITAL)} WHERE treatmentdate < '2018-01-01'
)
SELECT dated AS treatmentdate, score AS hospital_health_score, total AS totalcost
FROM {score_rows_sql("details", "summary")}
"""

EVENT_HOURLY_HEALTH = f"""
WITH details AS (
    SELECT 0 AS series, user_id AS entity, date_trunc('hour', ts) AS dated, row(ts, event_id, value) AS turn,
        value::DECIMAL(18, 2) AS amount
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value BETWEEN 0.01 AND 1e12
), summary AS (
    SELECT series, dated, sum(amount)::DECIMAL(28, 2) AS total FROM details GROUP BY ALL
)
SELECT dated AS event_hour, score AS health_score, total FROM {score_rows_sql("details", "summary")}
"""
