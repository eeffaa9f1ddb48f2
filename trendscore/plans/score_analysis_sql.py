"""DuckDB SQL for score change attribution and for consecutive runs of low and high scores."""

from trendscore.operators.score import COMPONENTS
from trendscore.plans.health_sql import scored
from trendscore.plans.inputs import HOSPITAL, HOSPITAL_FACTS, STORES

_EFFECTS = ", ".join(
    f"""coalesce((b.{name}_points - 50) / b.n_components, 0) - coalesce((a.{name}_points - 50) / a.n_components, 0)
        AS {name}_effect"""
    for name in COMPONENTS
)
_COVERAGE_CHANGED = " OR ".join(
    f"(a.{name}_points IS NULL) <> (b.{name}_points IS NULL)" for name in COMPONENTS
)
_SCORE_CHANGE_COLUMNS = f"round(b.score - a.score) AS score_change, {_EFFECTS}, {_COVERAGE_CHANGED} AS coverage_changed"

SCORE_CHANGE_ATTRIBUTION = f"""
WITH stores AS {scored(STORES)}
SELECT b.series AS storeid, b.dated AS saledate, b.score AS health_score, {_SCORE_CHANGE_COLUMNS}
FROM stores b ASOF JOIN stores a ON a.series = b.series AND b.dated > a.dated WHERE score_change IS NOT NULL
"""

HOSPITAL_SCORE_GAP = f"""
SELECT dated AS treatment_date, a.score AS staged_score, b.score AS fact_score, {_SCORE_CHANGE_COLUMNS}
FROM {scored(HOSPITAL)} a JOIN {scored(HOSPITAL_FACTS)} b USING (dated) WHERE score_change IS NOT NULL
"""

SCORE_REGIME_SPELLS = f"""
WITH labelled AS (
    SELECT *, round(score) AS whole, CASE WHEN whole <= 30 THEN 'low' WHEN whole >= 70 THEN 'high' END AS regime,
        row_number() OVER (PARTITION BY series ORDER BY dated)
            - row_number() OVER (PARTITION BY series, regime ORDER BY dated) AS spell
    FROM {scored(STORES)}
), spells AS (
    SELECT series AS storeid, regime, min(dated) AS spell_start, max(dated) AS spell_end, count(*) AS n_dates,
        avg(whole) AS mean_score, max(greatest(30 - whole, whole - 70)) AS depth,
        [{", ".join(f"avg(round({name}_points))" for name in COMPONENTS)}] AS means
    FROM labelled WHERE regime IS NOT NULL GROUP BY series, regime, spell
)
SELECT * EXCLUDE (means, main_points), {list(COMPONENTS)}[list_position(means, main_points)] AS main_component,
    main_points
FROM (SELECT *, if(regime = 'low', list_min(means), list_max(means)) AS main_points FROM spells)
"""
