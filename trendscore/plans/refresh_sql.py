"""DuckDB SQL for a full recomputation of the incrementally refreshed tables."""

from trendscore.plans.health_sql import report_sql
from trendscore.plans.inputs import RESTAURANT
from trendscore.plans.inputs_sql import MATCH_ROWS, team_form_sql

RESTAURANT_HEALTH_REFRESH = report_sql(RESTAURANT)

TEAM_FORM_REFRESH = (
    f"SELECT * FROM {team_form_sql(f'(SELECT DISTINCT * FROM {MATCH_ROWS})')}"
)
