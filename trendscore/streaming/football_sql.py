"""DuckDB SQL that computes the final result of the match results stream as a single batch query."""

from trendscore.plans.inputs_sql import PLAYED_MATCHES, unpivot_matches_sql

STREAM_TEAM_FORM = f"""
SELECT team, count(*) AS n_matches, max(match_date) AS last_match_date,
    CASE WHEN count(*) >= 5 THEN list_avg(list(goals ORDER BY match_date DESC, match_id DESC)[:5]) END AS avg_goals_5,
    sum(goals - conceded)::BIGINT AS cum_goal_diff
FROM {unpivot_matches_sql(PLAYED_MATCHES)} GROUP BY team
"""
