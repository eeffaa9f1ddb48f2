"""DuckDB SQL for the football reports."""

from trendscore.plans.inputs_sql import (
    MATCH_ROWS,
    PLAYED_MATCHES,
    unpivot_matches_sql,
    team_form_sql,
)

TEAM_FORM = f"""
SELECT match_date, team, team_name, country, goals, conceded, avg_goals_5, cum_goal_diff,
    localtimestamp AS createddatetime
FROM {team_form_sql(MATCH_ROWS)} LEFT JOIN stg_football_teams ON team IS NOT DISTINCT FROM team_id
"""

SEASON_STANDINGS = f"""
WITH records AS (
    SELECT year(match_date - INTERVAL 6 MONTHS)::INT AS season, team,
        (SELECT min(country) FROM stg_football_teams WHERE team_id = team) AS country,
        count(*) AS played, count(*) FILTER (goals > conceded) AS won, count(*) FILTER (goals = conceded) AS drawn,
        count(*) FILTER (goals < conceded) AS lost, sum(goals)::BIGINT AS goals, sum(conceded)::BIGINT AS conceded,
        3 * won + drawn AS points
    FROM {unpivot_matches_sql(PLAYED_MATCHES)} GROUP BY season, team
)
SELECT *,
    rank() OVER (PARTITION BY season, country ORDER BY points DESC, goals - conceded DESC, goals DESC)::INT AS place
FROM records
"""

CURRENT_FORM_RANKING = f"""
WITH last_five AS (
    FROM {unpivot_matches_sql(PLAYED_MATCHES)} QUALIFY row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC) <= 5
), form AS (
    SELECT team, (SELECT min(team_name) FROM stg_football_teams WHERE team_id = team) AS team_name,
        sum(goals - conceded)::BIGINT AS goal_diff_5, avg(goals) AS avg_goals_5, max(match_date) AS last_match_date
    FROM last_five GROUP BY team HAVING count(*) = 5
)
SELECT row_number() OVER (ORDER BY goal_diff_5 DESC, avg_goals_5 DESC, team)::INT AS place, *
FROM form QUALIFY place <= 50
"""

MATCH_FORM_COMPARISON = f"""
WITH fixtures AS (
    SELECT DISTINCT * FROM {MATCH_ROWS} WHERE home_team <> away_team
), form AS (
    SELECT f.match_id, f.team,
        CASE WHEN count(p.team) >= 5
            THEN list_avg(list(p.goals ORDER BY p.match_date DESC, p.match_id DESC)[:5]) END AS avg_goals,
        coalesce(sum(p.goals - p.conceded), 0)::BIGINT AS goal_diff,
        (f.match_date::DATE - max(p.match_date)::DATE)::INT AS rest_days
    FROM {unpivot_matches_sql("fixtures")} f LEFT JOIN {unpivot_matches_sql(PLAYED_MATCHES)} p ON p.team = f.team AND p.match_date < f.match_date
    GROUP BY f.match_id, f.team, f.match_date
)
SELECT f.match_id, match_date, home_team, away_team, h.avg_goals AS home_avg_goals_5, a.avg_goals AS away_avg_goals_5,
    h.goal_diff AS home_goal_diff, a.goal_diff AS away_goal_diff,
    h.rest_days AS home_rest_days, a.rest_days AS away_rest_days
FROM fixtures f
JOIN form h ON h.match_id = f.match_id AND h.team = home_team
JOIN form a ON a.match_id = f.match_id AND a.team = away_team
"""

HEAD_TO_HEAD = f"""
SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b, count(*) AS meetings,
    count(*) FILTER (margin > 0) AS wins_a, count(*) FILTER (margin = 0) AS draws,
    count(*) FILTER (margin < 0) AS wins_b,
    sum(margin)::BIGINT AS goal_diff_a, max(match_date) AS last_meeting,
    right(string_agg('LDW'[sign(margin) + 2], '' ORDER BY match_date, match_id), 5) AS recent_results
FROM (SELECT *, (home_goals - away_goals) * sign(away_team - home_team) AS margin FROM {PLAYED_MATCHES}) GROUP BY ALL
"""


def _longest_streak_sql(column: str, pattern: str) -> str:
    return f"coalesce(list_max([len(run) FOR run IN regexp_extract_all({column}, '{pattern}')]), 0)"


TEAM_STREAKS = f"""
SELECT team, {_longest_streak_sql("results", "W+")} AS longest_winning, {_longest_streak_sql("results", "[WD]+")} AS longest_unbeaten,
    {_longest_streak_sql("scored", "1+")} AS longest_scoring, results[-1] AS current_result,
    len(results) - len(rtrim(results, results[-1])) AS current_run
FROM (
    SELECT team, string_agg('LDW'[sign(goals - conceded) + 2], '' ORDER BY match_date, match_id) AS results,
        string_agg(sign(goals)::VARCHAR, '' ORDER BY match_date, match_id) AS scored
    FROM {unpivot_matches_sql(PLAYED_MATCHES)} GROUP BY team
)
"""

TEAM_SCHEDULE_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT home_team AS a, away_team AS b FROM {PLAYED_MATCHES} UNION SELECT away_team, home_team FROM {PLAYED_MATCHES}
), reach (team, other) AS (
    SELECT a, a FROM links UNION SELECT a, other FROM reach JOIN links ON b = team WHERE other < a
), members AS (
    SELECT team, min(other) AS group_id, (SELECT count(*) FROM {PLAYED_MATCHES} WHERE home_team = team) AS hosted
    FROM reach GROUP BY team
)
SELECT team, group_id, count(*) OVER w AS group_teams, (sum(hosted) OVER w)::BIGINT AS group_matches
FROM members WINDOW w AS (PARTITION BY group_id)
"""
