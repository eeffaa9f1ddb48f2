"""DuckDB batch queries that compute the expected final results of the treatment streaming jobs."""

from trendscore.plans.inputs_sql import WINDOWED_TREATMENTS, full

STREAM_BREADTH = f"""
WITH moves AS (
    SELECT treatment_date, treatment_cost - lag(treatment_cost) OVER w AS move FROM {WINDOWED_TREATMENTS}
), dates AS (
    SELECT treatment_date, count(*) FILTER (move > 0) AS num_increased, count(*) FILTER (move < 0) AS num_decreased,
        count(*) FILTER (move = 0) AS num_stable, num_increased - num_decreased AS net_change
    FROM moves WHERE move IS NOT NULL GROUP BY treatment_date
)
SELECT *, {full("avg", "net_change", 25)} AS breadth_index FROM dates WINDOW w AS (ORDER BY treatment_date)
"""

STREAM_CORRECTED_COSTS = """
SELECT treatmentdate::DATE AS treatment_day, count(*) AS n_treatments,
    sum(treatmentcost)::DECIMAL(28, 2) AS charged_cost
FROM (FROM stg_patient_treatment QUALIFY row_number() OVER (PARTITION BY treatmentid ORDER BY loadedat DESC) = 1)
WHERE patientid IS NOT NULL AND treatmentdate IS NOT NULL AND treatmentcost > 0 GROUP BY ALL
"""

STREAM_CARE_EPISODES = f"""
WITH gaps AS (
    SELECT *, treatment_date > lag(treatment_date) OVER w + INTERVAL 720 HOURS AS after_gap FROM {WINDOWED_TREATMENTS}
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY patient_id ORDER BY nth) AS episode FROM gaps
)
SELECT patient_id, min(treatment_date) AS episode_start, max(treatment_date) AS episode_end, count(*) AS n_treatments,
    sum(treatment_cost)::DECIMAL(28, 2) AS episode_cost,
    (arg_max(treatment_cost, nth) - arg_min(treatment_cost, nth))::DECIMAL(19, 2) AS cost_change
FROM numbered GROUP BY patient_id, episode
"""
