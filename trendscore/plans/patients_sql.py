"""DuckDB SQL for the indicators and reports on treatments."""

from trendscore.plans.inputs_sql import (
    WINDOWED_TREATMENTS,
    STAGED_TREATMENTS,
    TREATMENTS,
    full,
)

PRIOR_ROLLING_MEAN = f"""
SELECT treatment_id, patient_id, treatment_date, treatment_cost,
    {full("avg", "treatment_cost", 20, prior=True)}::DOUBLE AS cost_ma,
    treatment_cost * 20 > {full("sum", "treatment_cost", 20, prior=True)} AS is_uptrend
FROM {WINDOWED_TREATMENTS}
"""

ACTIVITY_INDEX = f"""
SELECT *, {full("avg", "num_patients", 50)} AS success_index
FROM (SELECT treatmentdate, count(*) AS num_patients FROM {STAGED_TREATMENTS} GROUP BY ALL)
WINDOW w AS (ORDER BY treatmentdate)
"""

ACTIVE_PATIENTS = f"""
WITH visits AS (
    SELECT patient_id, treatment_date::DATE AS seen, min(seen) OVER (PARTITION BY patient_id) AS first_seen
    FROM {TREATMENTS}
), days AS (
    SELECT seen AS treatment_day, count(*) AS n_treatments, count(DISTINCT patient_id) AS n_patients,
        count(DISTINCT patient_id) FILTER (seen = first_seen) AS new_patients
    FROM visits GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT patient_id) FROM visits WHERE seen BETWEEN treatment_day - 49 AND treatment_day
) AS active_50d
FROM days
"""
