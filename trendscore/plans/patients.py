"""Indicators and reports on the hospital's treatments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from trendscore.functions.arithmetic import above_mean, safe_divide
from trendscore.operators import rolling, tallies
from trendscore.operators.calendar import count_active_entities
from trendscore.operators.indicators import ACTIVITY_ROWS, BASELINE_ROWS
from trendscore.plans.inputs import HOSPITAL, HOSPITAL_FACTS

TREATMENT_COLUMNS = ("treatment_id", "patient_id", "treatment_date", "treatment_cost")


def prior_rolling_mean(
    spark: SparkSession, location: str, *, n: int = BASELINE_ROWS
) -> DataFrame:
    """Compute the mean cost of the patient's previous ``n`` treatments and flag treatments that exceed it."""
    prior_cost_sum = rolling.total("treatment_cost", n, prior=True)
    treatments = (
        HOSPITAL_FACTS.detail_histories(spark, location)
        .add(earlier=prior_cost_sum)
        .rows()
    )
    return treatments.select(
        *TREATMENT_COLUMNS,
        safe_divide("earlier", lit(n)).alias("cost_ma"),
        above_mean("treatment_cost", "earlier", n).alias("is_uptrend"),
    )


def activity_index(
    spark: SparkSession, location: str, *, n: int = ACTIVITY_ROWS
) -> DataFrame:
    """Compute the hospital score's activity component. ``num_patients`` counts charged treatments, not patients."""
    activity = tallies.activity_index(
        HOSPITAL.details(spark, location), HOSPITAL.panel, n
    )
    return activity.withColumnsRenamed(
        {"n_rows": "num_patients", "activity": "success_index"}
    )


def active_patients(spark: SparkSession, location: str, *, days: int = 50) -> DataFrame:
    """Count the distinct patients behind the activity index per day: treated, new and active in the last ``days``."""
    visits = HOSPITAL_FACTS.details(
        spark, location, to_date("treatment_date").alias("treatment_day")
    )
    return count_active_entities(
        visits, "patient_id", "treatment_day", days
    ).withColumnsRenamed(
        {
            "n_rows": "n_treatments",
            "n_entities": "n_patients",
            "n_new": "new_patients",
            "n_active": f"active_{days}d",
        }
    )
