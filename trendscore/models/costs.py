"""Regression model that measures the predictability of treatment costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, log, sqrt, when, year

from trendscore.operators import rolling
from trendscore.operators.indicators import BASELINE_ROWS
from trendscore.plans.inputs import HOSPITAL_FACTS

# Predictors whose squared correlation is this close to 1 are treated as collinear; the gap is rounding error.
COLLINEARITY_TOLERANCE = 1e-12


def treatment_cost_model(
    spark: SparkSession, location: str, *, n: int = BASELINE_ROWS
) -> DataFrame:
    """Fit a per-year OLS regression of log treatment cost on the logs of the patient's previous and baseline costs.

    With two predictors the fit has a closed form in means and covariances, so one aggregation covers all years.
    Years without a unique solution get nulls.
    """
    treatments = HOSPITAL_FACTS.detail_histories(spark, location).add(
        last=rolling.lagged("treatment_cost"),
        usual=rolling.mean("treatment_cost", n, prior=True),
    )
    observations = (
        treatments.rows()
        .dropna(subset="usual")
        .select(
            year("treatment_date"), log("treatment_cost"), log("last"), log("usual")
        )
        .toDF("treatment_year", "y", "a", "b")
    )
    covariance_pairs = ("aa", "ab", "bb", "ay", "by", "yy")
    moments = observations.groupBy("treatment_year").agg(
        count("*").alias("n_cases"),
        *[avg(name).alias(name) for name in "yab"],
        *[covar_pop(*pair).alias(pair) for pair in covariance_pairs],
    )
    var_a, cov_ab, var_b, cov_ay, cov_by, var_y = map(col, covariance_pairs)
    determinant = var_a * var_b - cov_ab * cov_ab
    safe_determinant = when(
        (col("n_cases") > 2) & (determinant > COLLINEARITY_TOLERANCE * var_a * var_b),
        determinant,
    )
    coefficients = {
        "weight_last": (cov_ay * var_b - cov_by * cov_ab) / safe_determinant,
        "weight_mean": (cov_by * var_a - cov_ay * cov_ab) / safe_determinant,
    }
    fitted = moments.withColumns(coefficients)
    weight_last = col("weight_last")
    weight_mean = col("weight_mean")
    return fitted.select(
        "treatment_year",
        "n_cases",
        (col("y") - weight_last * col("a") - weight_mean * col("b")).alias("intercept"),
        "weight_last",
        "weight_mean",
        sqrt(F.abs(var_y - weight_last * cov_ay - weight_mean * cov_by)).alias("rmse"),
    )
