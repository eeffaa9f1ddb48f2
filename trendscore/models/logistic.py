"""Class probabilities from a Spark MLlib logistic regression fitted on the full training set."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

# Smoothing: the probability mass spread uniformly over the classes, so that none has zero probability.
_DOUBT = 1e-6
_MAX_STEPS = 500


def predict_class_probabilities(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    num_classes: int,
) -> DataFrame:
    """Fit on ``train_df`` and return ``test_df`` with ``chances``, an array of probabilities indexed by class.

    ``label`` is the zero-based class index. Features should be near 0 for a typical row; nulls are imputed as 0.
    """
    feature_vector = array_to_vector(
        array(*[coalesce(feature.cast("double"), lit(0.0)) for feature in features])
    )
    # One all-zero example per class keeps the fit well defined when a class is missing from the training data.
    prior_df = train_df.sparkSession.range(num_classes, numPartitions=1).select(
        col("id").cast("double"), array_to_vector(lit([0.0] * len(features)))
    )
    examples_df = (
        train_df.select(label.cast("double"), feature_vector)
        .union(prior_df)
        .toDF("label", "features")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=_MAX_STEPS).fit(
        examples_df
    )
    if model.summary.totalIterations >= _MAX_STEPS:
        raise RuntimeError(f"the regression did not converge in {_MAX_STEPS} steps")
    predictions_df = model.transform(test_df.withColumn("features", feature_vector))
    probabilities = transform(
        vector_to_array("probability"),
        lambda p: p * (1 - _DOUBT) + _DOUBT / num_classes,
    )
    return predictions_df.select(*test_df.columns, probabilities.alias("chances"))
