"""Score component weights, fitted to stores' subsequent revenue growth."""

from itertools import permutations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    isnotnull,
    log,
    struct,
    when,
    zeroifnull,
)

from trendscore.functions.arithmetic import safe_divide
from trendscore.functions.times import TimeLike, moment
from trendscore.operators import rolling
from trendscore.operators.score import COMPONENTS, POINT_COLUMNS, SCORE_COLUMN
from trendscore.operators.skew import materialize_if_large
from trendscore.plans.health import scores
from trendscore.plans.inputs import FRANCHISES, STORES

RESULT_SCHEMA = (
    "component string, weight double, n_training bigint, n_holdout bigint, "
    "training_correlation double, training_correlation_equal double, "
    "holdout_correlation double, holdout_correlation_equal double"
)

_MIN_STEP = 0.001
_MIN_GAIN = 1e-9


def score_weights_fit(
    spark: SparkSession,
    location: str,
    *,
    holdout: TimeLike = "2018-01-01",
    horizon: int = 25,
    franchises: bool = False,
    **options,
) -> DataFrame:
    """Fit the weights that make a store's score most predictive of its revenue; see ``fit_weights``.

    The target is the log growth from the last ``horizon`` totals to the next ``horizon``. A training example's
    entire target window falls before ``holdout``, and holdout examples start at it. Uses company-owned
    stores, or franchise stores if ``franchises`` is set.
    """
    scores_df = scores(spark, FRANCHISES if franchises else STORES, location, **options)
    scores_df = scores_df.select(
        "storeid", "saledate", "marketvalue", SCORE_COLUMN, *POINT_COLUMNS
    )
    histories = STORES.series.histories(materialize_if_large(scores_df)).add(
        past=rolling.total("marketvalue", horizon),
        coming=rolling.lagged(struct("saledate", "past"), -horizon),
    )
    cutoff = moment(holdout)
    split = when(col("coming.saledate") < cutoff, "training").when(
        col("saledate") >= cutoff, "holdout"
    )
    examples_df = histories.rows().filter(
        col(SCORE_COLUMN).isNotNull() & (col("past") > 0) & (col("coming.past") > 0)
    )
    growth = log(safe_divide("coming.past", "past"))
    return fit_weights(
        examples_df.select(
            split.alias("part"), *POINT_COLUMNS, growth.alias("growth")
        ).dropna(subset="part")
    )


def fit_weights(examples_df: DataFrame) -> DataFrame:
    """Return one row per component with its fitted weight, given the ``POINT_COLUMNS``, ``growth`` and ``part``.

    Weights are non-negative and sum to 1, which preserves the score's scale. They maximize its correlation
    with growth on the ``training`` split. Each row also reports the ``training`` and ``holdout`` correlations
    for both fitted and equal weights. Falls back to equal weights if no candidate correlates positively.

    As in the published score, null components are skipped: an example's unrounded score is the weighted mean
    of its non-null points, or their unweighted mean if all have zero weight. The score is linear among examples
    with the same null pattern, so the search only needs the moments of these groups (at most 31).
    """
    value_cols = [*[zeroifnull(name) for name in POINT_COLUMNS], col("growth")]
    index_pairs = [
        [sorted((a, b)) for b in range(len(value_cols))] for a in range(len(value_cols))
    ]
    covariances = array(
        *[
            array(*[covar_pop(value_cols[a], value_cols[b]) for a, b in row])
            for row in index_pairs
        ]
    )
    groups = examples_df.dropna(how="all", subset=list(POINT_COLUMNS)).groupBy(
        "part", array(*map(isnotnull, POINT_COLUMNS))
    )
    group_stats = sorted(
        groups.agg(F.count("*"), array(*map(avg, value_cols)), covariances).collect()
    )
    train_moments, holdout_moments = (
        [_Moments(*map(np.array, row[1:])) for row in group_stats if row.part == split]
        for split in ("training", "holdout")
    )
    equal_weights = np.full(len(POINT_COLUMNS), 1 / len(POINT_COLUMNS))
    local_optima = [
        _hill_climb_weights(train_moments, initial_weights)
        for initial_weights in (equal_weights, *np.eye(len(POINT_COLUMNS)))
    ]
    best_weights = max(
        [equal_weights, *local_optima],
        key=lambda weights: max(_correlation(train_moments, weights) or 0.0, 0.0),
    )
    split_sizes = [
        int(sum(group.count for group in split))
        for split in (train_moments, holdout_moments)
    ]
    correlations = [
        _correlation(split, weights)
        for split in (train_moments, holdout_moments)
        for weights in (best_weights, equal_weights)
    ]
    rows = [
        (component, float(weight), *split_sizes, *correlations)
        for component, weight in zip(COMPONENTS, best_weights)
    ]
    return examples_df.sparkSession.createDataFrame(rows, RESULT_SCHEMA)


class _Moments(NamedTuple):
    """Moments of the points and growth (last entry) for examples with the non-null component mask ``present``."""

    present: np.ndarray
    count: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def _hill_climb_weights(groups: list[_Moments], weights: np.ndarray) -> np.ndarray:
    """Shift weight between components to increase the correlation, halving the step size when no move improves it."""

    def objective(candidate: np.ndarray) -> float:
        return _correlation(groups, candidate) or 0.0

    step_size, basis = 0.25, np.eye(len(weights))
    while step_size >= _MIN_STEP:
        moves = [
            min(step_size, weights[src]) * (basis[dst] - basis[src])
            for src, dst in permutations(range(len(weights)), 2)
        ]
        best_candidate = max((weights + move for move in moves), key=objective)
        if objective(best_candidate) > objective(weights) + _MIN_GAIN:
            weights = best_candidate
        else:
            step_size /= 2
    return weights


def _correlation(groups: list[_Moments], weights: np.ndarray) -> float | None:
    if not groups:
        return None
    means, within_covs = [], []
    for group in groups:
        effective_weights = (
            weights * group.present if weights @ group.present > 0 else group.present
        )
        projection = np.array(
            [
                [*effective_weights / effective_weights.sum(), 0],
                [*np.zeros(len(effective_weights)), 1],
            ]
        )
        means.append(projection @ group.means)
        within_covs.append(projection @ group.covariances @ projection.T)
    counts = [group.count for group in groups]
    centred_means = means - np.average(means, axis=0, weights=counts)
    total_cov = np.average(
        within_covs + centred_means[:, :, None] * centred_means[:, None, :],
        axis=0,
        weights=counts,
    )
    variance_product = total_cov[0, 0] * total_cov[1, 1]
    return (
        float(total_cov[0, 1] / np.sqrt(variance_product))
        if variance_product > 0
        else None
    )
