"""Sigma clipping: iteratively remove each group's outliers until none remain.

Rows are first counted per group and value. Each pass retains a contiguous range of values, and the next
range is derived from its count, sum and sum of squares. Spark computes these sums; Python only does the
few operations per group and pass that need arbitrary-precision integers. As a result, a value exactly on the
threshold is never dropped because of a rounding error.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from trendscore.operators.skew import (
    join_dimension,
    materialize_if_large,
    split_by_key_size,
)
from trendscore.sources.scratch import materialize_to_scratch

_PASS_FIELDS = {
    "n_kept": "bigint",
    "mean": "double",
    "deviation": "double",
    "low": "bigint",
    "high": "bigint",
}
_RESULT_FIELDS = {
    "n_rows": "bigint",
    "n_kept": "bigint",
    "rounds": "int",
    "mean": "double",
    "deviation": "double",
}
_ARROW_TYPES = {"bigint": "int64", "int": "int32", "double": "double"}
# Values are split into two nine-digit halves before squaring, so that sums of squares cannot overflow a decimal.
_SPLIT_BASE = 10**9


def clipped_moments(
    df: DataFrame, key: str, value_col: str, sigma: int = 3
) -> DataFrame:
    """Return the sigma-clipped ``mean`` and sample standard ``deviation`` of the integer ``value_col`` per ``key``.

    Each pass drops rows strictly more than ``sigma`` standard deviations from the mean; ``rounds`` counts the
    passes that dropped rows. A group with at most ``spark.trendscore.hotKeyRows`` distinct values runs all
    its passes in one task, using prefix sums. Larger groups run one aggregation per pass.
    """
    if sigma < 1:
        raise ValueError(
            f"a limit below one deviation could drop every row, got {sigma}"
        )
    counts_df = materialize_if_large(
        df.groupBy(key, col(value_col).alias("units")).agg(F.count("*").alias("n"))
    )
    small_groups_df, large_groups_df = split_by_key_size(counts_df, [key])
    clipped_df = _clip_within_tasks(small_groups_df, key, _make_clipping_pass(sigma))
    return (
        clipped_df
        if large_groups_df is None
        else clipped_df.union(
            _clip_by_aggregation(large_groups_df, key, _make_clipping_pass(sigma))
        )
    )


def _clip_within_tasks(counts_df: DataFrame, key: str, run_pass: Callable) -> DataFrame:
    def clip_group(group: pa.ListScalar) -> dict:
        values = group.values.field("units").to_numpy()
        prefix_sums = group.values.field("sums")
        start, end = 0, len(values)
        for rounds in count():
            start_sums = (
                prefix_sums[start - 1].as_py() if start else [0] * len(prefix_sums[0])
            )
            stats = run_pass(
                [
                    int(end_sum) - int(start_sum)
                    for end_sum, start_sum in zip(
                        prefix_sums[end - 1].as_py(), start_sums
                    )
                ]
            )
            retained_range = (
                max(start, values.searchsorted(stats["low"])),
                min(end, values.searchsorted(stats["high"], side="right")),
            )
            if retained_range == (start, end):
                return stats | {
                    "n_rows": int(prefix_sums[-1][0].as_py()),
                    "rounds": rounds,
                }
            start, end = retained_range

    running_window = (
        Window.partitionBy(key)
        .orderBy("units")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums_df = counts_df.withColumn(
        "sums", array(*[F.sum(term).over(running_window) for term in _moment_terms()])
    )
    groups_df = prefix_sums_df.groupBy(key).agg(
        sort_array(collect_list(struct("units", "sums"))).alias("group")
    )
    return _apply_per_group(groups_df, clip_group, _RESULT_FIELDS)


def _clip_by_aggregation(
    counts_df: DataFrame, key: str, run_pass: Callable
) -> DataFrame:
    """Clip with one aggregation per pass, materializing one row for each group that had not yet converged."""
    remaining_df = counts_df
    row_count = F.sum("n")
    converged_dfs = []
    for rounds in count():
        groups_df = remaining_df.groupBy(key).agg(
            row_count.alias("n_rows"),
            F.min("units").alias("least"),
            F.max("units").alias("most"),
            array(*map(F.sum, _moment_terms())).alias("group"),
        )
        stats_df = materialize_to_scratch(
            _apply_per_group(
                groups_df,
                lambda sums: run_pass(list(map(int, sums.as_py()))),
                _PASS_FIELDS,
            )
        )
        is_converged = expr("low <= least AND most <= high")
        converged_dfs.append(
            stats_df.filter(is_converged)
            .withColumn("rounds", lit(rounds))
            .select(key, *_RESULT_FIELDS)
        )
        bounds_df = stats_df.filter(~is_converged).selectExpr(
            key, "n_rows", "greatest(low, least) AS low", "least(high, most) AS high"
        )
        if bounds_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs)
        remaining_df = join_dimension(counts_df, bounds_df, [key], "inner").filter(
            "units BETWEEN low AND high"
        )
        row_count = F.max("n_rows")


def _moment_terms() -> list[Column]:
    n = col("n").cast("decimal(18,0)")
    upper = expr(f"units div {_SPLIT_BASE}")
    lower = col("units") % _SPLIT_BASE
    return [
        n,
        n * col("units"),
        n * (upper * upper),
        n * (upper * lower),
        n * (lower * lower),
    ]


def _apply_per_group(
    groups_df: DataFrame, func: Callable[[pa.Scalar], dict], fields: dict[str, str]
) -> DataFrame:
    """Replace the ``group`` column with the ``fields`` that ``func`` computes from it."""
    result_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("group")
            results = pa.RecordBatch.from_pylist(
                [func(group) for group in batch["group"]], result_schema
            )
            yield pa.record_batch(
                passthrough.columns + results.columns,
                passthrough.column_names + results.column_names,
            )

    output_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*groups_df.drop("group").dtypes, *fields.items()]
    )
    return groups_df.mapInArrow(transform_batches, output_schema)


def _make_clipping_pass(sigma: int) -> Callable[[list[int]], dict]:
    """Build the clipping pass as a closure, so that executors do not need to import this package."""

    def run_pass(sums: list[int]) -> dict:
        """Compute pass statistics. ``low`` and ``high`` bound the integers x with |n * x - total| <= n * threshold."""
        n, total, upper_sq_sum, cross_sum, lower_sq_sum = sums
        variance_numerator = (
            n
            * (
                upper_sq_sum * _SPLIT_BASE**2
                + 2 * cross_sum * _SPLIT_BASE
                + lower_sq_sum
            )
            - total**2
        )
        scaled_threshold = math.isqrt(
            sigma**2 * n * variance_numerator // max(n - 1, 1)
        )
        return {
            "n_kept": n,
            "mean": total / n,
            "deviation": (
                math.sqrt(variance_numerator / (n * (n - 1))) if n > 1 else None
            ),
            "low": max(-((scaled_threshold - total) // n), -(2**63)),
            "high": min((total + scaled_threshold) // n, 2**63 - 1),
        }

    return run_pass
