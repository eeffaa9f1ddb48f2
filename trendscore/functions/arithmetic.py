"""Ratios, signs and rounding. A missing or undefined result is always null, never NaN or an error."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    raise_error,
    rint,
    try_divide,
    when,
)


def column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, terms)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def relative_deviation(value: Column | str, baseline: Column | str) -> Column:
    """Return the relative deviation from the baseline: 0.1 means 10% above."""
    return safe_divide(value, baseline) - 1


def above_mean(value: Column | str, total: Column | str, count: int) -> Column:
    """Check whether ``value`` is strictly above ``total / count``. Avoids division so monetary values compare exactly."""
    return column(value) * count > column(total)


def direction(change: Column | str) -> Column:
    """Return 1 for an increase, -1 for a decrease, 0 for no change and null for a null input."""
    change = column(change)
    return when(change > 0, 1).when(change < 0, -1).when(change == 0, 0)


def gain(change: Column | str) -> Column:
    """Return the magnitude of an increase, or 0 for a decrease or a null input."""
    return greatest(column(change), lit(0))


def loss(change: Column | str) -> Column:
    """Return the magnitude of a decrease, or 0 for an increase or a null input."""
    return gain(-column(change))


def round_percent(fraction: Column | str) -> Column:
    """Round a fraction to two decimal places (half to even) and scale it to 0-100.

    Every step uses doubles, so 0.29 gives 28.999999999999996. Scores average these values and round again,
    so the floating-point error matters: removing ``/ 100 * 100`` would shift some scores by a whole point.
    """
    return rint(column(fraction) * 100) / 100 * 100


def count_non_null(values: Iterable[Column | str]) -> Column:
    """Count the non-null values in each row."""
    return sum_columns(column(value).isNotNull().cast("int") for value in values)


def row_mean(values: Iterable[Column | str]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    values = [column(value) for value in values]
    return safe_divide(
        sum_columns(coalesce(value, lit(0)) for value in values), count_non_null(values)
    )


def first_matching_label(otherwise: str, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if there is none."""
    return coalesce(
        *[when(condition, name) for name, condition in conditions.items()],
        lit(otherwise),
    )


def cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents. Fractional cents raise an error instead of being rounded."""
    scaled = column(amount) * 100
    precision_error = raise_error(
        f"{amount} has an amount finer than a cent, which this job cannot use"
    )
    return when(scaled != scaled.cast("bigint"), precision_error).otherwise(
        scaled.cast("bigint")
    )
