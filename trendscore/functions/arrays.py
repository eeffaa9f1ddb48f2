"""Binary search over sorted arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when


def with_counts_below(
    df: DataFrame, sorted_array: Column, length: int, **values: Column
) -> DataFrame:
    """Add a column per value counting the elements strictly below it in an ascending array of size ``length``.

    The binary search is unrolled into one projection per step. A fold with ``aggregate`` would fall out of
    whole-stage codegen and copy the entire array for every row.
    """
    df = df.withColumns(dict.fromkeys(values, lit(0)))
    for stride in (1 << bit for bit in reversed(range(length.bit_length()))):
        is_below = {
            name: get(sorted_array, col(name) + (stride - 1)) < value
            for name, value in values.items()
        }
        df = df.withColumns(
            {
                name: col(name) + when(is_below[name], stride).otherwise(0)
                for name in values
            }
        )
    return df
