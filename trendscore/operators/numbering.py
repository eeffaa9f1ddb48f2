"""Distributed row numbering for groups, or whole tables, that are too large for one task.

Rows are range-partitioned, sorted and numbered within each partition. A small offset table, with about
one row per partition, holds the count of preceding rows and is applied with a broadcast join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from trendscore.operators.skew import get_shuffle_parallelism
from trendscore.sources.scratch import materialize_to_scratch


def add_group_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers per group, sorted by ``order_by``. With no keys, number the whole table.

    Every group adds a row to the broadcast, so use this only for a few known groups, such as hot keys.
    """
    sorted_df = _range_partition_and_sort(
        df, [*keys, *order_by], get_shuffle_parallelism(df.sparkSession)
    )
    join_key = struct(*keys, "_range").alias("_span")
    counts_df = sorted_df.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - col("_rows")
    offsets_df = counts_df.select(
        join_key, (preceding_count - col("_first")).alias("_offset")
    )
    joined_df = sorted_df.select("*", join_key).join(broadcast(offsets_df), "_span")
    row_number = col("_serial") + col("_offset") + 1
    return joined_df.withColumn(output_col, row_number).drop(
        "_span", "_range", "_serial", "_offset"
    )


def sort_with_row_numbers(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    global_row_col: str,
    key_row_col: str,
) -> DataFrame:
    """Sort by a non-null ``key`` and ``order_by``, and add 1-based global and per-key row numbers.

    Each output partition is a contiguous, sorted range, so it can be written without another sort.
    """
    num_partitions = get_shuffle_parallelism(df.sparkSession)
    sorted_df = _range_partition_and_sort(df, [key, *order_by], num_partitions)
    counts_df = sorted_df.groupBy("_range", key).count()
    range_stats_df = counts_df.groupBy("_range").agg(
        F.sum("count").alias("_rows"),
        F.max(key).alias("_last_key"),
        max_by("count", key).alias("_last_key_rows"),
    )
    # Only the last key in a range can continue into the next range.
    range_window = Window.orderBy("_range")
    last_key_rows = F.sum("_last_key_rows").over(
        Window.partitionBy("_last_key").orderBy("_range")
    )
    offsets_df = range_stats_df.withColumn("_last_key_rows", last_key_rows).select(
        "_range",
        (F.sum("_rows").over(range_window) - col("_rows")).alias("_rows_before"),
        lag("_last_key").over(range_window).alias("_open_key"),
        lag("_last_key_rows").over(range_window).alias("_open_key_rows"),
    )
    range_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(key, "_serial")
    )
    range_key_row_number = F.row_number().over(
        Window.partitionBy("_range", key).orderBy("_serial")
    )
    key_offset = when(col(key) == col("_open_key"), col("_open_key_rows")).otherwise(0)
    return (
        sorted_df.repartitionById(num_partitions, "_range")
        .withColumns(
            {global_row_col: range_row_number, key_row_col: range_key_row_number}
        )
        .join(broadcast(offsets_df), "_range")
        .sortWithinPartitions("_range", key, "_serial")
        .withColumns(
            {
                global_row_col: col(global_row_col) + col("_rows_before"),
                key_row_col: col(key_row_col) + key_offset,
            }
        )
        .select(global_row_col, key_row_col, *df.columns)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int
) -> DataFrame:
    """Range-partition and sort, adding ``_range`` (ordered partition ID) and ``_serial`` (consecutive within it)."""
    # Appending the input partition ID to the range key lets many exact duplicates span several partitions.
    sorted_df = (
        df.withColumn("_range", spark_partition_id())
        .repartitionByRange(num_partitions, *order_by, "_range")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # Range bounds are resampled on each evaluation, so counts and rows must come from one materialized copy.
    return materialize_to_scratch(sorted_df)
