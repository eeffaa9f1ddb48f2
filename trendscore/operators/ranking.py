"""Top-k rows per group, deduplication by version and global sorting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    max_by,
    sort_array,
    spark_partition_id,
    struct,
)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit
    within each partition before the shuffle, so group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def last_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Collect each group's last ``k`` rows into ``last_rows``, as structs of sort and value columns, oldest first."""
    latest_df = top_per_group(
        df.select(*group_cols, *order_by, *value_cols),
        group_cols,
        [desc(name) for name in order_by],
        k,
    )
    return latest_df.groupBy(*group_cols).agg(
        sort_array(collect_list(struct(*order_by, *value_cols))).alias("last_rows")
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Rows sharing a key and version must be exact duplicates."""
    agg_exprs = [
        max_by(name, version_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def sort_globally(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the whole table, breaking ties by input partition ID so tied rows stay spread across tasks."""
    return df.orderBy(*order_by, spark_partition_id())
