"""Data skew handling: hot key detection and salted joins."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from trendscore.sources.scratch import materialize_to_scratch

HOT_KEY_ROWS_SETTING = "spark.trendscore.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
TASK_ROWS_SETTING = "spark.trendscore.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Expected sample count for a key at the hot key threshold, giving about 7% error in its estimated size.
_SAMPLED_ROWS_PER_HOT_KEY = 200
# Approximate size of a four-column detail row.
_ESTIMATED_ROW_BYTES = 32
# With this many leading rows per task, the smallest hot key appears 32 times if evenly distributed.
_HEAD_ROWS_PER_TASK = 64
_MIN_CANDIDATE_HEAD_ROWS = 16
_SALT_COLUMN = "_salt"
_SAMPLED_COLUMN = "_sampled"


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts, by key hash, for the keys with more than ``limit`` rows.

    ``other_rows`` is the estimated total row count of all other keys. It is 0 for a table too small to be sampled.
    """

    sizes: dict[int, int]
    limit: int
    other_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def holds(self, keys: Sequence[Column | str]) -> Column:
        """Check whether a row's key is hot. The result is never null, even for a null key."""
        return _key_hash(keys).isin(list(self.sizes))

    def salt(
        self, keys: Sequence[Column | str], hash_cols: Sequence[Column | str]
    ) -> Column:
        """Return the row's salt bucket. Keys that are not hot always get bucket 0."""
        return pmod(F.hash(*hash_cols), self._pieces(keys))

    def all_salts(self, keys: Sequence[Column | str]) -> Column:
        """Return a generator column that replicates a row to every salt bucket of its key."""
        return explode(sequence(lit(0), self._pieces(keys) - 1))

    def _pieces(self, keys: Sequence[Column | str]) -> Column:
        return when(
            self.holds(keys),
            math.ceil(2 * max(self.sizes.values(), default=1) / self.limit),
        ).otherwise(1)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of post-shuffle tasks."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Enough tasks, equally many per core, for ``spark.trendscore.taskRows`` each. None if one per core will do.

    Spark sizes tasks by compressed bytes, of which a narrow row takes a twentieth of its room in sort and aggregation.
    """
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        row_count
        / cores
        / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return cores * tasks_per_core if tasks_per_core > 1 else None


def is_small(df: DataFrame) -> bool:
    """Check whether Spark's size estimate, as used for broadcast joins, is too small for any key to be hot."""
    return (
        _estimate_size_in_bytes(df)
        <= _get_hot_key_threshold(df.sparkSession) * _ESTIMATED_ROW_BYTES
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a large intermediate result so that hot key detection does not compute it twice."""
    return df if is_small(df) else materialize_to_scratch(df)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with more than half the average row count per task. Triggers a Spark job unless ``df`` is small.

    There are at most two such keys per task, regardless of table size. Keys with fewer rows than
    ``spark.trendscore.hotKeyRows`` are never hot. Sizes are estimated from a sample, which only affects
    partitioning: every row is processed, and results do not depend on which keys are classified as hot.
    """
    if is_small(df):
        return HotKeys({}, _get_hot_key_threshold(df.sparkSession))
    return _estimate_hot_keys(
        df.sample(_get_sample_fraction(df.sparkSession), seed=0), keys
    )


def find_hot_rows(df: DataFrame, keys: Sequence[str]) -> tuple[HotKeys, DataFrame]:
    """Return the hot keys (see ``find_hot_keys``) and a DataFrame with all their rows and usually few others.

    The sampling scan also materializes the rows of candidate keys, those frequent in the leading rows. Falls back to
    ``df`` itself if there are no candidates or the sample reveals another hot key, as it may in a table sorted by key.
    """
    candidates = (
        _find_candidate_hot_keys(df, keys) if keys and not is_small(df) else set()
    )
    if not candidates:
        return find_hot_keys(df, keys), df
    flagged = df.withColumn(
        _SAMPLED_COLUMN, rand(seed=0) < _get_sample_fraction(df.sparkSession)
    )
    subset = materialize_to_scratch(
        flagged.filter(col(_SAMPLED_COLUMN) | _key_hash(keys).isin(candidates)),
        [_SAMPLED_COLUMN],
    )
    hot = _estimate_hot_keys(subset.filter(_SAMPLED_COLUMN), keys)
    return hot, subset.drop(_SAMPLED_COLUMN) if candidates.issuperset(hot.sizes) else df


def split_by_key_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into keys with at most ``spark.trendscore.hotKeyRows`` rows and larger keys (None if absent).

    Unlike hot key detection, this uses exact counts and a fixed threshold, for work that loads a whole key into memory.
    """
    key_counts = df.groupBy(*keys).count()
    large_keys = materialize_to_scratch(
        key_counts.filter(
            col("count") > _get_hot_key_threshold(df.sparkSession)
        ).select(*keys)
    )
    return (
        (df, None)
        if large_keys.isEmpty()
        else (
            join_dimension(df, large_keys, keys, "anti"),
            join_dimension(df, large_keys, keys, "semi"),
        )
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    keyed_like: DataFrame | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a fact table to a dimension of any size on identically named join keys.

    A dimension within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Otherwise, fact rows with a
    hot key are salted across several tasks, and that key's dimension rows are replicated to each.
    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    To avoid computing an expensive ``facts`` just for hot key detection, pass the known hot keys as ``hot``,
    or a cheaper DataFrame with the same keys as ``keyed_like``.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat the copied dimension rows")
    if (
        _estimate_size_in_bytes(dimension)
        <= facts.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return _join_on_keys(facts, broadcast(dimension), keys, how, match_nulls)
    if hot is None:
        hot = find_hot_keys(facts if keyed_like is None else keyed_like, keys)
    if not hot:
        return _join_on_keys(facts, dimension, keys, how, match_nulls)
    cast_keys = [col(key).try_cast(facts.schema[key].dataType) for key in keys]
    replicated_dim = dimension.withColumn(_SALT_COLUMN, hot.all_salts(cast_keys))
    # The partition id distinguishes duplicate rows and, unlike a random number, is stable across task retries.
    salted_facts = facts.withColumn(
        _SALT_COLUMN, hot.salt(keys, [*facts.columns, spark_partition_id()])
    )
    return _join_on_keys(
        salted_facts, replicated_dim, [*keys, _SALT_COLUMN], how, match_nulls
    ).drop(_SALT_COLUMN)


def _join_on_keys(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    if not match_nulls:
        return facts.join(dimension, list(keys), how)
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def _estimate_hot_keys(sample: DataFrame, keys: Sequence[str]) -> HotKeys:
    spark = sample.sparkSession
    max_keys = 2 * get_shuffle_parallelism(spark)
    fraction = _get_sample_fraction(spark)
    counts = sample.select(_key_hash(keys).alias("key")).rollup("key").count()
    sizes = {
        key: round(count / fraction)
        for key, count in counts.orderBy(desc("count")).limit(max_keys + 1).collect()
    }
    total_rows = sizes.pop(None, 0)
    threshold = max(_get_hot_key_threshold(spark), total_rows // max_keys)
    hot_sizes = {key: size for key, size in sizes.items() if size > threshold}
    return HotKeys(hot_sizes, threshold, total_rows - sum(hot_sizes.values()))


def _find_candidate_hot_keys(df: DataFrame, keys: Sequence[str]) -> set[int]:
    head_rows = df.select(_key_hash(keys)).take(
        _HEAD_ROWS_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    )
    return {
        key
        for (key,), count in Counter(head_rows).items()
        if count >= _MIN_CANDIDATE_HEAD_ROWS
    }


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(spark))


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _key_hash(keys: Sequence[Column | str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("bigint")
