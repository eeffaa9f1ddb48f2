"""Working out what newly arrived rows change, without going over every entity's whole history again."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit

from trendscore.operators.panels import PanelSpec
from trendscore.operators.ranking import top_per_group
from trendscore.operators.skew import join_dimension, materialize_if_large
from trendscore.operators.tallies import aggregate_detail_counts

PRECEDING_ROWS_COLUMN = "_rows_ahead"


def find_affected_rows(
    stored: DataFrame,
    arrived: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
) -> DataFrame:
    """The stored rows that matter when ``arrived`` is slotted into their histories.

    For each key that got rows, those are the rows from its earliest new time on, whose results may
    change, and the ``lookback`` rows that lead up to them. ``ROWS_AHEAD`` is 0 on the former and counts
    back from 1 on the latter. The first column of ``order`` is the time.
    """
    time = col(order[0])
    # Once stored, the touched keys have a measured size, and if that allows a broadcast the history stays put.
    earliest = materialize_if_large(
        arrived.groupBy(*keys).agg(F.min(time).alias("_since"))
    )
    touched = join_dimension(stored, earliest, keys, "inner")
    displaced = touched.filter(time >= col("_since")).withColumn(
        PRECEDING_ROWS_COLUMN, lit(0)
    )
    newest_first = [desc(name) for name in order]
    lead_in = top_per_group(
        touched.filter(time < col("_since")),
        keys,
        newest_first,
        lookback,
        PRECEDING_ROWS_COLUMN,
    )
    return materialize_if_large(displaced.unionByName(lead_in).drop("_since"))


def compute_count_deltas(
    stored: DataFrame, arrived: DataFrame, panel: PanelSpec, baselines: Sequence[int]
) -> DataFrame:
    """Rows to add up with the tally of ``stored`` so as to get the tally of both tables.

    The affected rows are tallied with the new ones and, negated, without them. Rows that only lead in
    count the same both times and cancel out.
    """
    affected = find_affected_rows(
        stored, arrived, panel.keys, panel.order, max(baselines, default=1)
    ).drop(PRECEDING_ROWS_COLUMN)
    before_and_after = affected.withColumn("_sign", explode(array(lit(-1), lit(1))))
    signed = aggregate_detail_counts(
        before_and_after.unionByName(arrived.withColumn("_sign", lit(1))),
        panel.per("_sign"),
        baselines,
    )
    counts = [
        name for name in signed.columns if name not in (*panel.by, panel.time, "_sign")
    ]
    return signed.withColumns({name: col(name) * col("_sign") for name in counts}).drop(
        "_sign"
    )


def apply_deltas(
    stored: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Both tables summed per key, each column keeping its type."""
    sums = [
        F.sum(name).cast(kind).alias(name)
        for name, kind in changes.dtypes
        if name not in key
    ]
    return stored.unionByName(changes).groupBy(*key).agg(*sums)


def find_changed_rows(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The fresh rows that are not stored with exactly these values."""
    theirs = stored.select(
        [col(name).alias(f"_stored_{name}") for name in fresh.columns]
    )
    return fresh.join(
        theirs,
        [col(name).eqNullSafe(col(f"_stored_{name}")) for name in fresh.columns],
        "anti",
    )
