"""Incremental ingestion: find unprocessed rows, batch them by load time and deduplicate each batch."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    lit,
    to_date,
    xxhash64,
    zeroifnull,
)

from trendscore.functions.times import moment
from trendscore.sources.scratch import materialize_to_scratch
from trendscore.sources.store import TableStore

DEFAULT_BATCHES = 3
# Allowed lateness: how far behind the latest load time a load-ordered stream may deliver or redeliver a row.
REDELIVERY_HOURS = 168

OUT_OF_ORDER = "out_of_order"
# Spark supports Parquet predicate pushdown (page skipping) on dates, but not on TIMESTAMP_NTZ columns.
LOAD_DAY = "load_day"


def find_unprocessed_rows(
    df: DataFrame, processed_df: DataFrame, id_cols: Sequence[str], load_col: str
) -> DataFrame:
    """Return the rows missing from ``processed_df``, including additional duplicates, regardless of load time.

    Rows that match on ``id_cols`` and ``load_col`` must be exact duplicates, and ``processed_df`` needs only these
    columns. The tables are first compared by checksum per load day, so only the days that differ are shuffled.
    """
    join_keys = [*id_cols, load_col]
    load_day = to_date(load_col)
    signed_df = df.select(*join_keys, lit(1).alias("sign")).union(
        processed_df.select(*join_keys, lit(-1))
    )
    checksum = F.sum(col("sign") * xxhash64(*join_keys).cast("decimal(20,0)")).alias(
        "checksum"
    )
    changed_days = [
        row[0]
        for row in signed_df.groupBy(load_day)
        .agg(checksum)
        .filter("checksum <> 0")
        .collect()
    ]
    is_changed_day = (
        col(load_col) >= moment(min(changed_days, default=datetime.max))
    ) & load_day.isin(changed_days)
    source_counts = (
        df.filter(is_changed_day).groupBy(df.columns).agg(count("*").alias("_copies"))
    )
    processed_counts = (
        processed_df.filter(is_changed_day)
        .groupBy(join_keys)
        .agg(count("*").alias("_taken"))
    )
    n_missing = (col("_copies") - zeroifnull("_taken")).cast("int")
    missing_df = source_counts.join(processed_counts, join_keys, "left").withColumn(
        "_copy", explode(array_repeat(lit(0), n_missing))
    )
    return materialize_to_scratch(missing_df.select(df.columns))


def split_load_time_range(
    load_times_df: DataFrame, n_batches: int
) -> list[tuple[datetime, datetime]]:
    """Split the range of a single-column DataFrame of load times into equal inclusive intervals; ``[]`` if empty."""
    if n_batches < 1:
        raise ValueError(f"at least one batch is needed, got {n_batches}")
    min_time, max_time = load_times_df.agg(
        F.min(load_times_df[0]), F.max(load_times_df[0])
    ).first()
    if min_time is None:
        return []
    end_times = sorted(
        {
            min_time + (max_time - min_time) * i // n_batches
            for i in range(1, n_batches + 1)
        }
    )
    return list(
        zip(
            [min_time, *(end + timedelta.resolution for end in end_times[:-1])],
            end_times,
        )
    )


def is_loaded_within(
    load_col: str, interval: tuple[datetime, datetime] | None
) -> Column:
    """Return a predicate for rows loaded within ``interval``. None represents an empty batch and matches no rows."""
    return col(load_col).between(*map(moment, interval)) if interval else lit(False)


def deduplicate_batch(
    store: TableStore,
    state_table: str,
    batch_df: DataFrame,
    id_col: str,
    load_col: str,
    keep_hours: int | None = None,
) -> DataFrame:
    """Deduplicate a batch by ID, both internally and against earlier batches. Duplicates must share a load time.

    ``state_table`` stores the seen IDs and their load times, and is scanned only for the batch's load days. For a
    load-ordered stream, ``keep_hours`` limits state retention with a watermark that far behind the latest load time.
    Rows older than the watermark could be either new or duplicates, so they are quarantined in ``out_of_order``.
    """
    min_time, max_time = batch_df.agg(F.min(load_col), F.max(load_col)).first()
    watermark = datetime.fromisoformat(
        store.notes.get(f"{state_table}_horizon", str(datetime.min))
    )
    if min_time and min_time < watermark:
        store.append(OUT_OF_ORDER, batch_df.filter(col(load_col) < moment(watermark)))
    state_cols = [id_col, load_col, to_date(load_col).alias(LOAD_DAY)]
    state_df = store.read(state_table, like=batch_df.select(state_cols))
    seen_ids_df = state_df.filter(
        col(LOAD_DAY).between(min_time.date(), max_time.date())
        if min_time
        else lit(False)
    ).select(id_col)
    deduplicated_df = batch_df.filter(
        col(load_col) >= moment(watermark)
    ).dropDuplicates([id_col])
    new_df = materialize_to_scratch(deduplicated_df.join(seen_ids_df, id_col, "anti"))
    if keep_hours is None:
        store.append(state_table, new_df.select(state_cols), sort_by=[load_col])
    elif max_time:
        watermark = max(watermark + timedelta(hours=keep_hours), max_time) - timedelta(
            hours=keep_hours
        )
        store.notes[f"{state_table}_horizon"] = str(watermark)
        store.replace(
            state_table,
            state_df.union(new_df.select(state_cols)).filter(
                col(load_col) >= moment(watermark)
            ),
        )
    return new_df
