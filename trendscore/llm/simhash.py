"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-point join (Afrati et al., "Fuzzy joins", 2012).

Each distinct fingerprint is indexed under its nearest (home) anchor and probes every anchor under which a similar
fingerprint could be indexed. Joining probe rows to indexed rows on the anchor finds every similar pair. Exact
duplicates share one fingerprint, so they add no cost to the search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, isnull, row_number, struct
from xxhash import xxh64_intdigest

from trendscore.llm.frames import (
    KEY,
    Columns,
    left_join_results,
    select_keyed_texts,
    find_link_components,
    map_batches,
    row_key,
    slice_batches,
    materialize,
    unique_column_name,
)
from trendscore.llm.golay import nearby_anchors
from trendscore.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    utf8_bytes,
)
from trendscore.llm.words import Words
from trendscore.operators.skew import (
    find_hot_keys,
    join_dimension,
    get_shuffle_parallelism,
)

HASH_SEED = 42
# A fingerprint probes about 60 anchors at distance 2, and each additional bit multiplies that by about five.
MAX_DISTANCE = 4

_MAX_COPIES_PER_BATCH = 500_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """Return each text's SimHash as a signed integer: the bits set in more than half of its XXH64 shingle hashes."""
    words = Words(texts, lower_ascii=True)
    data, text_offsets = utf8_bytes(words.joined(np.arange(len(words.starts))))
    word_lengths = words.ends - words.starts
    padded_offsets = lengths_to_offsets(word_lengths + 1)
    starts = (
        padded_offsets[:-1]
        + (text_offsets - padded_offsets[words.offsets])[words.text_of]
    )

    shingle_counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
    first_word = concat_ranges(words.offsets[:-1], shingle_counts)
    text_idx = parent_indices(shingle_counts)
    last_word = first_word + np.minimum(words.counts, shingle)[text_idx] - 1
    buffer = data.tobytes()
    bounds = zip(
        starts[first_word].tolist(), (starts + word_lengths)[last_word].tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in bounds], "<u8"
    )

    # Counting byte values and then their bits takes eight passes instead of 64.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time, a text
    shorter than a shingle forms a single shingle, and tied bits are 0. A null or blank text has fingerprint 0 and is
    matched like any other. Appends ``fingerprint``, ``component_id`` (the group's minimum id; null if all its ids are
    null) and ``is_first``, which flags the document with that id (one of them on a tie) and any duplicates of its row.
    """
    return left_join_results(
        docs,
        row_key(id_col, text_col),
        _find_duplicate_groups(
            select_keyed_texts(docs, id_col, text_col), shingle, max_distance
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, the first, from each ``group_near_duplicates`` group, with the columns of ``docs``."""
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_copy")
    representatives = _find_duplicate_groups(
        select_keyed_texts(docs, id_col, text_col), shingle, max_distance
    ).filter("is_first")
    representative_docs = docs.withColumn(key_col, row_key(id_col, text_col)).join(
        representatives.select(col(KEY).alias(key_col)), key_col
    )
    ranked_docs = representative_docs.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return ranked_docs.filter(col(row_number_col) == 1).drop(key_col, row_number_col)


def find_similar_fingerprint_pairs(
    distinct_fingerprints: DataFrame, max_distance: int, block_size: int = 256
) -> DataFrame:
    """Return each pair ``a``, ``b`` of distinct fingerprints within Hamming distance ``max_distance`` exactly once.

    A pair co-occurs at both home anchors but is only compared at the larger one, so probes of smaller anchors are
    skipped. The fingerprints indexed under a skewed anchor are hashed into blocks of about ``block_size``, which are
    spread across tasks, and its probe rows are replicated to every block. The number of matches per fingerprint is
    bounded by the number of possible bit flips.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_DISTANCE}, got {max_distance}"
        )

    def assign_anchors(df: DataFrame, distance: int) -> DataFrame:
        def replicate_to_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in batches:
                num_chunks = 1 + batch.num_rows * 10**distance // _MAX_COPIES_PER_BATCH
                for fingerprints in np.array_split(
                    batch["fingerprint"].to_numpy(), num_chunks
                ):
                    home_anchors, _ = nearby_anchors(fingerprints, 0)
                    anchors, source_idx = nearby_anchors(fingerprints, distance)
                    keep_mask = anchors >= home_anchors[source_idx]
                    yield anchors[keep_mask], fingerprints[source_idx[keep_mask]], (
                        anchors == home_anchors[source_idx]
                    )[keep_mask]

        return map_batches(
            df, replicate_to_anchors, "anchor long, fingerprint long, at_home boolean"
        )

    num_partitions = get_shuffle_parallelism(distinct_fingerprints.sparkSession)
    index_rows = materialize(assign_anchors(distinct_fingerprints, 0).drop("at_home"))
    skewed_anchors = materialize(
        index_rows.groupBy("anchor")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    hot_keys = find_hot_keys(index_rows, ["anchor"])

    def partition_by_block(df: DataFrame, block_expr: str, *columns: str) -> DataFrame:
        with_block_counts = join_dimension(
            df, skewed_anchors, ["anchor"], hot=hot_keys
        ).fillna({"blocks": 1})
        # Comparisons are expensive relative to the data size, so fix the partition count to prevent AQE coalescing.
        return with_block_counts.selectExpr(
            "anchor", f"{block_expr} AS block", *columns
        ).repartition(num_partitions, "anchor", "block")

    index_blocks = partition_by_block(
        index_rows, "pmod(xxhash64(fingerprint), blocks)", "fingerprint AS b"
    )
    probe_rows = assign_anchors(
        distinct_fingerprints.repartition(num_partitions), max_distance
    )
    probe_blocks = partition_by_block(
        probe_rows, "explode(sequence(0, blocks - 1))", "fingerprint AS a", "at_home"
    )
    # Force a sort-merge join: Spark's size estimate ignores probe-side replication and could trigger a broadcast.
    candidate_pairs = probe_blocks.join(index_blocks.hint("merge"), ["anchor", "block"])
    return candidate_pairs.filter(
        f"bit_count(a ^ b) <= {max_distance} AND (NOT at_home OR a < b)"
    ).select("a", "b")


def _find_duplicate_groups(
    texts: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield batch[KEY], compute_fingerprints(batch["text"], shingle)

    key_type = texts.schema[KEY].dataType.simpleString()
    fingerprints = materialize(
        map_batches(texts, fingerprint_batches, f"{KEY} {key_type}, fingerprint long")
    )
    sort_key = struct(isnull(f"{KEY}.id").alias("unnamed"), KEY)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = materialize(
        find_similar_fingerprint_pairs(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    components = find_link_components(edges).withColumnRenamed("node", "fingerprint")
    component_representatives = (
        distinct_fingerprints.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    with_components = distinct_fingerprints.join(
        join_dimension(components, component_representatives, ["component"]),
        "fingerprint",
        "left",
    )
    representatives = materialize(
        with_components.select(
            "fingerprint", coalesce("leader", "first")[KEY].alias("first")
        )
    )
    results = join_dimension(fingerprints, representatives, ["fingerprint"]).select(
        KEY,
        "fingerprint",
        col("first.id").alias("component_id"),
        (col("first") == col(KEY)).alias("is_first"),
    )
    return results.dropDuplicates([KEY])
