"""Find benchmark passages in documents with a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).

A passage is represented as the set of its word shingles and their positions. A document span that contains r of
the n shingles must contain one of any n - r + 1 of them, so only the n - r + 1 rarest in the corpus are joined.
Each match determines a candidate position for the passage. Length and position filters prune most infeasible
candidates, and the rest are verified word by word against a span of the same length as the passage.

The benchmark can be any size. Only a fixed-size Bloom filter is explicitly broadcast, and it removes nearly all
corpus shingles before the join.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from trendscore.llm.frames import (
    KEY,
    Columns,
    left_join_results,
    select_keyed_texts,
    map_batches,
    row_key,
    slice_batches,
    materialize,
)
from trendscore.llm.ragged import as_lists, lengths_to_offsets, concat_ranges
from trendscore.llm.words import NOT_ALPHANUMERIC, Words
from trendscore.operators.skew import join_dimension

_WORD_PATTERN = "[^" + "".join(f"\\x{byte:02x}" for byte in NOT_ALPHANUMERIC) + "]+"

# The Bloom filter has 2^26 bits (8 MB), giving a 1% false positive rate at 700,000 shingles.
_FILTER_BITS = 26


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shingle_size: int = 3,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Flag the words in each document that are part of a benchmark passage match.

    A-Z are lowercased, and non-alphanumeric ASCII characters separate words. A passage is any ``window`` consecutive
    words of an item, or the whole item if it is shorter. It matches a span of equal length that has at least the
    fraction ``containment`` of its shingles at the same positions: 1.0 requires identical words, and lower values
    allow some to differ.

    Appends ``n_words``, ``n_hit``, ``hit_spans`` (0-based word positions, ``end`` exclusive), the distinct
    ``item_ids`` as sorted strings, and ``contaminated``. A null text or item has no words, and a null item id is
    reported as the empty string. Duplicate items count once. Document ids may be null or duplicated.
    """
    if not 0 < containment <= 1 or not 1 <= shingle_size <= window:
        raise ValueError(
            "containment must lie in (0, 1], and shingle between 1 and window"
        )
    texts = select_keyed_texts(docs, id_col, text_col)
    passages = materialize(
        _extract_passages(benchmark, item_id_col, item_text_col, window)
    )
    shingles = materialize(
        _extract_shingles(passages.select("passage").distinct(), shingle_size)
    )
    prefixes = materialize(
        _select_prefix_shingles(
            shingles,
            _count_corpus_frequencies(texts, _ShingleFilter.of(shingles)),
            containment,
        )
    )
    doc_probes = materialize(
        _probe_documents(texts, _ShingleFilter.of(prefixes), window)
    )
    hits = materialize(
        _verify_candidates(
            join_dimension(
                doc_probes.select(KEY, "n_words", inline("probes")),
                prefixes,
                ["token"],
                "inner",
            )
        )
    )

    matched_items = (
        join_dimension(hits, passages, ["passage"])
        .groupBy(KEY)
        .agg(sort_array(collect_set("item")).alias("item_ids"))
    )
    contaminated_docs = _merge_spans(hits).join(matched_items, KEY)
    results = (
        doc_probes.groupBy(KEY)
        .agg(F.max("n_words").alias("n_words"))
        .join(contaminated_docs, KEY, "left")
        .select(
            KEY,
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            *(
                coalesce(name, array()).alias(name)
                for name in ("hit_spans", "item_ids")
            ),
            isnotnull("n_hit").alias("contaminated"),
        )
    )
    return left_join_results(docs, row_key(id_col, text_col), results)


class _ShingleFilter:
    """A single-hash Bloom filter over shingles that also tracks the shingle widths it contains."""

    def __init__(self, cells: pa.Table, widths: list[int]):
        self._cells = np.zeros(1 << _FILTER_BITS - 6, np.int64)
        self._cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self._widths = widths

    @classmethod
    def of(cls, shingles: DataFrame) -> Broadcast:
        bits = shingles.select(
            shiftrightunsigned("token", 64 - _FILTER_BITS).alias("bit")
        )
        cells = bits.groupBy(expr("bit >> 6 AS cell")).agg(
            expr("bit_or(1L << int(bit & 63)) AS bits")
        )
        widths = shingles.agg(collect_set("width")).first()[0]
        return shingles.sparkSession.sparkContext.broadcast(
            cls(cells.toArrow(), widths or [1])
        )

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each shingle that may be in the filter, in word order."""
        candidates = []
        for width in self._widths:
            starts = words.run_starts(width)
            tokens = words.run_hashes(starts, width)
            bit_indices = (tokens.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)).view(
                np.int64
            )
            hit_indices = np.flatnonzero(
                self._cells[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            candidates.append((starts[hit_indices], tokens[hit_indices]))
        starts, tokens = map(np.concatenate, zip(*candidates))
        order = np.argsort(starts, kind="stable")
        return starts[order], tokens[order]


def _words(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, lower_ascii=True)


def _extract_passages(
    benchmark: DataFrame, id_col: str, text_col: str, window: int
) -> DataFrame:
    lowercase_text = translate(
        col(text_col).cast("string"), ascii_uppercase, ascii_lowercase
    )
    items = benchmark.select(
        coalesce(col(id_col).cast("string"), lit("")).alias("item"),
        regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    return (
        items.select("item", explode(windows).alias("passage"))
        .filter("passage != ''")
        .distinct()
    )


def _extract_shingles(passages: DataFrame, shingle_size: int) -> DataFrame:
    """Return each passage's hashed shingles of ``shingle_size`` words. A shorter passage forms a single shingle."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "passage"):
            words = _words(batch["passage"])
            widths = np.minimum(words.counts, shingle_size)
            for width in np.unique(widths):
                starts = words.run_starts(width)
                starts = starts[widths[words.text_of[starts]] == width]
                row_indices = words.text_of[starts]
                tokens = words.run_hashes(starts, width)
                yield batch["passage"].take(row_indices), words.counts[
                    row_indices
                ], widths[row_indices], words.positions(starts), tokens

    return map_batches(
        passages,
        hash_shingles,
        "passage string, size int, width int, place int, token long",
    )


def _count_corpus_frequencies(texts: DataFrame, bloom_filter: Broadcast) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield np.unique(
                bloom_filter.value.passing(_words(batch["text"]))[1], return_counts=True
            )

    partial_counts = map_batches(
        texts.select("text"), count_shingles, "token long, frequency long"
    )
    return partial_counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select each passage's rarest shingles until the remaining ones cannot reach the ``required`` overlap."""
    n_shingles = col("size") - col("width") + 1
    rank = row_number().over(
        Window.partitionBy("passage").orderBy(
            asc_nulls_first("frequency"), "token", "place"
        )
    )
    return (
        shingles.join(frequencies, "token", "left")
        .withColumns(
            {"required": ceil(F.round(n_shingles * containment, 9)), "rank": rank}
        )
        .filter(n_shingles - col("rank") + 1 >= col("required"))
        .drop("frequency", "rank")
    )


def _probe_documents(
    texts: DataFrame, bloom_filter: Broadcast, window: int
) -> DataFrame:
    """Return each document's candidate prefix tokens, with the ``context`` words that a matching passage could cover."""

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = _words(batch["text"])
            starts, tokens = bloom_filter.value.passing(words)
            context_starts = np.maximum(
                starts - window + 1, words.offsets[words.text_of[starts]]
            )
            context_sizes = (
                np.minimum(starts + window, words.offsets[words.text_of[starts] + 1])
                - context_starts
            )
            context = as_lists(
                words.take(concat_ranges(context_starts, context_sizes)),
                lengths_to_offsets(context_sizes),
            )
            probes = pa.StructArray.from_arrays(
                [
                    tokens,
                    words.positions(starts),
                    words.positions(context_starts),
                    context,
                ],
                ["token", "position", "context_start", "context"],
            )
            yield batch[KEY], words.counts, as_lists(
                probes, np.searchsorted(starts, words.offsets)
            )

    probe_type = (
        "struct<token: long, position: int, context_start: int, context: array<string>>"
    )
    key_type = texts.schema[KEY].dataType.simpleString()
    return map_batches(
        texts,
        build_probes,
        f"{KEY} {key_type}, n_words long, probes array<{probe_type}>",
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    start = col("position") - col("place")
    long_enough = col("n_words") >= col("size")
    in_bounds = (start >= 0) & (start + col("size") <= col("n_words"))

    def shingle_matches_at(position: Column) -> Column:
        doc_shingle = F.slice(
            "context", start - col("context_start") + position, col("width")
        )
        return doc_shingle == F.slice(split("passage", " "), position, col("width"))

    overlap = size(
        F.filter(sequence(lit(1), col("size") - col("width") + 1), shingle_matches_at)
    )
    verified = candidates.filter(
        when(long_enough & in_bounds, overlap >= col("required"))
    )
    # Duplicate rows share a key, so deduplicate their hits to avoid shuffling them all to one task.
    return verified.select(
        KEY, "passage", start.alias("start"), (start + col("size")).alias("end")
    ).distinct()


def _merge_spans(hits: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = hits.withColumn(
        "opens", col("start") > previous_max_end
    ).withColumn("span", count_if("opens").over(doc_window))
    spans = with_span_ids.groupBy(KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(KEY).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
    )
