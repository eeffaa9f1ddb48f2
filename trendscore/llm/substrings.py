"""Substring deduplication: remove repeated passages using difference-cover anchors.

A difference cover modulo v is a set of about sqrt(v) residues such that any two positions can be shifted into the
set by a common offset smaller than v (Burkhardt and Kärkkäinen, 2003). Two equal windows of w words
therefore contain an equal anchor of w - v + 1 words that starts on the cover in both documents. Only anchors are
shuffled for the whole corpus. Shared anchors are extended to the full windows around them, which are verified by
counting rather than pairwise comparison, so a passage in a million documents costs a million rows.
"""

from collections.abc import Callable, Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, sort_array, struct

from trendscore.llm.frames import (
    KEY,
    Columns,
    append_batch_columns,
    left_join_results,
    select_keyed_texts,
    map_batches,
    row_key,
    slice_batches,
    materialize,
    unique_column_name,
)
from trendscore.llm.ragged import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from trendscore.llm.words import Words

# Above this period, the search for a minimum cover takes seconds.
MAX_PERIOD = 31

_BUNDLE_RUNS = 1024


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose differences cover every residue modulo ``period``."""
    if period == 1:
        return (0,)
    for num_extra in count():
        for extra_residues in combinations(range(2, period), num_extra):
            cover = (0, 1, *extra_residues)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 35,
    period: int = 21,
    keep_layout: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization, using 96-bit hashes of whole windows. All
    occurrences are detected on the original input and removed. ``period`` only affects performance: the default hashes
    5 of every 21 positions. Appends ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word positions, ``end``
    exclusive) and ``kept_text``. With ``keep_layout`` the remaining words retain their trailing whitespace, so a text
    with no removals is unchanged; otherwise they are joined by single spaces.

    Null texts are treated as empty. Nothing is removed from texts shorter than a window. A duplicate row counts as
    another occurrence. Ids may be null or non-unique.
    """
    if not 1 <= period <= min(window, MAX_PERIOD):
        raise ValueError(
            f"period must lie between 1 and {min(window, MAX_PERIOD)}, got {period}"
        )
    cover_mask = np.isin(np.arange(period), difference_cover(period))
    anchor_length = window - period + 1

    def select_anchor_starts(words: Words, _: pa.RecordBatch) -> np.ndarray:
        starts = words.run_starts(anchor_length)
        return starts[
            cover_mask[words.positions(starts) % period]
            & (words.counts >= window)[words.text_of[starts]]
        ]

    def select_window_starts(words: Words, batch: pa.RecordBatch) -> np.ndarray:
        anchor_prefix_sums = lengths_to_offsets(
            np.bincount(
                _to_batch_word_indices(words, batch["positions"]),
                minlength=len(words.starts),
            )
        )
        starts = words.run_starts(window)
        return starts[anchor_prefix_sums[starts + period] > anchor_prefix_sums[starts]]

    texts = select_keyed_texts(docs, id_col, text_col)
    shared_anchors = _find_repeated_runs(
        texts, select_anchor_starts, anchor_length, reach=period, confirm=False
    )
    repeated_windows = _find_repeated_runs(
        texts.join(shared_anchors, KEY),
        select_window_starts,
        window,
        reach=window,
        confirm=True,
    )

    positions_col = unique_column_name(docs, "_positions")
    return append_batch_columns(
        left_join_results(
            docs,
            row_key(id_col, text_col),
            repeated_windows.withColumnRenamed("positions", positions_col),
        ),
        [text_col, positions_col],
        lambda texts, starts: _remove_spans(Words(texts), starts, window, keep_layout),
        "n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>, kept_text string",
    ).drop(positions_col)


class LocalRepeatDetector:
    """Detects repeated word runs within a task, using a fixed-size hash table that persists across batches."""

    def __init__(self, size: int = 1 << 20):
        self._hashes, self._checks = np.zeros((2, size), np.int64)
        self._settled = np.zeros(size, bool)

    def sift(
        self, hashes: np.ndarray, checksums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: runs known to repeat, and the subset not needed to detect other occurrences."""
        order = np.argsort(hashes)
        equals_next = (np.diff(hashes[order]) == 0) & (np.diff(checksums[order]) == 0)
        slots = hashes % len(self._hashes)
        is_repeat = (self._hashes[slots] == hashes) & (self._checks[slots] == checksums)
        is_redundant = is_repeat & self._settled[slots]
        is_repeat[order[:-1][equals_next]] = is_repeat[order[1:][equals_next]] = (
            is_redundant[order[1:][equals_next]]
        ) = True
        # Write repeats last so they take precedence on slot collisions.
        for run_idx in (np.flatnonzero(~is_repeat), np.flatnonzero(is_repeat)):
            run_slots = slots[run_idx]
            (
                self._hashes[run_slots],
                self._checks[run_slots],
                self._settled[run_slots],
            ) = (hashes[run_idx], checksums[run_idx], is_repeat[run_idx])
        return is_repeat, is_redundant


def _find_repeated_runs(
    texts: DataFrame,
    select_starts: Callable[[Words, pa.RecordBatch], np.ndarray],
    run_length: int,
    reach: int,
    confirm: bool,
) -> DataFrame:
    """Return, per key, the ``positions`` of selected runs of ``run_length`` words that match another selected run.

    Each position represents a span of ``reach`` words and may be omitted if two other positions cover that span.

    Runs that repeat within a task are flagged as ``settled`` before the shuffle. Only one or two occurrences keep
    the real hash, so other tasks' occurrences can match them; the rest get sequential ids of small buckets, which
    compress well. This avoids skew: each hash has about one row per task, however frequent the passage.
    """

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        detector = LocalRepeatDetector()
        next_run_id = TaskContext.get().partitionId() << 40
        for batch in slice_batches(batches, "text"):
            words = Words(batch["text"])
            starts = select_starts(words, batch)
            hashes = words.run_hashes(starts, run_length)
            checksums = (
                words.run_hashes(starts, run_length, seed=1) >> 32
                if confirm
                else np.zeros_like(hashes)
            )
            is_repeat, is_redundant = detector.sift(hashes, checksums)
            keep_mask = ~(
                is_redundant & _enclosed_mask(words, starts, is_repeat, reach)
            )
            starts, hashes, checksums, is_repeat, is_redundant = (
                array[keep_mask]
                for array in (starts, hashes, checksums, is_repeat, is_redundant)
            )
            hashes[is_redundant], checksums[is_redundant] = (
                next_run_id + np.arange(is_redundant.sum())
            ) // _BUNDLE_RUNS, 0
            next_run_id += is_redundant.sum()
            yield *batch[KEY].take(
                words.text_of[starts]
            ).flatten(), is_repeat, words.positions(starts), hashes, checksums

    id_type = texts.schema[KEY].dataType["id"].dataType.simpleString()
    schema = f"id {id_type}, variant long, settled boolean, position int, hash long, check int"
    runs = map_batches(texts, hash_runs, schema)
    hash_window = (
        Window.partitionBy("hash", "check") if confirm else Window.partitionBy("hash")
    )
    repeated_runs = runs.withColumn("copies", F.count("*").over(hash_window)).filter(
        "settled OR copies > 1"
    )
    # Duplicate rows share a key. collect_set bounds the array by the text length, regardless of the duplicate count.
    positions_by_text = repeated_runs.groupBy("id", "variant").agg(
        sort_array(collect_set("position")).alias("positions")
    )
    return materialize(
        positions_by_text.select(struct("id", "variant").alias(KEY), "positions")
    )


def _enclosed_mask(
    words: Words, starts: np.ndarray, is_repeat: np.ndarray, reach: int
) -> np.ndarray:
    """Flag repeats in the sorted ``starts`` that lie between two others in the same text and ``reach``-word block."""
    repeat_idx = np.flatnonzero(is_repeat)
    prev_starts = starts[repeat_idx[:-2]]
    next_starts = starts[repeat_idx[2:]]
    is_enclosed = np.zeros(len(starts), bool)
    is_enclosed[repeat_idx[1:-1]] = (prev_starts // reach == next_starts // reach) & (
        words.text_of[prev_starts] == words.text_of[next_starts]
    )
    return is_enclosed


def _to_batch_word_indices(words: Words, positions: pa.ListArray) -> np.ndarray:
    return (
        positions.flatten().to_numpy()
        + words.offsets[
            parent_indices(positions.value_lengths().fill_null(0).to_numpy())
        ]
    )


def _remove_spans(
    words: Words, positions: pa.ListArray, window: int, keep_layout: bool
) -> Columns:
    starts = _to_batch_word_indices(words, positions)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (np.diff(starts) > window) | (
        np.diff(words.text_of[starts]) > 0
    )
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window
    text_idx = words.text_of[span_starts]
    span_offsets = np.searchsorted(span_starts, words.offsets)
    spans = pc.make_struct(
        span_starts - words.offsets[text_idx],
        span_ends - words.offsets[text_idx],
        field_names=["start", "end"],
    )
    if keep_layout:
        next_word_starts = np.append(words.starts, len(words.data))[span_ends]
        byte_lengths = (
            np.minimum(next_word_starts, words.text_offsets[text_idx + 1])
            - words.starts[span_starts]
        )
        data = np.delete(
            words.data, concat_ranges(words.starts[span_starts], byte_lengths)
        )
        kept_text = as_binary(
            data,
            words.text_offsets - lengths_to_offsets(byte_lengths)[span_offsets],
            pa.string(),
        )
    else:
        kept_text = words.joined(
            np.delete(
                np.arange(len(words.starts)),
                concat_ranges(span_starts, span_ends - span_starts),
            )
        )
    return (
        words.counts,
        np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
        as_lists(spans, span_offsets),
        kept_text,
    )
