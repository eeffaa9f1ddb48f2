import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql
from trendscore.llm.reports import repeated_passages
from trendscore.llm.reports_sql import REPEATED_PASSAGES
from trendscore.llm.substrings import (
    LocalRepeatDetector,
    difference_cover,
    remove_repeated_passages,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(text: str | None, window: int) -> list[tuple]:
    words = split_words(text)
    return [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (20, 6), (21, 5)]
)
def test_difference_cover_is_complete_and_has_expected_size(period, size):
    cover = difference_cover(period)
    assert len(cover) == size and {
        (a - b) % period for a in cover for b in cover
    } == set(range(period))


def test_detects_repeated_window_at_every_alignment(spark):
    texts = []
    for shift in range(21 * 21):
        shared = generate_text(shift, 35 if shift else 34)
        texts += [
            f"{generate_text(1000 + shift, shift % 21)} {shared}",
            f"{generate_text(2000 + shift, shift // 21)} {shared} end",
        ]
    rows = remove_repeated_passages(
        table(spark, enumerate(texts)).repartition(3)
    ).collect()
    assert all(row.n_removed == (35 if row.doc_id > 1 else 0) for row in rows)


@pytest.mark.parametrize(
    ("window", "period", "keep_layout"), [(9, 7, True), (7, 7, False)]
)
def test_edge_cases_match_brute_force(spark, window, period, keep_layout):
    texts = [
        *EDGE_CASE_TEXTS,
        "spam " * 300_000,
        *(generate_text(seed, 50, vocabulary=3) for seed in range(40)),
    ]
    rows = [
        *((index % 5 or None, text) for index, text in enumerate(texts)),
        *[(99, generate_text(99, 12))] * 2,
    ]
    passage_counts = Counter(
        passage for _, text in rows for passage in sliding_windows(text, window)
    )
    docs = with_conflicting_columns(
        table(spark, rows), "_positions", "positions", "n_words"
    )
    actual = remove_repeated_passages(
        docs, window=window, period=period, keep_layout=keep_layout
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        starts = [
            start
            for start, passage in enumerate(sliding_windows(row.text, window))
            if passage_counts[passage] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        expected_words = [
            word
            for position, word in enumerate(split_words(row.text))
            if position not in removed
        ]
        assert [
            position for span in row.removed_spans for position in range(*span)
        ] == sorted(removed)
        assert (row.n_words, row.n_removed, row._positions) == (
            len(expected_words) + len(removed),
            len(removed),
            "mine",
        )
        assert (
            split_words(row.kept_text) == expected_words
            if keep_layout
            else row.kept_text == " ".join(expected_words)
        )
        assert removed or not keep_layout or row.kept_text == (row.text or "")


def test_hot_hash_is_emitted_once_per_task():
    detector, emitted_count = LocalRepeatDetector(), 0
    for batch_index in range(50):
        hashes = np.array([-7, 1000 + batch_index, -7, -7])
        is_duplicate, already_seen = detector.sift(hashes, np.zeros_like(hashes))
        assert is_duplicate.tolist() == [True, False, True, True]
        emitted_count += (is_duplicate & ~already_seen).sum()
    assert emitted_count == 1


def test_full_cache_causes_no_false_negatives_or_positives():
    rng = np.random.default_rng(0)
    detector = LocalRepeatDetector(size=4)
    hashes = rng.integers(1, 300, (20, 40))
    checksums = rng.integers(2, size=(20, 40))
    is_duplicate, already_seen = map(
        np.concatenate, zip(*map(detector.sift, hashes, checksums))
    )
    fingerprints = (2 * hashes + checksums).ravel()
    emitted_counts = np.bincount(fingerprints[~already_seen], minlength=600)
    assert (
        (is_duplicate | (emitted_counts[fingerprints] > 1))
        == (np.bincount(fingerprints)[fingerprints] > 1)
    ).all()


def test_removes_duplicates_across_tasks_and_batches_with_string_ids(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [
        (f"{marker}{seed}", f"{marker} {generate_text(seed, 60)} {marker}")
        for marker in "ab"
        for seed in range(10)
    ]
    deduplicated_df = remove_repeated_passages(
        table(spark, rows, "doc_id string, text string"), keep_layout=False
    )
    assert {row.doc_id: row.kept_text for row in deduplicated_df.collect()} == {
        doc_id: f"{doc_id[0]} {doc_id[0]}" for doc_id, _ in rows
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, small):
    rows = assert_matches_sql(repeated_passages(spark, small), REPEATED_PASSAGES, small)
    assert any(0 < row.n_removed < row.n_words for row in rows)
