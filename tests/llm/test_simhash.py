import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql.functions import lit, spark_partition_id, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from trendscore.llm.golay import nearby_anchors
from trendscore.llm.reports import near_duplicate_documents, read_table
from trendscore.llm.simhash import (
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, len(words) > 0))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: list[int]) -> list[int]:
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and labels[a] != labels[
            b
        ]:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def test_anchors_include_primary_anchor_of_every_nearby_fingerprint():
    flip_masks = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(a + 1)], np.uint64
    ).view(np.int64)
    for fingerprint in [0, -1, *np.random.default_rng(0).integers(-(2**63), 2**63, 50)]:
        anchors, _ = nearby_anchors(np.array([fingerprint]), 2)
        assert set(nearby_anchors(fingerprint ^ flip_masks, 0)[0]) <= set(anchors)
        assert len(set(anchors)) == len(anchors) < 150


def test_similar_pairs_match_brute_force(spark, layout):
    rng, fingerprints = random.Random(2), [0]
    for step in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(
            rng.getrandbits(64)
            if step % 40 == 39
            else fingerprints[rng.choice((0, -1, -1, -1))] ^ flip_mask
        )
    signed = np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()
    expected = [
        (a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    actual = find_similar_fingerprint_pairs(
        table(spark, zip(signed), "fingerprint long"), 2
    ).collect()
    assert (
        sorted(tuple(sorted(pair)) for pair in actual) == expected
        and len(expected) > 300
    )


def test_skewed_anchor_is_split_across_partitions_without_losing_pairs(spark):
    fingerprints = sorted({1 << a | 1 << b for a in range(20) for b in range(a + 1)})
    assert len(set(nearby_anchors(np.array(fingerprints), 0)[0])) == 1
    pairs = find_similar_fingerprint_pairs(
        table(spark, zip(fingerprints), "fingerprint long"), 2, block_size=8
    )
    actual = pairs.select("a", "b", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2
    ]
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 2


def test_edge_case_rows_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 200_000),
        *(f"{generate_text(1, 400)} {generate_text(seed, seed)}" for seed in range(40)),
        "ONE",
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (None, "one"),
        (None, "only unnamed"),
        (3, "same id"),
    ]
    docs = with_conflicting_columns(table(spark, rows), "fingerprint", "_copy")
    actual = group_near_duplicates(docs).collect()
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    representatives = [rows[label] for label in reference_components(fingerprints)]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(
        (row[0], fingerprint, representative[0])
        for row, fingerprint, representative in zip(rows, fingerprints, representatives)
    )
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert Counter(deduped_docs.select("doc_id", "text").collect()) == Counter(
        set(representatives)
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small):
    texts = [
        row.text
        for row in read_table(spark, small, "documents").orderBy("doc_id").collect()
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in enumerate(reference_components(fingerprints))
    ]
    assert sorted(near_duplicate_documents(spark, small).collect()) == expected
    assert spark.range(1).select(xxhash64(lit("a b"))).first()[
        0
    ] % 2**64 == plain_fingerprint("A\nb")
