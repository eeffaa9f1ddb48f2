import re
from collections import Counter

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql
from trendscore.llm.decontamination import find_contamination
from trendscore.llm.reports import benchmark_overlap
from trendscore.llm.reports_sql import BENCHMARK_OVERLAP

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def test_edge_case_rows_match_brute_force(spark, layout):
    items = [
        (10, generate_text(1, 30, 2)),
        (9, generate_text(1, 12, 2)),
        (9, generate_text(1, 12, 2)),
        (2, "ONE"),
        (None, "two, WORDS!"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (5, "zoë s café"),
        (6, "ZOË S"),
        (7, generate_text(7, 10)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(7, 9),
        f"{generate_text(8, 100_000)} {generate_text(7, 10)}",
    ]
    texts += [generate_text(seed, 60, 2) for seed in range(30)]
    rows = [
        *((index % 4 or None, text) for index, text in enumerate(texts)),
        *[(50, "one one")] * 30,
    ]
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, len(words) > 0)):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                "" if item_id is None else str(item_id)
            )

    docs = with_conflicting_columns(table(spark, rows), "n_hit", "passage", "token")
    actual = find_contamination(
        docs,
        with_conflicting_columns(table(spark, items, ITEMS_SCHEMA), "item", "words"),
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        words = split_words(row.text)
        hit_positions = set()
        expected_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    expected_ids |= matched_ids
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(words),
            len(hit_positions),
            bool(hit_positions),
        )
        assert row.item_ids == sorted(expected_ids)
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == sorted(hit_positions)


def test_lower_containment_tolerates_one_substitution_at_any_position(spark):
    words = generate_text(1, 10).split()
    substitutions = [{position} for position in range(10)] + [{2, 7}]
    texts = [
        " ".join(
            "other" if position in replaced else word
            for position, word in enumerate(words)
        )
        for replaced in substitutions
    ]
    items = table(spark, [(1, generate_text(1, 10))], ITEMS_SCHEMA)
    actual = find_contamination(table(spark, enumerate(texts)), items, containment=0.6)
    assert [row.n_hit for row in actual.orderBy("doc_id").collect()] == [10] * 10 + [0]


def test_empty_tables(spark):
    actual = find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert actual.collect() == [(1, "a b", 2, 0, [], [], False)]
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_report_matches_sql(spark, small):
    rows = assert_matches_sql(benchmark_overlap(spark, small), BENCHMARK_OVERLAP, small)
    assert 0 < sum(row.contaminated for row in rows) < len(rows) / 2
