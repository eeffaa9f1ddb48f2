import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from trendscore.llm.encoding import DocumentEncoder, tokenizer_path
from trendscore.llm.grouping_genetic import Island, lower_bound
from trendscore.llm.packing import (
    GeneticSearchSettings,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from trendscore.llm.reports import PACKING_VOCABULARY, packing_plan, read_table

# These lengths fit exactly into nine bins of capacity 100, but best-fit decreasing needs eleven.
HARD_LENGTHS = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def reference_pieces(rows: list[tuple], capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_VOCABULARY))
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *range(len(ids), 0, -capacity)[::-1]]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            pieces[doc_id, piece_index, start, ids[start:end].tobytes()] += 1
    return pieces


def collect_sequences(pieces: list, capacity: int) -> list[list]:
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
    return sequences


def test_lower_bound():
    cases = [
        ([60, 60, 60], 3),
        ([50, 50], 1),
        ([70, 70, 40, 40, 40], 4),
        ([100, 1], 2),
        (HARD_LENGTHS, 9),
    ]
    assert [lower_bound(np.array(lengths), 100) for lengths, _ in cases] == [
        bound for _, bound in cases
    ]


def test_offspring_are_valid_and_best_fitness_never_regresses():
    rng = np.random.default_rng(1)
    island = Island(rng.integers(20, 50, 300), 100, 6, rng)
    island.found()
    history = []
    for _ in range(30):
        history.append(island.unfitness(island.packings[0]))
        island.evolve(1)
        assert all(
            0 < load <= 100
            for packing in island.packings
            for load in np.bincount(packing, island.lengths)
        )
    assert history == sorted(history, reverse=True) and history[-1][0] < history[0][0]


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    pieces = table(spark, enumerate(HARD_LENGTHS * 2), "doc_id long, length long")
    packed = pack_pieces(
        pieces,
        100,
        order=["doc_id"],
        settings=GeneticSearchSettings(shard_size=30, generations=30),
    )
    assert len(collect_sequences(packed.collect(), 100)) == 18


def test_edge_case_rows_are_packed_and_assembled_losslessly(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 9000)),
        *[(9, "twice")] * 2,
        (10, " a" * 63),
        (11, " a" * 64),
    ]
    encoder = DocumentEncoder(spark, tokenizer_path(PACKING_VOCABULARY), end_id=2)
    pieces = split_into_pieces(
        with_conflicting_columns(table(spark, rows), "length"), encoder, 64
    )
    packed = pack_pieces(with_conflicting_columns(pieces, "_row", "offset", "rank"), 64)
    actual = packed.collect()
    assert Counter(
        (row.doc_id, row.piece, row.start, row.ids) for row in actual
    ) == reference_pieces(rows, 64)
    expected = [
        b"".join(piece.ids for piece in sequence)
        for sequence in collect_sequences(actual, 64)
    ]
    assert [row.ids for row in sorted(assemble_sequences(packed).collect())] == expected


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long"
    assert pack_pieces(table(spark, [], schema), 8).collect() == []
    with pytest.raises(ValueError, match="3 lengths"):
        pack_pieces(
            table(spark, [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)], schema), 8
        )


def test_plan_covers_all_tokens_with_near_optimal_sequence_count(spark, small):
    actual = packing_plan(spark, small).collect()
    expected = reference_pieces(
        read_table(spark, small, "documents").select("doc_id", "text").collect(), 1024
    )
    expected_digests = [
        (*piece_key, len(ids) // 4, zlib.crc32(ids)) for *piece_key, ids in expected
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected_digests)
    assert len(collect_sequences(actual, 1024)) <= 1.003 * lower_bound(
        np.array([row.length for row in actual]), 1024
    )
