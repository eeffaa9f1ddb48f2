import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.samples import EDGE_CASE_TEXTS, table, with_conflicting_columns
from trendscore.llm.encoding import tokenizer_path
from trendscore.llm.reports import (
    COUNTING_VOCABULARY,
    document_token_counts,
    read_table,
)
from trendscore.llm.token_counts import (
    WORD_BOUNDARY_MARKER,
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
)

# "ab" ties with "a" + "b" on cost, and "c" appears only inside a longer piece.
VOCABULARY = UnigramVocabulary(
    {
        WORD_BOUNDARY_MARKER: -1,
        "a": -1,
        "b": -2,
        "ab": -3,
        "bab": -2.5,
        "aca": -4,
        f"{WORD_BOUNDARY_MARKER}b": -5,
    }
)


def reference_viterbi(word: str) -> tuple[float, int]:
    best = [(0.0, 0)]
    for end, character in enumerate(word, 1):
        candidates = [
            (
                best[-1][0] + VOCABULARY.unknown_cost,
                best[-1][1] + len(character.encode()),
            )
        ]
        for piece, log_probability in VOCABULARY.log_probabilities.items():
            if word.endswith(piece, 0, end):
                candidates.append(
                    (
                        best[end - len(piece)][0] - log_probability,
                        best[end - len(piece)][1] + 1,
                    )
                )
        best.append(min(candidates))
    return best[-1]


def test_trie_has_one_node_per_prefix():
    strings = ["a", "ab", "abc", "abd", "b", "bcd", "語"]
    trie = PrefixTrie(strings)
    prefixes = [""]
    for parent, code_point in zip(trie.parents[1:], trie.characters[1:]):
        prefixes.append(prefixes[parent] + chr(code_point))
    assert sorted(prefixes) == sorted(
        {string[:end] for string in strings for end in range(4)}
    )
    assert [prefixes[node] for node in trie.terminals] == strings


def test_counts_match_reference_viterbi(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aaabbc é", k=80)) for _ in range(60)),
    ] * 2
    rows = count_tokens(
        with_conflicting_columns(
            table(spark, [(None, text) for text in texts]), "n_tokens"
        ),
        VOCABULARY,
    ).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        expected = (
            [
                reference_viterbi(WORD_BOUNDARY_MARKER + word)
                for word in row.text.split(" ")
            ]
            if row.text
            else []
        )
        assert (row.n_pretokens, row.n_tokens) == (
            len(expected),
            sum(n_tokens for _, n_tokens in expected),
        )
        assert row.log_probability == pytest.approx(-sum(cost for cost, _ in expected))
    assert count_tokens(table(spark, []), VOCABULARY).collect() == []


def test_counts_match_hugging_face_unigram_tokenizer(spark, tiny):
    pieces = UnigramVocabulary.from_sentencepiece(
        tokenizer_path(COUNTING_VOCABULARY)
    ).log_probabilities
    fallback_pieces = [
        (piece, 0.0) for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    tokenizer = Tokenizer(models.Unigram([*fallback_pieces, *pieces.items()], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    rows = (
        document_token_counts(spark, tiny)
        .join(read_table(spark, tiny, "documents"), "doc_id")
        .collect()
    )
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(" " + row.text)) for row in rows
    ]
