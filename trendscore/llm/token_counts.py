"""Count tokens under a unigram vocabulary, using a trie to share dynamic programming work across prefixes.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens in a few megabytes
of text are therefore inserted into a trie, each node's forward (Viterbi) score is computed once, and a pre-token's
terminal node holds its token count. A document's count is the sum over its pre-tokens. There is no shuffle, so
frequent words and large sources cannot cause task skew.
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from trendscore.llm.frames import Columns, append_batch_columns
from trendscore.llm.ragged import (
    code_points,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# SentencePiece's marker for a word's leading space, and its unknown-token penalty relative to the rarest piece.
WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_SLICE_BYTES = 2 << 20
_CHARACTER_BITS = 21
# The first code points that take two, three and four bytes of UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
# Costs are quantized to multiples of this, so sums are exact and ties do not depend on summation order.
_COST_UNIT = 2.0**-20


class UnigramVocabulary:
    """Subword pieces and their log-probabilities, stored as a trie of reversed pieces.

    An out-of-vocabulary character counts as one token, or one token per UTF-8 byte with ``byte_fallback``.
    """

    def __init__(
        self, log_probabilities: Mapping[str, float], byte_fallback: bool = True
    ):
        self.log_probabilities = {
            piece: round(log_prob / _COST_UNIT) * _COST_UNIT
            for piece, log_prob in log_probabilities.items()
            if piece
        }
        self.byte_fallback = byte_fallback
        self.unknown_cost = UNKNOWN_PENALTY - min(
            self.log_probabilities.values(), default=0.0
        )
        transitions: dict[int, int] = {}
        costs = {}
        for piece, log_prob in self.log_probabilities.items():
            state = 0
            for character in reversed(piece):
                state = transitions.setdefault(
                    state << _CHARACTER_BITS | ord(character), len(transitions) + 1
                )
            costs[state] = -log_prob
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self.costs = np.full(len(transitions) + 1, np.inf)
        self.costs[list(costs)] = list(costs.values())

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the vocabulary from a SentencePiece model.

        Unigram models provide log-probabilities. BPE models only provide ranks, which are converted to probabilities
        using Zipf's law; token counts then reflect unigram segmentation of the pieces rather than BPE merges.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in regular_ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = [
                -math.log(rank * harmonic_sum) for rank in range(1, len(scores) + 1)
            ]
        return cls(
            dict(zip(model.id_to_piece(regular_ids), scores)),
            any(map(model.is_byte, range(len(model)))),
        )

    def step_back(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Return the trie states after prepending one character, or 0 where no piece has that suffix."""
        return self._steps.get_indexer(states << _CHARACTER_BITS | characters) + 1


class PrefixTrie:
    """A trie of sorted, distinct, non-empty strings. Node 0 is the root, and nodes are numbered in level order."""

    def __init__(self, strings: list[str]):
        characters, offsets = code_points(strings)
        lengths = np.diff(offsets)
        string_idx = parent_indices(lengths)
        depth = concat_ranges(0, lengths)
        # Each string adds one node per character after its longest common prefix with the previous string.
        prev_lengths = np.append(0, lengths[:-1])[string_idx]
        is_mismatch = (depth >= prev_lengths) | (
            characters != characters[np.arange(len(characters)) - prev_lengths]
        )
        prefix_lengths = np.minimum.reduceat(
            np.where(is_mismatch, depth, len(characters)), offsets[:-1]
        )
        node_char_idx = concat_ranges(
            offsets[:-1] + prefix_lengths, lengths - prefix_lengths
        )
        node_char_idx = node_char_idx[np.argsort(depth[node_char_idx], kind="stable")]
        node_keys = depth[node_char_idx] * len(strings) + string_idx[node_char_idx]
        self.characters = np.append(0, characters[node_char_idx])
        self.parents = np.append(
            0, np.searchsorted(node_keys, node_keys - len(strings), side="right")
        )
        self.terminals = np.searchsorted(
            node_keys,
            (lengths - 1) * len(strings) + np.arange(len(strings)),
            side="right",
        )
        self.levels = 1 + lengths_to_offsets(np.bincount(depth[node_char_idx]))

    def forward_scores(self, vocabulary: UnigramVocabulary) -> np.ndarray:
        """Return each node's minimum prefix cost (real part) and the fewest tokens at that cost (imaginary part).

        NumPy orders complex numbers lexicographically, real part first, so a single minimum computes both.
        """
        offsets, sources, edge_weights = self._pieces_ending(vocabulary)
        best_scores = np.zeros(len(self.parents), complex)
        for start, end in zip(self.levels[:-1].tolist(), self.levels[1:].tolist()):
            level_edges = slice(offsets[start], offsets[end])
            candidates = best_scores[sources[level_edges]] + edge_weights[level_edges]
            best_scores[start:end] = np.minimum.reduceat(
                candidates, offsets[start:end] - level_edges.start
            )
        return best_scores

    def _pieces_ending(
        self, vocabulary: UnigramVocabulary
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pieces ending at each node as edge lists: offsets, source nodes and (cost, token count) weights."""
        nodes = np.arange(1, len(self.parents))
        sources = self.parents[nodes]
        states = vocabulary.step_back(np.zeros_like(nodes), self.characters[nodes])
        continuation_bytes = np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, self.characters[nodes], side="right"
        )
        unknown_weights = vocabulary.unknown_cost + 1j * (
            1 + vocabulary.byte_fallback * continuation_bytes
        )
        costs = vocabulary.costs[states]
        edges = [
            (nodes, sources, np.where(np.isfinite(costs), costs + 1j, unknown_weights))
        ]
        while (active_idx := np.flatnonzero((states > 0) & (sources > 0))).size:
            states = vocabulary.step_back(
                states[active_idx], self.characters[sources[active_idx]]
            )
            nodes = nodes[active_idx]
            sources = self.parents[sources[active_idx]]
            is_piece = np.isfinite(vocabulary.costs[states])
            edges.append(
                (
                    nodes[is_piece],
                    sources[is_piece],
                    vocabulary.costs[states[is_piece]] + 1j,
                )
            )
        nodes, sources, edge_weights = map(np.concatenate, zip(*edges))
        order = np.argsort(nodes, kind="stable")
        return (
            lengths_to_offsets(np.bincount(nodes)),
            sources[order],
            edge_weights[order],
        )


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Append ``n_pretokens``, ``n_tokens`` and the ``log_probability`` of each full text's best segmentation.

    Texts are split on every space, and each part is prefixed with the word boundary marker to form a pre-token. Ties
    between segmentations are broken by fewest tokens. Null or empty texts get zero in all three columns.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "n_pretokens long, n_tokens long, log_probability double"
    return append_batch_columns(
        docs,
        [text_col],
        lambda texts: _count_batch_tokens(texts, broadcast_vocabulary.value),
        schema,
        _SLICE_BYTES,
    )


def _count_batch_tokens(texts: pa.Array, vocabulary: UnigramVocabulary) -> Columns:
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().copy()
    parts = pc.split_pattern(texts.filter(lengths > 0), " ")
    lengths[lengths > 0] = parts.value_lengths()
    encoded = parts.flatten().dictionary_encode()
    pretoken_scores = np.empty(len(encoded.dictionary), complex)
    if len(pretoken_scores):
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        trie = PrefixTrie(
            [
                WORD_BOUNDARY_MARKER + part
                for part in encoded.dictionary.take(order).to_numpy(
                    zero_copy_only=False
                )
            ]
        )
        pretoken_scores[order] = trie.forward_scores(vocabulary)[trie.terminals]
    totals = list_sums(
        pretoken_scores[encoded.indices.to_numpy()], lengths_to_offsets(lengths)
    )
    return lengths, totals.imag.astype(np.int64), 0.0 - totals.real
