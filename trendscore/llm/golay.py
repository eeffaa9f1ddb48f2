"""A covering code for 64-bit fingerprints: the product of three binary Golay codes.

The Golay code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. A
fingerprint is split into three zero-padded parts, whose nearest codewords form its *primary* anchor.
With 2^36 anchors, unrelated fingerprints rarely collide, even among tens of billions.
"""

from functools import cache
from itertools import combinations

import numpy as np

from trendscore.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges

COVERING_RADIUS = 3
PART_BITS = (22, 21, 21)

# The Golay code's length, number of check bits and generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_CODEWORD_BITS = 23
_CHECK_BITS = 11
_GENERATOR_POLYNOMIAL = 0xC75


def nearby_anchors(
    fingerprints: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all anchors within the covering radius plus ``distance``, and the source fingerprint index of each.

    The radius applies per part, so ``distance`` bounds the total excess over it across parts. The result includes
    the primary anchor of every fingerprint within Hamming distance ``distance``. Distance 0 returns only the
    primary anchor.
    """
    errors, starts, counts = _error_patterns(distance)
    source_idx = np.arange(len(fingerprints))
    anchors = np.zeros_like(source_idx)
    budget = np.full_like(source_idx, distance)
    shift = 0
    for bits in PART_BITS:
        part = fingerprints >> shift & (1 << bits) - 1
        syndrome = _syndromes(part)[source_idx]
        n_candidates = counts[syndrome, budget]
        parent_idx = parent_indices(n_candidates)
        error = errors[concat_ranges(starts[syndrome], n_candidates)]
        source_idx = source_idx[parent_idx]
        # The bits above the check bits identify a codeword.
        anchors = (
            anchors[parent_idx] << _CODEWORD_BITS - _CHECK_BITS
            | (part[source_idx] ^ error) >> _CHECK_BITS
        )
        budget = budget[parent_idx] - np.maximum(
            np.bitwise_count(error).astype(np.int64) - COVERING_RADIUS, 0
        )
        shift += bits
    return anchors, source_idx


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. Words with the same syndrome differ by a codeword."""
    for bit in range(_CODEWORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _error_patterns(distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a syndrome lookup table of low-weight error patterns.

    Returns the patterns sorted by syndrome and Hamming weight, the start offset of each syndrome, and each
    syndrome's cumulative pattern counts by excess weight over the covering radius.
    """
    single_bits = [1 << bit for bit in range(_CODEWORD_BITS)]
    weights = range(COVERING_RADIUS + distance + 1)
    errors = np.array(
        [
            sum(set_bits)
            for weight in weights
            for set_bits in combinations(single_bits, weight)
        ]
    )
    syndromes = _syndromes(errors)
    counts = [
        np.bincount(syndromes[np.bitwise_count(errors) <= max_weight])
        for max_weight in weights[COVERING_RADIUS:]
    ]
    return (
        errors[np.argsort(syndromes, kind="stable")],
        lengths_to_offsets(counts[-1]),
        np.column_stack(counts),
    )
