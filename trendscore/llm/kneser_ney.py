"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored as sorted arrays of n-gram hashes."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

UNICODE_CHARACTERS = 0x110000

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_DEFAULT_DISCOUNT = 0.75


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for characters in ngrams.T:
        hashes += characters
        hashes *= _HASH_FACTOR
    return hashes


@dataclass(frozen=True)
class _SortedTable:
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        idx = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.values[idx], default)


@dataclass(frozen=True)
class NgramCounts:
    """The retained n-grams of one order, with statistics computed before pruning.

    ``totals`` holds the total count of each n-gram's context. ``once`` and ``twice`` are the numbers of n-grams of
    this order with counts of 1 and 2.
    """

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    once: int
    twice: int

    def tables(self) -> tuple[_SortedTable, _SortedTable]:
        """Build the lookup tables of discounted probabilities and backoff weights.

        Backoff weights absorb all mass not assigned to retained n-grams, so a pruned model still sums to one.
        """
        ngrams, counts, totals = (
            values[self.counts > 0] for values in (self.grams, self.counts, self.totals)
        )
        discount = (
            self.once / (self.once + 2 * self.twice)
            if self.once and self.twice
            else _DEFAULT_DISCOUNT
        )
        contexts, first_idx, context_idx = np.unique(
            hash_ngrams(ngrams[:, :-1]), return_index=True, return_inverse=True
        )
        backoff_mass = (
            totals[first_idx]
            - np.bincount(context_idx, counts)
            + discount * np.bincount(context_idx)
        )
        hashes, sort_idx = np.unique(hash_ngrams(ngrams), return_index=True)
        discounted_probs = _SortedTable(
            hashes, ((counts - discount) / totals)[sort_idx].astype(np.float32)
        )
        return discounted_probs, _SortedTable(
            contexts, (backoff_mass / totals[first_idx]).astype(np.float32)
        )


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model with discounted probabilities and context backoff weights for each order from 1 up."""

    levels: list[tuple[_SortedTable, _SortedTable]]

    @classmethod
    def from_counts(cls, levels: Iterable[NgramCounts]) -> "CharacterModel":
        """Build a model from the counts of each order, lowest first."""
        return cls([level.tables() for level in levels])

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from the counts of distinct highest-order n-grams. Empty input gives a uniform model."""
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        levels = []
        while ngrams.size:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            _, context_idx = np.unique(hash_ngrams(ngrams[:, :-1]), return_inverse=True)
            levels.append(
                NgramCounts(
                    ngrams,
                    counts,
                    np.bincount(context_idx, counts)[context_idx],
                    n1,
                    n2,
                )
            )
            # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
            _, first_idx, counts = np.unique(
                hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls.from_counts(levels[::-1])

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last character given the preceding ones."""
        probability = np.full(len(ngrams), 1 / UNICODE_CHARACTERS)
        for length, (discounted_probs, backoff_weights) in enumerate(self.levels, 1):
            weight = backoff_weights.get(hash_ngrams(ngrams[:, -length:-1]), 1.0)
            probability = (
                discounted_probs.get(hash_ngrams(ngrams[:, -length:]), 0.0)
                + weight * probability
            )
        return probability
