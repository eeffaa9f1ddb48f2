"""The grouping genetic algorithm for bin packing (Falkenauer, 1996), for a single island of an island model.

A packing is an array that maps each item to a bin, with bins numbered consecutively from 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
# Small changes preserve most of a good parent, so they are more likely to improve on it.
_MAX_INJECTED_BINS = 12
_MAX_ELIMINATED_BINS = 4


class Island:
    """A population of packings of the same items, sorted fittest first. The best is always retained (elitism)."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, rng: np.random.Generator
    ):
        self.lengths = lengths
        self.capacity = capacity
        self.size = size
        self._random = rng
        self.packings: list[np.ndarray] = []

    def found(self) -> None:
        """Initialize the population with best-fit decreasing and variants with increasingly jittered item order."""
        empty = np.full(len(self.lengths), _UNPLACED)
        self.admit(
            [self._best_fit(empty, jitter) for jitter in np.linspace(0, 0.1, self.size)]
        )

    def admit(self, packings: list[np.ndarray]) -> None:
        """Merge ``packings`` into the population and keep the fittest, deduplicating by fitness for diversity."""
        packings_by_cost = {
            self.unfitness(packing): packing for packing in [*self.packings, *packings]
        }
        self.packings = [
            packings_by_cost[cost] for cost in sorted(packings_by_cost)[: self.size]
        ]

    def evolve(self, generations: int) -> None:
        """Run up to ``generations`` generations, stopping early if the bin count reaches its lower bound."""
        min_bins = lower_bound(self.lengths, self.capacity)
        for _ in range(generations):
            if self.packings[0].max() < min_bins:
                break
            self.admit(
                [self._child(self._parent(), self._parent()) for _ in range(self.size)]
            )

    def unfitness(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the cost to minimize: the bin count, then the negated sum of squared loads.

        The tie-breaker favors uneven loads, which make the lightest bins easier to eliminate.
        """
        loads = np.bincount(packing, self.lengths)
        return len(loads), -float(loads @ loads)

    def _parent(self) -> np.ndarray:
        return self.packings[self._random.integers(len(self.packings), size=2).min()]

    def _child(self, base: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled ``donor`` bins, drop overlapping ``base`` bins, repack unplaced items."""
        base_loads = np.bincount(base, self.lengths)
        donor_loads = np.bincount(donor, self.lengths)
        # Score each donor bin by how much fuller it is than the bins that currently hold its items.
        gain = (
            donor_loads
            - np.bincount(donor, base_loads[base] * self.lengths) / donor_loads
        )
        priority = (gain + 1) * self._random.random(len(gain)) ** 4
        injected = np.isin(
            donor,
            np.argsort(-priority)[: self._random.integers(1, _MAX_INJECTED_BINS + 1)],
            kind="table",
        )
        # Mutation: eliminate a few more bins at random, favoring emptier ones.
        slack = (self.capacity - base_loads + 1) * self._random.random(
            len(base_loads)
        ) ** 4
        eliminated = np.append(
            base[injected],
            np.argsort(-slack)[: self._random.integers(1, _MAX_ELIMINATED_BINS + 1)],
        )
        child = np.where(np.isin(base, eliminated, kind="table"), _UNPLACED, base)
        child[injected] = donor[injected] + len(base_loads)
        return self._best_fit(child, self._random.choice([0, 0.3]))

    def _best_fit(self, partial: np.ndarray, jitter: float) -> np.ndarray:
        """Assign each unplaced item to the tightest bin that fits, in decreasing order of jittered length."""
        packing = partial.copy()
        placed = partial != _UNPLACED
        loads = np.bincount(packing[placed], self.lengths[placed]).astype(np.int64)
        packing[placed] = (np.cumsum(loads > 0) - 1)[packing[placed]]
        free_space = self.capacity - loads[loads > 0]
        # Encode each open bin as free space * stride + bin index, so one sorted list of integers tracks both.
        stride, n_bins = len(packing), len(free_space)
        open_bins = np.sort(
            (free_space * stride + np.arange(n_bins))[free_space > 0]
        ).tolist()
        items = np.flatnonzero(~placed)
        jittered_lengths = self.lengths[items] * (
            1 + jitter * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-jittered_lengths, kind="stable")]
        assigned_bins = []
        for scaled_length in (self.lengths[items] * stride).tolist():
            idx = bisect_left(open_bins, scaled_length)
            if idx < len(open_bins):
                entry = open_bins.pop(idx) - scaled_length
            else:
                entry = self.capacity * stride + n_bins - scaled_length
                n_bins = n_bins + 1
            assigned_bins.append(entry % stride)
            if entry >= stride:
                insort(open_bins, entry)
        packing[items] = assigned_bins
        return packing


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    Items over half the capacity need a bin each. For any k, the other items of size at least k can only use gaps
    of at least k in those bins, and their overflow needs additional bins.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    is_large = 2 * sizes > capacity
    overflow = (
        np.where(is_large, 0, counts * sizes)
        - np.where(is_large, counts, 0)[::-1] * sizes
    )
    return int(
        counts[is_large].sum() + max(0, -(-np.cumsum(overflow[::-1]).max() // capacity))
    )
