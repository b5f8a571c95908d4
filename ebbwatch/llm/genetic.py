"""A grouping genetic algorithm for bin packing (after Falkenauer, 1996), run for one island and one epoch.

A packing maps each item to a bin index. The genes are bins rather than items, so bins are inherited intact.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

UNPLACED = -1
# Number of bins injected per crossover and emptied per mutation.
INJECTED_BINS, DISSOLVED_BINS = 4, 3
# Relative noise applied to item lengths when sorting them for the initial population.
INITIAL_POPULATION_NOISE = 0.01
# An open bin is bit-packed into one integer: free space in the high bits, bin index in this many low bits.
_BIN_BITS = 32


class Island:
    """Evolves packings of items with the given ``lengths``, each between 1 and ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self.lengths = lengths.astype(np.int32)
        self.capacity = capacity
        self.random = np.random.default_rng(seed)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int32)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio.

        For equal bin counts this favours unevenly filled bins, which are more likely to lead to an improvement.
        """
        fill_ratios = self.fills(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def fewest_bins(self) -> int:
        """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
        lengths = np.sort(self.lengths).astype(np.int64)
        small = lengths[2 * lengths <= self.capacity]
        gaps = self.capacity - lengths[2 * lengths > self.capacity]
        # Small items of length k or more only fit beside large items that leave a gap of at least k.
        usable_space = np.concatenate([[0], np.cumsum(gaps)])[
            np.searchsorted(-gaps, -small, side="right")
        ]
        excess = (np.cumsum(small[::-1])[::-1] - usable_space).max(initial=0)
        return len(gaps) + int(-(-excess // self.capacity))

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items`` to the tightest bin that fits, or to a new bin, then renumber the bins."""
        free_space = self.capacity - self.fills(packing).astype(np.int64)
        usable = np.flatnonzero(
            free_space >= self.lengths[items].min(initial=self.capacity)
        )
        open_bins = np.sort(free_space[usable] << _BIN_BITS | usable).tolist()
        n_bins = len(free_space)
        assignments = []
        for required in (self.lengths[items].astype(np.int64) << _BIN_BITS).tolist():
            if (index := bisect_left(open_bins, required)) < len(open_bins):
                entry = open_bins.pop(index)
            else:
                entry = self.capacity << _BIN_BITS | n_bins
                n_bins = n_bins + 1
            assignments.append(entry)
            insort(open_bins, entry - required)
        packing[items] = np.array(assignments, np.int64) % (1 << _BIN_BITS)
        return (np.cumsum(self.fills(packing) > 0) - 1)[packing]

    def founder(self, noise: float) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, with the sort order perturbed by ``noise``."""
        noisy_lengths = self.lengths * (
            1 + noise * self.random.standard_normal(len(self.lengths))
        )
        return self.best_fit(
            np.full(len(noisy_lengths), UNPLACED),
            np.argsort(-noisy_lengths, kind="stable"),
        )

    def reinsert(self, packing: np.ndarray) -> np.ndarray:
        """Swap unplaced items with shorter placed ones where that increases a bin's fill, then best-fit the rest."""
        free_space = np.append(self.capacity - self.fills(packing), np.int32(0))
        for item in np.flatnonzero(packing == UNPLACED):
            while free_space.max() < self.lengths[item]:
                gains = self.lengths[item] - self.lengths
                gains *= gains <= free_space[packing]
                if gains[shorter := gains.argmax()] <= 0:
                    break
                free_space[packing[shorter]] -= gains[shorter]
                packing[item], packing[shorter] = packing[shorter], UNPLACED
                item = shorter
        unplaced = np.flatnonzero(packing == UNPLACED)
        return self.best_fit(
            packing, unplaced[np.argsort(-self.lengths[unplaced], kind="stable")]
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins into a copy of ``receiver``, emptying the bins that held their items.

        Selection is random, weighted by the unused space in the ``receiver`` bins that hold those items.
        """
        receiver_fills = self.fills(receiver)
        donor_fills = self.fills(donor)
        wasted = np.bincount(donor, self.capacity - receiver_fills[receiver])
        scores = (
            (donor_fills >= np.median(donor_fills))
            * (1 + wasted)
            * self.random.random(len(donor_fills))
        )
        injected = np.isin(donor, np.argsort(-scores)[:INJECTED_BINS])
        child = np.where(np.isin(receiver, receiver[injected]), UNPLACED, receiver)
        child[injected] = (
            len(receiver_fills) + np.unique(donor[injected], return_inverse=True)[1]
        )
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, favouring those with low fill, and renumber the rest consecutively."""
        fills = self.fills(packing)
        removal_scores = (
            (fills > 0) * (self.capacity + 1 - fills) * self.random.random(len(fills))
        )
        fills[np.argsort(-removal_scores)[:DISSOLVED_BINS]] = 0
        return np.append(
            np.where(fills > 0, np.cumsum(fills > 0) - 1, UNPLACED), UNPLACED
        )[packing]

    def evolve(
        self, population: Sequence[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Produce one child per generation and return the ``size`` best packings in order of increasing cost.

        Stops early on reaching the ``fewest_bins`` lower bound. An empty population is seeded with plain best-fit
        decreasing, so the result is never worse than that baseline.
        """
        by_cost = {
            self.cost(packing): packing for packing in population or [self.founder(0)]
        }
        lower_bound = self.fewest_bins()
        for _ in range(size - len(by_cost) if min(by_cost) >= lower_bound else 0):
            initial_packing = self.founder(INITIAL_POPULATION_NOISE)
            by_cost[self.cost(initial_packing)] = initial_packing
        for _ in range(generations):
            costs = sorted(by_cost)[:size]
            if costs[0] < lower_bound:
                break
            cost_a, cost_b, donor_cost = self.random.choice(costs, 3)
            child = self.reinsert(
                self.mutate(
                    self.crossover(by_cost[min(cost_a, cost_b)], by_cost[donor_cost])
                )
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]
