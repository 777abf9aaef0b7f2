"""A single island of an island-model grouping genetic algorithm for bin packing.

The genes are whole bins, as in Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). A packing is
an array holding each item's bin id, with bins numbered consecutively from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_DISPLACED = -1
_INJECTED_BINS = 8
_DISSOLVED_BINS = 12
# Maximum noise added to an item's length, as a fraction of that length, when sorting by decreasing length.
_FOUNDER_DISORDER, _CHILD_DISORDER = 0.2, 2.0


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given `lengths`, which must not exceed the bin `capacity`."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, size: int) -> list[np.ndarray]:
        """Seed the population with best-fit decreasing, so that no result is worse than it, and perturbed variants."""
        unassigned = np.full(len(self.lengths), _DISPLACED, np.int32)
        return [
            self._best_fit(unassigned, _FOUNDER_DISORDER * i / size)
            for i in range(size)
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the `size` fittest packings, best first. Stop early if optimal."""
        by_cost = {self.cost(packing): packing for packing in population}
        lower_bound = self._fewest_bins()
        for _ in range(generations):
            costs = sorted(by_cost)[:size]
            if costs[0][0] <= lower_bound:
                break
            by_cost = {cost: by_cost[cost] for cost in costs}
            receiver = self.random.integers(len(costs), size=2).min()
            donor = self.random.integers(len(costs))
            child = self._mutated(
                self._crossed(by_cost[costs[receiver]], by_cost[costs[donor]])
            )
            child = self._best_fit(child, _CHILD_DISORDER * self.random.random() ** 2)
            by_cost.setdefault(self.cost(child), child)
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favouring fewer bins, then uneven loads, which make the emptiest bin easier to remove."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def _fewest_bins(self) -> int:
        return max(
            -(-int(self.lengths.sum()) // self.capacity),
            int(np.sum(2 * self.lengths > self.capacity)),
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _DISPLACED, self.lengths)[1:].astype(np.int64)

    def _crossed(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover by injecting donor bins that are fuller than their items' bins in the receiver.

        Receiver bins containing an injected item are removed, and their remaining items are marked as displaced.
        """
        receiver_loads = self._fills(receiver)
        donor_loads = self._fills(donor)
        gains = np.bincount(donor, donor_loads[donor] - receiver_loads[receiver])
        injected = self._some_bins(np.maximum(gains, 0), _INJECTED_BINS)[donor]
        has_duplicates = np.zeros(len(receiver_loads), bool)
        has_duplicates[receiver[injected]] = True
        return np.where(
            injected,
            donor + len(receiver_loads),
            np.where(has_duplicates[receiver], _DISPLACED, receiver),
        )

    def _mutated(self, packing: np.ndarray) -> np.ndarray:
        """Apply mutation by displacing the items of a few random bins with spare capacity."""
        loads = self._fills(packing)
        removed_bins = self._some_bins(
            np.where(loads > 0, self.capacity - loads, 0), _DISSOLVED_BINS
        )
        return np.where(removed_bins[packing], _DISPLACED, packing)

    def _some_bins(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to `max_bins` bins, sampled in proportion to their weights."""
        mask = np.zeros(len(weights), bool)
        cum_weights = np.cumsum(weights)
        if cum_weights[-1] > 0:
            draws = (
                self.random.random(self.random.integers(max_bins) + 1) * cum_weights[-1]
            )
            mask[np.searchsorted(cum_weights, draws, "right")] = True
        return mask

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each displaced item to the fullest bin that fits it, in roughly decreasing order of length."""
        items = np.flatnonzero(packing == _DISPLACED)
        loads = self._fills(packing)
        items = items[
            np.argsort(
                -self.lengths[items] * (1 + noise * self.random.random(len(items))),
                kind="stable",
            )
        ]
        usable = np.flatnonzero(
            (loads > 0)
            & (loads + self.lengths[items].min(initial=self.capacity) <= self.capacity)
        )
        open_bins = sorted(
            zip((self.capacity - loads[usable]).tolist(), usable.tolist(), strict=True)
        )
        assignments, n_bins = [], len(loads)
        for length in self.lengths[items].tolist():
            best_index = bisect_left(open_bins, (length, 0))
            if best_index < len(open_bins):
                free_space, bin_id = open_bins.pop(best_index)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
