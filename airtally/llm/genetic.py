"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin ID, with IDs contiguous from 0. Offspring inherit
whole bins, because fitness depends on how items are grouped rather than on individual assignments.
"""

from collections import defaultdict
from itertools import count

import numpy as np

_INJECTED_BINS = 8
_DISSOLVED_BINS = 3
_UNPLACED = -1


class Island:
    """Evolves packings for one set of item sizes. Results are deterministic for a given seed."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = np.random.default_rng(seed)
        self.fewest_bins = max(
            -(-self.sizes.sum() // capacity), (2 * self.sizes > capacity).sum()
        )

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item size) of each bin."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then most uneven loads, as a nearly empty bin is easier to free."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of `items`, in order, to the fullest bin it fits in, or to a new bin."""
        residuals = self.capacity - self.fills(packing)
        min_size = int(self.sizes[items].min(initial=self.capacity))
        open_bins = np.flatnonzero(residuals >= min_size)
        bins_by_residual = defaultdict(list)
        for bin_id, residual in zip(open_bins.tolist(), residuals[open_bins].tolist()):
            bins_by_residual[residual].append(bin_id)
        # Bit r is set while some bin has a residual capacity of exactly r.
        residual_mask = sum(1 << residual for residual in bins_by_residual)
        new_bin_ids = count(len(residuals))
        assignments = []
        for size in self.sizes[items].tolist():
            if feasible_mask := residual_mask >> size:
                residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
                assignments.append(bins_by_residual[residual].pop())
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            else:
                residual = self.capacity
                assignments.append(next(new_bin_ids))
            bins_by_residual[residual - size].append(assignments[-1])
            residual_mask |= 1 << residual - size
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def founder(self, noise: float) -> np.ndarray:
        """Build a best-fit-decreasing packing, perturbing sizes by relative `noise` for diversity."""
        noisy_sizes = self.sizes * (
            1 + noise * self.random.standard_normal(len(self.sizes))
        )
        order = np.argsort(-noisy_sizes, kind="stable")
        return self.best_fit(np.full(len(self.sizes), _UNPLACED), order)

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap each unassigned item with the smaller item, if any, that yields the fullest bin."""
        loads = self.fills(packing)
        candidates = np.flatnonzero(
            (packing != _UNPLACED) & (loads[packing] < self.capacity)
        )
        bins = packing[candidates]
        for item in np.flatnonzero(packing == _UNPLACED):
            gain = self.sizes[item] - self.sizes[candidates]
            new_loads = loads[bins] + gain
            new_loads[(gain <= 0) | (new_loads > self.capacity)] = 0
            if new_loads.any():
                best_index = new_loads.argmax()
                packing[item], packing[candidates[best_index]] = (
                    bins[best_index],
                    _UNPLACED,
                )
                loads[bins[best_index]], candidates[best_index] = (
                    new_loads[best_index],
                    item,
                )

    def _draw_bins(self, scores: np.ndarray, num_samples: int) -> np.ndarray:
        """Return a mask of up to `num_samples` random bins that score at or above the median."""
        eligible = np.flatnonzero(scores >= np.median(scores))
        return (
            np.bincount(
                self.random.choice(eligible, num_samples), minlength=len(scores)
            )
            > 0
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled bins from the donor into the receiver.

        Receiver bins that now hold duplicate items are removed, along with a few underfilled bins
        as a mutation. The displaced items are reinserted using best fit.
        """
        is_injected = self._draw_bins(self.fills(donor), _INJECTED_BINS)[donor]
        is_removed = self._draw_bins(-self.fills(receiver), _DISSOLVED_BINS)
        is_removed[receiver[is_injected]] = True
        child = np.where(is_removed[receiver], _UNPLACED, receiver)
        child[is_injected] = (
            len(is_removed) + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        self._trade_up(child)
        unassigned = np.flatnonzero(child == _UNPLACED)
        return self.best_fit(
            child, unassigned[np.argsort(-self.sizes[unassigned], kind="stable")]
        )

    def evolve(
        self, packings: list[np.ndarray], population_size: int, max_offspring: int
    ) -> list[np.ndarray]:
        """Generate up to `max_offspring` packings and return the top `population_size`, best first.

        An empty population is initialised first. The best packing always survives (elitism), and
        the search stops early once it reaches the lower bound on the number of bins.
        """
        packings = packings or [self.founder(0.01 * i) for i in range(population_size)]
        population = {
            self.cost(packing): packing
            for packing in sorted(packings, key=np.ndarray.tobytes)
        }
        for _ in range(max_offspring):
            ranking = sorted(population)[:population_size]
            if ranking[0][0] <= self.fewest_bins:
                break
            population = {cost: population[cost] for cost in ranking}
            rank_a, rank_b, donor_rank = self.random.integers(len(ranking), size=3)
            child = self.crossover(
                population[ranking[min(rank_a, rank_b)]],
                population[ranking[donor_rank]],
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]
