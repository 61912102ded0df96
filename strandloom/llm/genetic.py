"""A grouping genetic algorithm for bin packing (Falkenauer 1996), in which each gene is a whole bin."""

import random
from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

# Maximum number of underfilled bins a crossover targets, and of underfilled and random bins (each) a mutation empties.
CROSSOVER_BINS = 4
MUTATION_BINS = 24

_UNASSIGNED = -1


class Packing(NamedTuple):
    """`bins[i]` is the bin assigned to item `i`, and `loads[b]` is the total length in bin `b`. No bin is empty."""

    bins: np.ndarray
    loads: np.ndarray

    def cost(self) -> tuple[int, int]:
        """Rank by bin count, then prefer uneven loads, since nearly empty bins are the easiest to eliminate."""
        return len(self.loads), -int(self.loads @ self.loads)


def min_bins_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Martello and Toth 1990)."""
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    small_sizes = sizes[: capacity // 2 + 1]
    free_space = (
        small_sizes * counts[capacity - small_sizes] * (2 * small_sizes < capacity)
    )
    # Items larger than half a bin leave gaps, and gaps up to a given size can only hold items up to that size.
    min_waste = np.cumsum(free_space - small_sizes * counts[small_sizes]).max()
    return -(-int(lengths.sum() + min_waste) // capacity)


class Island:
    """Evolves a population of packings. Item `lengths` must be positive and sorted in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: tuple[int, ...]):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.generator = np.random.default_rng(seed)
        self.chance = random.Random(self.generator.random()).random

    def packing(self, bins: np.ndarray) -> Packing:
        loads = np.bincount(bins, self.lengths).astype(np.int64)
        return Packing((np.cumsum(loads > 0) - 1)[bins], loads[loads > 0])

    def best_fit(self, bins: np.ndarray) -> Packing:
        """Place unassigned items using best-fit decreasing, opening a new bin when an item fits in none."""
        unassigned = np.flatnonzero(bins == _UNASSIGNED)
        loads = np.bincount(bins + 1, self.lengths).astype(np.int64)[1:]
        n_bins = len(loads)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        gaps = np.sort((self.capacity - loads[open_bins]) << 32 | open_bins).tolist()
        for item, length in zip(
            unassigned.tolist(), self.lengths[unassigned].tolist(), strict=True
        ):
            index = bisect_left(gaps, length << 32)
            if index == len(gaps):
                gaps.append(self.capacity << 32 | n_bins)
                n_bins += 1
            gap = gaps.pop(index) - (length << 32)
            bins[item] = gap & 0xFFFFFFFF
            if gap >> 32:
                insort(gaps, gap)
        return self.packing(bins)

    def snug_fit(self, bins: np.ndarray) -> Packing:
        """Pack unassigned items into new bins, filling each exactly with a final item or random pair if possible."""
        capacity = self.capacity
        unassigned = np.flatnonzero(bins == _UNASSIGNED)
        items_by_length = {}
        for item, length in zip(
            unassigned.tolist(), self.lengths[unassigned].tolist(), strict=True
        ):
            items_by_length.setdefault(length, []).append(item)
        # Track available lengths in a bitset and its reverse, so one bitwise AND finds all pairs with a given sum.
        length_bits = sum(1 << length for length in items_by_length)
        reversed_bits = sum(1 << capacity - length for length in items_by_length)
        current_bin, gap = int(bins.max()) + 1, capacity
        while length_bits:
            length = (length_bits & (2 << gap) - 1).bit_length() - 1
            if length < 0:
                current_bin, gap = current_bin + 1, capacity
                continue
            if length < gap < capacity and (
                pairs := length_bits
                & reversed_bits >> capacity - gap
                & (1 << (gap + 1) // 2) - 1
            ):
                preferred_pairs = (
                    pairs & (1 << int(gap * (0.3 + 0.2 * self.chance()))) - 1
                )
                length = gap + 1 - (preferred_pairs or pairs).bit_length()
            bins[items_by_length[length].pop()], gap = current_bin, gap - length
            if not items_by_length[length]:
                length_bits = length_bits ^ 1 << length
                reversed_bits = reversed_bits ^ 1 << capacity - length
        return self.packing(bins)

    def founders(self, population_size: int) -> list[Packing]:
        """Build the initial population: best-fit decreasing, so no result is worse, plus random `snug_fit` packings."""
        return [
            fit(np.full(len(self.lengths), _UNASSIGNED))
            for fit in [self.best_fit, *[self.snug_fit] * (population_size - 1)]
        ]

    def _wasteful_bins(self, packing: Packing, n_samples: int) -> np.ndarray:
        """Return a mask of up to `n_samples` bins, sampled in proportion to their unused capacity."""
        cumulative_waste = np.cumsum(self.capacity - packing.loads)
        is_sampled = np.zeros(len(packing.loads), bool)
        is_sampled[
            np.searchsorted(
                cumulative_waste,
                self.generator.random(n_samples) * cumulative_waste[-1],
            )
        ] = True
        return is_sampled

    def crossover(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject whole bins from `donor` that pack the sampled items more tightly than `receiver` does.

        Receiver bins that contain an injected item are removed, and their remaining items are repacked with best fit.
        """
        items = np.flatnonzero(
            self._wasteful_bins(receiver, CROSSOVER_BINS)[receiver.bins]
        )
        items = items[
            donor.loads[donor.bins[items]] > receiver.loads[receiver.bins[items]]
        ]
        is_injected = np.isin(donor.bins, donor.bins[items])
        is_displaced = np.isin(receiver.bins, receiver.bins[is_injected])
        bins = np.where(
            is_injected,
            len(receiver.loads) + donor.bins,
            np.where(is_displaced, _UNASSIGNED, receiver.bins),
        )
        return self.best_fit(bins)

    def mutate(self, packing: Packing) -> Packing:
        """Empty a sample of underfilled and randomly chosen bins, then repack their items."""
        is_emptied = self._wasteful_bins(
            packing, 1 + int(MUTATION_BINS * self.chance())
        )
        is_emptied[
            self.generator.integers(
                len(is_emptied), size=int(MUTATION_BINS * self.chance())
            )
        ] = True
        fit = self.snug_fit if self.chance() < 0.5 else self.best_fit
        return fit(np.where(is_emptied[packing.bins], _UNASSIGNED, packing.bins))

    def evolve(
        self, population: list[Packing], population_size: int, n_offspring: int
    ) -> list[Packing]:
        """Generate `n_offspring` children and return the top `population_size` packings, best first.

        Stops early once a packing reaches the lower bound and is therefore optimal.
        """
        by_cost = {packing.cost(): packing for packing in population}
        lower_bound = min_bins_lower_bound(self.lengths, self.capacity)
        for _ in range(n_offspring):
            if min(by_cost)[0] <= lower_bound:
                break
            by_cost = {
                cost: by_cost[cost] for cost in sorted(by_cost)[:population_size]
            }
            ranked = list(by_cost.values())
            sampled_ranks = self.generator.integers(len(by_cost), size=3)
            child = self.crossover(
                ranked[min(sampled_ranks[:2])], ranked[sampled_ranks[2]]
            )
            child = min(child, self.mutate(child), key=Packing.cost)
            by_cost[child.cost()] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]
