"""Blockwise suffix sorting with a difference cover (Karkkainen 2007; Burkhardt and Karkkainen 2003).

For any two positions, there is a common offset below `PERIOD` that puts both in the cover's sample. Once the sampled
suffixes are ranked, two suffixes with the same first `PERIOD` bytes can be compared with one rank lookup each, however
long their common prefix is. Buckets can thus be sorted one at a time, with only the text and sample ranks in memory.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from strandloom.functions.vectorized import find_run_starts
from strandloom.llm.ragged import sliding_uint64

# A difference cover: every residue modulo the period is the difference of two of its elements.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

# Approximate number of suffixes sorted per bucket.
BUCKET_SUFFIXES = 1 << 15

_COVER_INDEX = np.array(
    [
        DIFFERENCE_COVER.index(residue) if residue in DIFFERENCE_COVER else 0
        for residue in range(PERIOD)
    ]
)
_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_STEPS_TO_SAMPLE = np.argmax(_IN_COVER[:, None, :] & _IN_COVER[None, :, :], axis=2)


class _PartialOrder:
    """Partially sorted items. `open` holds the indices of unresolved ties, and `group` their tie group IDs."""

    def __init__(self, items: np.ndarray):
        self.items = items.astype(np.int64)
        self.open = np.arange(len(items) if len(items) > 1 else 0)
        self.tied = self.items[self.open]
        self.group = np.zeros(len(self.open), np.uint64)

    def spare_bits(self) -> int:
        """Return the maximum key width, in bits, that lets group ID, key and index be packed into one uint64."""
        return 64 - int(self.group[-1]).bit_length() - (len(self.open) - 1).bit_length()

    def refine(self, keys: np.ndarray, key_bits: int) -> None:
        """Sort each tie group by `keys`. Items with equal keys remain tied."""
        index_bits = (len(keys) - 1).bit_length()
        keys = (self.group << key_bits) | keys
        if key_bits <= self.spare_bits():
            keys <<= index_bits
            keys |= np.arange(len(keys), dtype=np.uint64)
            keys.sort()
            order = (keys & ((1 << index_bits) - 1)).view(np.int64)
            keys >>= index_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        self.items[self.open] = self.tied = self.tied.take(order)
        equals_previous = np.zeros(len(keys) + 1, bool)
        np.equal(keys[1:], keys[:-1], out=equals_previous[1:-1])
        still_tied = np.flatnonzero(equals_previous[1:] | equals_previous[:-1])
        self.open, self.tied = self.open.take(still_tied), self.tied.take(still_tied)
        self.group = np.cumsum(~equals_previous.take(still_tied), dtype=np.uint64)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each tie group's start index in `tied` and its size."""
        group_starts = find_run_starts(self.group)
        return group_starts, np.diff(group_starts, append=len(self.group))


class SuffixSorter:
    """Sorts the suffixes of a single byte string."""

    def __init__(self, text: np.ndarray):
        # Read the eight bytes at each position as a big-endian integer, so numeric order matches lexicographic order.
        self.chunks = (
            sliding_uint64(text, padding=3 * PERIOD).view(">u8").astype(np.uint64)
        )
        self.sample_ranks = self._rank_sample(len(text) // PERIOD + 2)

    def _by_first_bytes(self, positions: np.ndarray) -> _PartialOrder:
        """Sort the suffixes by a prefix of at least `PERIOD` bytes."""
        order, depth = _PartialOrder(positions), 0
        while len(order.open) and depth < PERIOD:
            n_bytes = min(max(order.spare_bits() // 8, 2), PERIOD - depth)
            order.refine(
                self.chunks[depth:].take(order.tied) >> (64 - 8 * n_bytes), 8 * n_bytes
            )
            depth += n_bytes
        return order

    @staticmethod
    def _sample_index(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions & (PERIOD - 1)]
        )

    def _rank_sample(self, n_periods: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. A sampled position plus a multiple of `PERIOD` is sampled too."""
        order = self._by_first_bytes(
            np.add.outer(PERIOD * np.arange(n_periods), DIFFERENCE_COVER).ravel()
        )
        n_samples = len(order.items)
        step = len(DIFFERENCE_COVER)
        ranks = np.empty(n_samples, np.int32)
        changed = np.arange(n_samples)
        while True:
            ranks[self._sample_index(order.items[changed])] = changed
            if not len(order.open):
                return ranks
            changed = order.open
            tied = self._sample_index(order.tied)
            group_starts, group_sizes = order.groups()
            ranks[tied] = np.repeat(changed[group_starts], group_sizes)
            shifted = tied + step
            # If two suffixes are both exhausted, the one that starts later is shorter and sorts first.
            keys = np.where(
                shifted < n_samples,
                n_samples + ranks.take(shifted, mode="clip"),
                n_samples - 1 - tied,
            )
            order.refine(keys.astype(np.uint64), (2 * n_samples).bit_length())
            step *= 2

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort one bucket, breaking prefix ties with a quicksort on sample ranks, vectorized across all tie groups."""
        order = self._by_first_bytes(positions)
        while len(order.open):
            group_starts, group_sizes = order.groups()
            pivots = np.repeat(order.tied[group_starts + group_sizes // 2], group_sizes)
            offsets = _STEPS_TO_SAMPLE[order.tied & (PERIOD - 1), pivots & (PERIOD - 1)]
            ranks, pivot_ranks = (
                self.sample_ranks[self._sample_index(start + offsets)]
                for start in (order.tied, pivots)
            )
            order.refine((np.sign(ranks - pivot_ranks) + 1).astype(np.uint64), 2)
        return order.items

    def buckets(
        self, positions: np.ndarray, prefix_bytes: int = 8
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in blocks, keeping suffixes with equal first `prefix_bytes` together."""
        prefixes = self.chunks.take(positions) >> (64 - 8 * min(prefix_bytes, 8))
        stride = max(BUCKET_SUFFIXES // 64, 1)
        splitters = np.unique(
            np.sort(prefixes[::stride])[:: BUCKET_SUFFIXES // stride][1:]
        ).tolist()
        for low, high in pairwise([0, *splitters, 1 << 64]):
            if low < high and len(
                indices := np.flatnonzero((prefixes >= low) & (prefixes <= high - 1))
            ):
                yield self._sorted(positions[indices])

    def agree_with_next(self, block: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return the indices in `block` whose suffix shares its first `n_bytes` bytes with the next suffix.

        Every suffix must be at least `n_bytes` long.
        """
        last_offset, *other_offsets = *range(n_bytes - 8, 0, -8), 0
        last_chunks = self.chunks[last_offset:].take(block) >> (
            64 - 8 * min(n_bytes, 8)
        )
        matches = np.flatnonzero(last_chunks[:-1] == last_chunks[1:])
        for offset in other_offsets:
            matches = matches[
                self.chunks[offset:].take(block[matches])
                == self.chunks[offset:].take(block[matches + 1])
            ]
        return matches
