"""Apply byte-pair encoding (BPE) merges to a batch of words, in vectorised rounds over a flat symbol array."""

import heapq
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pandas as pd

from strandloom.functions.vectorized import prefix_sums, concat_ranges
from strandloom.llm.ragged import Ragged

# Each round applies one merge per word, which is quadratic in word length. Words longer than this use a heap instead.
LONG_WORD_THRESHOLD = 256

_NO_RANK = (1 << 31) - 1
_NO_SYMBOL = -1


class MergeTable:
    """BPE merge rules `(left, right, merged, rank)`. The lowest-ranked pair merges first; ties go to the leftmost."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        left, right, merged, ranks = np.array(list(rules), np.int64).reshape(-1, 4).T
        self.pairs = pd.Index((left << 32) + right)
        # Looking up a pair without a rule returns -1, which indexes these trailing sentinel entries.
        self.merged = np.append(merged, _NO_SYMBOL)
        self.ranks = np.append(ranks, _NO_RANK)

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer((left << 32) + right)

    def merge(self, words: Ragged) -> Ragged:
        """Return the words with all applicable merges applied."""
        symbols = words.values.astype(np.int64)
        lengths = words.lengths
        for index in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
            self._merge_by_heap(Ragged(symbols, words.offsets).row(index))
        is_short = (lengths > 1) & (lengths <= LONG_WORD_THRESHOLD)
        starts = words.offsets[:-1][is_short]
        lengths = lengths[is_short]
        # Process a few thousand words at a time so the working set fits in the CPU cache.
        for offset in range(0, len(starts), 1 << 13):
            self._merge_in_rounds(
                symbols,
                starts[offset : offset + (1 << 13)],
                lengths[offset : offset + (1 << 13)],
            )
        keep_mask = symbols != _NO_SYMBOL
        return Ragged(symbols[keep_mask], prefix_sums(keep_mask)[words.offsets])

    def _merge_in_rounds(
        self, result: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place. Each round applies each word's best merge, then drops consumed symbols and finished words."""
        lengths = lengths + 1
        result_indices = concat_ranges(starts, lengths)
        symbols = result.take(result_indices, mode="clip")
        # A separator after each word prevents pairs from crossing word boundaries.
        symbols[np.cumsum(lengths) - 1] = _NO_SYMBOL
        rules = self._rules(symbols, np.roll(symbols, -1))
        while len(lengths):
            rank_position_keys = (self.ranks.take(rules) << 32) | np.arange(len(rules))
            best_keys = np.minimum.reduceat(
                rank_position_keys, prefix_sums(lengths)[:-1]
            )
            has_merge = best_keys >> 32 != _NO_RANK
            pos = best_keys[has_merge] & 0xFFFFFFFF
            result[result_indices[pos]] = symbols[pos] = merged = self.merged[
                rules[pos]
            ]
            result[result_indices[pos + 1]] = _NO_SYMBOL
            rules[pos - 1], rules[pos] = self._rules(
                symbols[pos - 1], merged
            ), self._rules(merged, symbols[pos + 2])
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[pos + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols.take(keep_indices)
            rules = rules.take(keep_indices)
            result_indices = result_indices.take(keep_indices)
            lengths = lengths[has_merge] - 1

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self.pairs.tolist(),
                zip(self.ranks.tolist(), self.merged.tolist(), strict=True),
                strict=False,
            )
        )

    def _merge_by_heap(self, word: np.ndarray) -> None:
        symbols, heap = [*word.tolist(), _NO_SYMBOL], []
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def push_pair(left: int, right: int) -> None:
            if rule := self._by_pair.get((symbols[left] << 32) + symbols[right]):
                heapq.heappush(
                    heap, (rule[0], left, symbols[left], symbols[right], rule[1])
                )

        for pos in range(len(word) - 1):
            push_pair(pos, pos + 1)
        while heap:
            _, pos, left, right, merged = heapq.heappop(heap)
            if symbols[pos] == left and symbols[next_pos[pos]] == right:
                symbols[pos], symbols[next_pos[pos]] = merged, _NO_SYMBOL
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos], pos)
                push_pair(pos, next_pos[pos])
        word[:] = symbols[:-1]
