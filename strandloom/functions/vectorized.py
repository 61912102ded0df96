"""Per-base arithmetic in numpy, for the few things that Spark's string functions cannot do in one pass.

A kernel sees a batch of texts as one array of bytes, straight from Arrow's buffers, so no Python runs per row.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Spark sizes Arrow batches by rows. Kernels get smaller slices, which bounds their memory and suits the CPU's caches.
SLICE_BYTES = 1 << 18


class Texts(NamedTuple):
    """Texts laid end to end with one byte per character; text `i` is `chars[offsets[i]:offsets[i + 1]]`.

    A character beyond ASCII is some byte above 127. Null is empty.
    """

    chars: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, char_buffer = strings.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(strings) + 1, strings.offset * 8
        )
        chars = np.frombuffer(char_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        if chars.max(initial=0) > 127:
            leads = (chars & 0xC0) != 0x80
            chars = chars[leads]
            offsets = prefix_sums(leads)[offsets]
        return cls(chars, offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each character, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of the `values` of its characters."""
        return np.diff(prefix_sums(values)[self.offsets])

    def strings(self) -> pa.Array:
        """The texts, which must be ASCII, as an Arrow array."""
        offsets = pa.py_buffer(self.offsets.astype(np.int32))
        chars = pa.py_buffer(self.chars)
        return pa.StringArray.from_buffers(len(self.offsets) - 1, offsets, chars)

    def lists(
        self, owners: np.ndarray, values: np.ndarray | dict[str, np.ndarray]
    ) -> pa.ListArray:
        """A list per text of the `values` (or of structs, for a dict) that it owns. `owners` must be sorted."""
        if isinstance(values, dict):
            values = pa.StructArray.from_arrays(list(values.values()), list(values))
        bounds = np.searchsorted(owners, np.arange(len(self.offsets)))
        return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, ... and all values."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers `start, start + 1, ...` of each range, one range after the other."""
    before = prefix_sums(lengths)
    numbers = np.repeat(starts - before[:-1], lengths)
    numbers += np.arange(before[-1])
    return numbers


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def iter_slices(strings: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of consecutive rows that each hold about `max_bytes` of text, or one longer row."""
    starts = (
        prefix_sums(pc.binary_length(strings).fill_null(0).to_numpy())[:-1] // max_bytes
    )
    bounds = [*np.flatnonzero(np.diff(starts, prepend=-1)).tolist(), len(strings)]
    return (slice(low, high) for low, high in pairwise(bounds))


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that each hold about `n_bytes` of text in `column`."""
    held, n_held = [], 0
    for batch in batches:
        for rows in iter_slices(batch[column], n_bytes):
            held.append(batch[rows])
            n_held += held[-1][column].nbytes
            if n_held >= n_bytes:
                yield pa.concat_batches(held)
                held, n_held = [], 0
    if held:
        yield pa.concat_batches(held)


def apply_text_kernel(
    kernel: Callable[[Texts], pa.Array], return_type: str, text: Column | str
) -> Column:
    """The column that `kernel` computes, with one value per text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(batch):
                yield kernel(Texts.of(batch[rows]))

    run.__name__ = kernel.__name__
    # Kernels are deterministic. Saying otherwise keeps Spark from copying them into filters and running them twice.
    return arrow_udf(run, return_type).asNondeterministic()(text)
