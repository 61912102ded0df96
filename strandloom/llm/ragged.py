"""Represent batches of texts or token lists as flat numpy arrays to avoid per-word and per-byte Python loops."""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from strandloom.functions.vectorized import prefix_sums, concat_ranges, iter_slices

# Maximum bytes of text per kernel call, unless a single row is larger.
SLICE_BYTES = 1 << 20

# Token ids are stored in binary columns, in the layout that training data loaders memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Variable-length lists stored contiguously; list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: np.dtype | type = np.uint8) -> "Ragged":
        """Read the bytes of a string or binary column as `dtype`. Nulls become empty lists."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, value_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, column.offset * 8
        )
        values = np.frombuffer(value_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the parent list for each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return map(self.row, range(len(self.offsets) - 1))

    def take(self, indices: np.ndarray) -> "Ragged":
        return cut(self.values, self.offsets[indices], self.offsets[indices + 1])

    def binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per list."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def cut(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return one list per span of `values`. Spans may overlap."""
    lengths = ends - starts
    offsets = prefix_sums(lengths)
    width = int(lengths.max(initial=0))
    if not 0 < width < 256 or width * len(starts) > 2 * offsets[-1]:
        return Ragged(values.take(concat_ranges(starts, lengths)), offsets)
    # For short spans of similar length, it is faster to copy fixed-width windows and then trim them.
    windows = sliding_window_view(np.pad(values, (0, width)), width)[starts]
    return Ragged(
        windows[np.tri(width + 1, width, -1, bool).take(lengths, axis=0)], offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read eight bytes as a little-endian integer at each position, up to `padding` positions past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte span."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    if (long_spans := np.flatnonzero(lengths > 8)).size:
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_chunks)
        tail_chunks = (
            chunks[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
            prefix_sums(n_tail_chunks)[:-1],
        )
    return mix64(hashes)


class Words(NamedTuple):
    """Byte spans of the words in a batch of texts; text `i` has the words from `offsets[i]` to `offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        """Split texts into words on ASCII whitespace."""
        is_word_byte = np.zeros(len(texts.values) + 2, bool)
        is_word_byte[1:-1] = (texts.values != 0x20) & (
            texts.values - np.uint8(0x09) > 0x0D - 0x09
        )
        is_continuation = is_word_byte[:-1] & is_word_byte[1:]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte[1:] > is_continuation)
        return cls(
            starts,
            np.flatnonzero(is_word_byte[:-1] > is_continuation),
            np.searchsorted(starts, texts.offsets),
        )


def hash_words(texts: Ragged) -> Ragged:
    """Return the 64-bit hashes of the words in each text."""
    words = Words.of(texts)
    return Ragged(hash_spans(texts.values, words.starts, words.ends), words.offsets)


def rabin_karp(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """Compute the polynomial hash modulo 2 ** 64 of each span of 64-bit symbols, in constant time per span.

    `base` must be odd so that it has a modular inverse, which shifts a difference of prefix sums back to position 0.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(symbols) + 1, factor, np.uint64))

    prefixes = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * compute_powers(base)[:-1], out=prefixes[1:])
    return mix64(
        (prefixes[ends] - prefixes[starts])
        * compute_powers(pow(base, -1, 1 << 64))[starts]
    )


def encode_chunks(
    texts: Ragged, is_chunk_start: np.ndarray, encode: Callable[[pa.Array], Ragged]
) -> Ragged:
    """Return each text's token ids, splitting at `is_chunk_start`. Chunks are deduplicated before calling `encode`."""
    is_boundary = np.append(is_chunk_start, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = Ragged(texts.values, boundaries).binary().dictionary_encode()
    token_ids = Ragged.of(
        encode(chunks.dictionary).binary().take(chunks.indices), TOKEN_ID_DTYPE
    )
    return Ragged(
        token_ids.values, token_ids.offsets[np.searchsorted(boundaries, texts.offsets)]
    )


class _PickleByValue:
    """Serialize a value with cloudpickle, including its class definitions. Unpickles as the wrapped value."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a fixed-size model using the session of `df`. Executors do not need this package installed."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(model))


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to `columns` as an Arrow UDF, slicing each batch by the byte size of the first column."""

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arrays[0], slice_bytes):
                yield kernel(*(array[row_slice] for array in arrays))

    # Kernels are deterministic, but this flag stops Spark from inlining them into filters and evaluating them twice.
    return arrow_udf(run, return_type).asNondeterministic()(*columns)
