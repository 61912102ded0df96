"""Functions on k-mers: k consecutive bases (A, C, G or T, case-insensitive) packed into a long at two bits per base.

A k-mer's canonical form is the smaller of itself and its reverse complement.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, conv, lit, lpad, replace

from strandloom.functions.vectorized import Texts, apply_text_kernel, prefix_sums

BASES = "ACGT"
MAX_K = 31
INVALID_BASE_CODE = 4

# Lookup table from byte value to 2-bit base code.
BASE_CODES = np.full(256, INVALID_BASE_CODE, np.uint8)
BASE_CODES[list((BASES + BASES.lower()).encode())] = [0, 1, 2, 3] * 2

_HASH_SENTINEL = np.iinfo(np.int64).max

# An odd multiplier that mixes well: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def pack_kmers(texts: Texts, k: int) -> np.ndarray:
    """Return the packed k-mer starting at each position. Only valid where `valid_window_mask(texts, k)` is true."""
    if not 1 <= k <= MAX_K:
        raise ValueError(f"k must be between 1 and {MAX_K}, got {k}")
    kmers = np.zeros(len(texts.chars) + k, np.int64)
    kmers[:-k] = BASE_CODES[texts.chars] & 3
    size = 1
    while size < k:
        step = min(size, k - size)
        kmers = (kmers[:-step] << 2 * step) | kmers[step:]
        size += step
    return kmers[:-1]


def valid_window_mask(texts: Texts, length: int) -> np.ndarray:
    """Return a mask of the positions that start a window of `length` valid bases within a single text."""
    is_base = BASE_CODES[texts.chars] != INVALID_BASE_CODE
    if length == 1:
        return is_base
    is_continuation = np.append(is_base, False)
    is_continuation[texts.offsets] = False
    return is_base & _sliding_extremum(
        np.logical_and, is_continuation[1:], length - 1, False
    )


def reverse_complement_kmers(kmers: np.ndarray, k: int) -> np.ndarray:
    bits = (~kmers).view(np.uint64)
    for width, mask in ((2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F)):
        bits = ((bits >> width) & mask) | ((bits & mask) << width)
    return (bits.byteswap() >> (64 - 2 * k)).view(np.int64)


def pack_canonical_kmers(texts: Texts, k: int) -> np.ndarray:
    """Like `pack_kmers`, but return each k-mer in canonical form."""
    kmers = pack_kmers(texts, k)
    return np.minimum(kmers, reverse_complement_kmers(kmers, k))


def _mix_bits(values: np.ndarray, multiplier: int) -> np.ndarray:
    bits = values.view(np.uint64)
    for _ in range(2):
        bits = (bits ^ (bits >> 32)) * multiplier
    return (bits ^ (bits >> 32)).view(np.int64)


def hash_kmers(kmers: np.ndarray) -> np.ndarray:
    """Hash k-mers uniformly over the 64-bit range. `unhash_kmers` is the inverse."""
    return _mix_bits(kmers, HASH_MULTIPLIER)


def unhash_kmers(hashes: np.ndarray) -> np.ndarray:
    return _mix_bits(hashes, pow(HASH_MULTIPLIER, -1, 1 << 64))


def _sliding_extremum(
    reduce_fn: Callable, values: np.ndarray, width: int, pad_value
) -> np.ndarray:
    """Return the minimum or maximum over the window of `width` values starting at each position."""
    values = np.concatenate([values, np.full(width - 1, pad_value, values.dtype)])
    size = 1
    while size < width:
        step = min(size, width - size)
        values = reduce_fn(values[:-step], values[step:])
        size += step
    return values


def canonical_kmers(text: Column | str, k: int) -> Column:
    """Return an array of all k-mers in the text, in canonical form."""

    def extract_kmers(texts: Texts) -> pa.Array:
        is_valid = valid_window_mask(texts, k)
        return pa.ListArray.from_arrays(
            prefix_sums(is_valid)[texts.offsets].astype(np.int32),
            pack_canonical_kmers(texts, k)[is_valid],
        )

    return apply_text_kernel(extract_kmers, "array<long>", text)


def decode_kmer(kmer: Column | str, k: int) -> Column:
    """Decode a packed k-mer into a string of upper-case bases."""
    text = lpad(conv(kmer, 10, 4), k, "0")
    for code, base in enumerate(BASES):
        text = replace(text, lit(str(code)), lit(base))
    return text


def kmer_counts(text: Column | str, k: int) -> Column:
    """Return an array of forward-strand counts for all 4 ** k k-mers, in alphabetical order."""

    def count_kmers(texts: Texts) -> pa.Array:
        n_texts, n_kmers = len(texts.lengths), 4**k
        bin_indices = (texts.owners() * n_kmers + pack_kmers(texts, k))[
            valid_window_mask(texts, k)
        ]
        list_offsets = np.arange(n_texts + 1, dtype=np.int32) * n_kmers
        return pa.ListArray.from_arrays(
            list_offsets,
            np.bincount(bin_indices, minlength=n_texts * n_kmers).astype(np.int32),
        )

    return apply_text_kernel(count_kmers, "array<int>", text)


def kmer_sketch(text: Column | str, k: int, size: int) -> Column:
    """Return a bottom-k MinHash sketch: the `size` smallest distinct canonical k-mer hashes, in ascending order."""

    def build_sketches(texts: Texts) -> pa.Array:
        is_valid = valid_window_mask(texts, k)
        hashes, ranks = np.unique(
            hash_kmers(pack_canonical_kmers(texts, k)[is_valid]), return_inverse=True
        )
        row_rank_pairs = np.sort(texts.owners()[is_valid] << 32 | ranks)
        row_rank_pairs = row_rank_pairs[np.diff(row_rank_pairs, prepend=-1) != 0]
        row_indices = row_rank_pairs >> 32
        in_sketch = (
            np.arange(len(row_rank_pairs))
            - np.searchsorted(row_indices, np.arange(len(texts.lengths)))[row_indices]
            < size
        )
        return texts.lists(
            row_indices[in_sketch], hashes[row_rank_pairs[in_sketch] & 0xFFFFFFFF]
        )

    return apply_text_kernel(build_sketches, "array<long>", text)


def locate_minimizers(texts: Texts, k: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `minimizers` of all texts and their start positions in the batch's character buffer."""
    kmers = pack_kmers(texts, k)
    is_selected = valid_window_mask(texts, span)
    width = span - k + 1
    if width > 1:
        hashes = hash_kmers(kmers)
        min_hashes = np.where(
            is_selected,
            _sliding_extremum(np.minimum, hashes, width, _HASH_SENTINEL),
            ~_HASH_SENTINEL,
        )
        is_selected = (
            hashes
            == _sliding_extremum(np.maximum, min_hashes[::-1], width, ~_HASH_SENTINEL)[
                ::-1
            ]
        )
    positions = np.flatnonzero(is_selected)
    return kmers[positions], positions


def minimizers(text: Column | str, k: int, span: int) -> Column:
    """Return an array of (`seed`, `offset`) for the k-mers with the smallest hash in some window of `span` bases.

    Two texts that share `span` consecutive bases have a common seed at the same position within that window.
    With `span == k`, every k-mer is a seed.
    """

    def extract_seeds(texts: Texts) -> pa.Array:
        kmers, positions = locate_minimizers(texts, k, span)
        row_indices = texts.owners()[positions]
        return texts.lists(
            row_indices,
            {"seed": kmers, "offset": positions - texts.offsets[row_indices]},
        )

    return apply_text_kernel(
        extract_seeds, "array<struct<seed:long,offset:long>>", text
    )


def sampled_minimizers(
    text: Column | str, k: int, span: int, step: int, max_windows: int | None = None
) -> Column:
    """Return an array of (`seed`, `offset`) with one minimizer for each sampled window of `span` bases.

    Windows start every `step` characters, and the last one is shifted back to align with the end of the text.
    """

    def sample_seeds(texts: Texts) -> pa.Array:
        max_starts = texts.lengths - span
        n_windows = np.clip(
            np.where(max_starts < 0, 0, -(-max_starts // step) + 1), 0, max_windows
        )
        row_indices = np.repeat(np.arange(len(max_starts)), n_windows)
        window_indices = (
            np.arange(len(row_indices)) - prefix_sums(n_windows)[row_indices]
        )
        starts = texts.offsets[row_indices] + np.minimum(
            window_indices * step, max_starts[row_indices]
        )
        is_valid = valid_window_mask(texts, span)[starts]
        row_indices = row_indices[is_valid]
        starts = starts[is_valid]
        kmers = pack_kmers(texts, k)
        positions = starts + hash_kmers(
            kmers[starts[:, None] + np.arange(span - k + 1)]
        ).argmin(axis=1)
        return texts.lists(
            row_indices,
            {
                "seed": kmers[positions],
                "offset": positions - texts.offsets[row_indices],
            },
        )

    return apply_text_kernel(sample_seeds, "array<struct<seed:long,offset:long>>", text)


def strided_hashes(text: Column | str, stride: int) -> Column:
    """Return an array of `stride` hashes, where hash `i` covers the characters `text[i::stride]`.

    Each hash is salted with its index and the text length, so together they identify the text.
    """

    def hash_slices(texts: Texts) -> pa.Array:
        hashes = np.empty((len(texts.lengths), stride), np.int64)
        for length in np.unique(texts.lengths).tolist():
            row_indices = np.flatnonzero(texts.lengths == length)
            n_words = length // (8 * stride) + 1
            padded = np.zeros((len(row_indices), 8 * n_words * stride), np.uint8)
            padded[:, :length] = np.lib.stride_tricks.sliding_window_view(
                texts.chars, length
            )[texts.offsets[row_indices]]
            words = np.ascontiguousarray(
                padded.reshape(len(row_indices), -1, stride).transpose(0, 2, 1)
            ).view(np.int64)
            salts = hash_kmers(
                (length << 32) + np.arange(1, stride * n_words + 1)
            ).reshape(stride, n_words)
            hashes[row_indices] = hash_kmers(words ^ salts).sum(axis=2)
        return pa.ListArray.from_arrays(
            np.arange(len(hashes) + 1, dtype=np.int32) * stride, hashes.ravel()
        )

    return apply_text_kernel(hash_slices, "array<long>", text)


def super_kmers(text: Column | str, k: int, span: int) -> Column:
    """Merge consecutive windows of `span` bases that share a minimizer into super-k-mers.

    Returns an array of (`minimizer`, `offset`, `stretch`), where `stretch` holds the bases in upper case. The k-mers
    are canonical, so a window and its reverse complement have the same minimizer.
    """

    def extract_super_kmers(texts: Texts) -> pa.Array:
        is_valid = valid_window_mask(texts, span)
        min_hashes = _sliding_extremum(
            np.minimum,
            hash_kmers(pack_canonical_kmers(texts, k)),
            span - k + 1,
            _HASH_SENTINEL,
        )
        extends_previous = np.zeros(len(is_valid) + 1, bool)
        extends_previous[1:-1] = (
            is_valid[:-1] & is_valid[1:] & (min_hashes[:-1] == min_hashes[1:])
        )
        first = np.flatnonzero(is_valid & ~extends_previous[:-1])
        last = np.flatnonzero(is_valid & ~extends_previous[1:])
        lengths = last - first + span
        output_offsets = prefix_sums(lengths)
        source_positions = np.arange(output_offsets[-1]) + np.repeat(
            first - output_offsets[:-1], lengths
        )
        bases = np.frombuffer(BASES.encode(), np.uint8)[
            BASE_CODES[texts.chars[source_positions]]
        ]
        row_indices = texts.owners()[first]
        fields = {
            "minimizer": min_hashes[first],
            "offset": first - texts.offsets[row_indices],
        }
        return texts.lists(
            row_indices, fields | {"stretch": Texts(bases, output_offsets).strings()}
        )

    return apply_text_kernel(
        extract_super_kmers,
        "array<struct<minimizer:long,offset:long,stretch:string>>",
        text,
    )


def count_mismatches(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance between two equal-length sequences. Invalid bases always count as mismatches."""

    def count_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        texts = Texts.of(left_batch)
        left_codes = BASE_CODES[texts.chars]
        right_codes = BASE_CODES[Texts.of(right_batch).chars]
        mismatch_positions = np.flatnonzero(
            (left_codes != right_codes) | (left_codes == INVALID_BASE_CODE)
        )
        return pa.array(np.diff(np.searchsorted(mismatch_positions, texts.offsets)))

    return arrow_udf(count_batch, "long").asNondeterministic()(left, right)
