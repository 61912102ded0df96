"""Learn word vectors by random indexing (Sahlgren 2005) in one pass over a corpus, and pool them per text.

Every word has a sparse random *index vector* derived from its hash. A word's *context vector* is the sum of the index
vectors of its neighbours over all occurrences, so words that appear in similar contexts get similar vectors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.vectorized import iter_slices
from strandloom.llm.parcels import ParcelCodec, Routes, plan_routes, total_text_bytes
from strandloom.llm.ragged import (
    SLICE_BYTES,
    Ragged,
    Words,
    hash_spans,
    mix64,
    hash_words,
)

# Words are hashed into 2 ** word_bits vectors, so model size is fixed for any corpus: 8 MB by default, 256 MB at most.
WORD_BITS = 15
MAX_WORD_BITS = 20
DIMENSIONS = 64

# Each word vector is extended with an index vector for the word's shape, so out-of-vocabulary words also carry signal.
SHAPE_DIMENSIONS = 32

# Positions of the context words relative to the target word. Each offset has its own index vectors.
CONTEXT_OFFSETS = (-2, -1, 1, 2)

# Approximate bytes of input text per shard when merging the partial sums from each task.
SHARD_BYTES = 32 << 20

# Number of word vectors per text held in memory at a time.
WORDS_AT_ONCE = 4096

N_FEATURES = DIMENSIONS + 3 + SHAPE_DIMENSIONS

_CELL_CODEC = ParcelCodec(cell="int32", total="int64")


def _classify_byte(byte: int) -> int:
    char = chr(byte)
    class_matches = (
        byte > 127 or char.islower(),
        char.isupper(),
        char.isdigit(),
        char in ".,;:",
        True,
    )
    return class_matches.index(True)


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint64)


def _add_index_vectors(
    matrix: np.ndarray, rows: np.ndarray, hashes: np.ndarray
) -> None:
    """Add to each of `rows` a sparse vector with one +1 and one -1, positioned by the low 16 bits of its hash."""
    width = matrix.shape[1]
    bits = hashes.view(np.int64)
    np.add.at(matrix.ravel(), rows * width + (bits & width - 1), 1)
    np.add.at(matrix.ravel(), rows * width + (bits >> 8 & width - 1), -1)


def _hashes_to_row_indices(hashes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (hashes >> 65 - len(vectors).bit_length()).view(np.int64)


def _accumulate_contexts(
    batches: Iterator[pa.RecordBatch], routes: Routes, word_bits: int
) -> Iterator[pa.RecordBatch]:
    contexts = np.zeros((1 << word_bits, DIMENSIONS), np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"], SLICE_BYTES):
            words = hash_words(Ragged.of(batch["text"][row_slice]))
            text_ids = words.owners()
            rows = _hashes_to_row_indices(words.values, contexts)
            for i, offset in enumerate(CONTEXT_OFFSETS):
                targets = np.flatnonzero(
                    text_ids[abs(offset) :] == text_ids[: -abs(offset)]
                ) + max(-offset, 0)
                _add_index_vectors(
                    contexts, rows[targets], words.values[targets + offset] >> 16 * i
                )
    cells = np.flatnonzero(contexts)
    partial_sums = _CELL_CODEC.batch(cell=cells, total=contexts.ravel()[cells])
    yield _CELL_CODEC.pack(
        partial_sums, cells * routes.n_shards // contexts.size, routes
    )


def _sum_cells(cells: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    first_cell = int(cells["cell"].to_numpy().min())
    totals = np.bincount(
        cells["cell"].to_numpy() - first_cell, cells["total"].to_numpy()
    )
    yield pa.record_batch(
        {"first": [first_cell], "totals": [totals.astype(np.float32)]}
    )


def learn_word_vectors(documents: DataFrame, word_bits: int = WORD_BITS) -> np.ndarray:
    """Learn unit-length context vectors from `text`, with the common component removed. Unseen words get zeros."""
    if not 1 <= word_bits <= MAX_WORD_BITS:
        raise ValueError(
            f"word_bits must be from 1 to {MAX_WORD_BITS}, got {word_bits}"
        )
    routes = plan_routes(documents, total_text_bytes(documents), SHARD_BYTES)
    accumulate = partial(_accumulate_contexts, routes=routes, word_bits=word_bits)
    partial_sums = documents.select("text").mapInArrow(accumulate, _CELL_CODEC.schema)
    shard_sums = _CELL_CODEC.per_shard(
        partial_sums, routes, _sum_cells, "first long, totals array<float>"
    ).toArrow()
    vectors = np.zeros((1 << word_bits, DIMENSIONS), np.float32)
    for first_cell, totals in zip(
        shard_sums["first"].to_pylist(), shard_sums["totals"], strict=True
    ):
        vectors.ravel()[
            first_cell : first_cell + len(totals)
        ] = totals.values.to_numpy()

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-6)

    common_component = normalize(vectors.sum(axis=0))
    return normalize(vectors - np.outer(vectors @ common_component, common_component))


def compute_pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return `N_FEATURES` features per text, all 0 for a text with no words.

    The features are the mean context vector, the mean pairwise word similarity, the mean similarity of adjacent words,
    the scaled log word count and the mean word shape vector.
    """
    texts = Ragged.of(texts)
    starts, ends, offsets = Words.of(texts)
    words = Ragged(
        _hashes_to_row_indices(hash_spans(texts.values, starts, ends), vectors), offsets
    )
    sums = np.zeros((len(offsets) - 1, DIMENSIONS))
    adjacent_similarity = np.zeros(len(offsets) - 1)
    ones = np.ones(WORDS_AT_ONCE, np.float32)
    for text_id, rows in enumerate(words.rows()):
        for block_start in range(0, len(rows), WORDS_AT_ONCE):
            block = vectors.take(
                rows[block_start : block_start + WORDS_AT_ONCE + 1], axis=0
            )
            sums[text_id] += ones[: len(block)] @ block[:WORDS_AT_ONCE]
            adjacent_similarity[text_id] += np.vdot(block[1:], block[:-1])

    first, middle, last = (
        _BYTE_CLASSES[texts.values[indices]]
        for indices in (starts, (starts + ends) // 2, ends - 1)
    )
    shapes = np.zeros((len(sums), SHAPE_DIMENSIONS), np.int64)
    shape_hashes = mix64(1 + first + 8 * middle + 64 * last)
    for shift in (0, 16):
        _add_index_vectors(shapes, words.owners(), shape_hashes >> shift)

    n_words = np.maximum(words.lengths, 1)
    pairwise_similarity = ((sums**2).sum(axis=1) - words.lengths) / n_words**2
    summary = [pairwise_similarity, adjacent_similarity / n_words, np.log(n_words) / 20]
    return np.column_stack(
        [sums / n_words[:, None], *summary, shapes / n_words[:, None]]
    )
