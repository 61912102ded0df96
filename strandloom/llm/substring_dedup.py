"""Remove every passage that occurs more than once by counting the Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strandloom.functions.vectorized import (
    prefix_sums,
    concat_ranges,
    rebatch_by_bytes,
    find_run_starts,
    iter_slices,
)
from strandloom.llm.parcels import ParcelCodec, Routes, plan_routes, total_text_bytes
from strandloom.llm.ragged import (
    Ragged,
    Words,
    apply_arrow_kernel,
    cut,
    rabin_karp,
    hash_words,
)
from strandloom.llm.spans import (
    MARK_FIELDS,
    MARK_CODEC,
    span_coverage_mask,
    hash_document_keys,
    sort_deterministically,
    select_keyed_texts,
    pack_marks,
    merged,
    with_removed_spans,
)

# Any two odd numbers work as bases. One hash assigns a window to a shard, and the other is its key within that shard.
SHARD_HASH_BASE = 0x5851F42D4C957F2D
KEY_HASH_BASE = 0x2545F4914F6CDD1B

# Bytes of text whose windows are counted together: per batch before the shuffle, and per shard after it.
BATCH_BYTES = 4 << 20
SHARD_BYTES = 8 << 20

# `count` is a window's number of occurrences in its batch, capped at 2. A count of 0 denotes a known duplicate span.
_WINDOW_CODEC = ParcelCodec(**MARK_FIELDS, key="uint64", count="uint8")


def _find_duplicate_keys(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys whose total count is at least 2, and the sorted indices of one row per distinct key."""
    order = np.argsort(keys)
    group_starts = find_run_starts(keys[order])
    totals = np.diff(prefix_sums(counts[order])[np.append(group_starts, len(keys))])
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = np.repeat(totals > 1, np.diff(group_starts, append=len(keys)))
    return is_duplicate, np.sort(order[group_starts])


def _hash_windows(
    batch: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return every word window in a batch of texts, along with its shard hash."""
    word_hashes = hash_words(Ragged.of(batch["text"]))
    n_windows = np.maximum(word_hashes.lengths - window + 1, 0)
    starts = concat_ranges(word_hashes.offsets[:-1], n_windows)
    windows = _WINDOW_CODEC.batch(
        doc_id=np.repeat(batch["doc_id"].to_numpy(), n_windows),
        edition=np.repeat(batch["edition"].to_numpy(), n_windows),
        start=starts - np.repeat(word_hashes.offsets[:-1], n_windows),
        length=np.full(len(starts), window, np.int32),
        key=rabin_karp(word_hashes.values, starts, starts + window, KEY_HASH_BASE),
        count=np.ones(len(starts), np.uint8),
    )
    return windows, rabin_karp(
        word_hashes.values, starts, starts + window, SHARD_HASH_BASE
    )


def _count_batch(batch: pa.RecordBatch, window: int, routes: Routes) -> pa.RecordBatch:
    """Pre-aggregate a batch, emitting each distinct window once so that frequent passages do not skew the shuffle."""
    windows, shard_hashes = zip(
        *(_hash_windows(batch[rows], window) for rows in iter_slices(batch["text"])),
        strict=True,
    )
    windows = pa.concat_batches(windows)
    shard_hashes = np.concatenate(shard_hashes)
    is_duplicate, distinct_indices = _find_duplicate_keys(
        windows["key"].to_numpy(), windows["count"].to_numpy()
    )
    duplicate_marks = merged(windows.filter(is_duplicate))
    windows = (
        windows.drop_columns("count")
        .append_column("count", pa.array(is_duplicate + np.uint8(1)))
        .take(distinct_indices)
    )
    windows = pa.concat_batches(
        [
            windows,
            _WINDOW_CODEC.batch(
                **{name: duplicate_marks[name] for name in MARK_FIELDS}
            ),
        ]
    )
    return _WINDOW_CODEC.pack(
        windows,
        np.concatenate(
            [shard_hashes[distinct_indices], hash_document_keys(duplicate_marks)]
        ),
        routes,
    )


def _count_locally(
    batches: Iterator[pa.RecordBatch], window: int, routes: Routes
) -> Iterator[pa.RecordBatch]:
    return (
        _count_batch(batch, window, routes)
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES)
    )


def _mark_repeated_windows(
    windows: pa.RecordBatch, routes: Routes
) -> Iterator[pa.RecordBatch]:
    counts = windows["count"].to_numpy()
    is_duplicate, _ = _find_duplicate_keys(windows["key"].to_numpy(), counts)
    yield pack_marks(
        windows.filter((counts == 0) | (is_duplicate & (counts == 1))), routes
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    texts = Ragged.of(texts)
    words = Words.of(texts)
    keep_mask = ~span_coverage_mask(spans, words.offsets)
    offsets = prefix_sums(keep_mask)[words.offsets]
    kept_words = (
        cut(texts.values, words.starts[keep_mask], words.ends[keep_mask])
        .binary()
        .view(pa.string())
    )
    kept_text = pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), kept_words), " "
    )
    n_words = np.diff(words.offsets)
    return pa.StructArray.from_arrays(
        [n_words, n_words - np.diff(offsets), kept_text], ["words", "removed", "text"]
    )


def remove_repeated_windows(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word in a sequence of `window` consecutive words that also occurs elsewhere in the table.

    Adds `removed_spans` (maximal half-open spans of word indices), `n_words`, `n_removed` and `kept_text` (the
    remaining words joined by single spaces). Words are compared without normalisation. All occurrences are removed,
    including the first, both within and across texts. Duplicates are detected on the original input.

    Nothing is removed from a null text or one with fewer than `window` words. Each row is a separate text regardless of
    its `doc_id`, even a null one, so repeated rows of a document count as duplicates of each other.

    A false match requires two different windows to hash to the same shard and also collide on a 64-bit key. Shards
    have a fixed size, so that probability stays near 1e-13 per window regardless of corpus size.
    """
    if window < 1:
        raise ValueError(f"window must be positive, got {window}")
    routes = plan_routes(documents, total_text_bytes(documents), SHARD_BYTES)
    count_locally = partial(_count_locally, window=window, routes=routes)
    windows = sort_deterministically(select_keyed_texts(documents)).mapInArrow(
        count_locally, _WINDOW_CODEC.schema
    )
    marks = _WINDOW_CODEC.per_shard(
        windows,
        routes,
        partial(_mark_repeated_windows, routes=routes),
        MARK_CODEC.schema,
    )
    result_col = apply_arrow_kernel(
        _remove_spans, "words long, removed long, text string", "text", "removed_spans"
    )
    output_fields = {
        "n_words": "kept_text.words",
        "n_removed": "kept_text.removed",
        "kept_text": "kept_text.text",
    }
    result_df = with_removed_spans(documents, marks, routes).withColumn(
        "kept_text", result_col
    )
    return result_df.withColumns(
        {name: col(field) for name, field in output_fields.items()}
    )
