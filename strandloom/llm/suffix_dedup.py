"""Remove passages that already occur in an earlier document, using suffix arrays (Lee et al. 2022).

Suffixes that share their first `min_bytes` must end up in the same suffix array. Each is therefore partitioned by its
*anchor* (minimizer), the minimum hash of the short substrings in those bytes. Adjacent suffixes usually share an anchor
and are shuffled as one *segment* of text, which takes under four bytes per suffix before compression instead of fifty.
Each shard concatenates the segments whose anchor occurs in multiple documents, sorts their suffixes block by block, and
finds duplicates by comparing adjacent suffixes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from strandloom.functions.vectorized import (
    prefix_sums,
    concat_ranges,
    find_run_starts,
    iter_slices,
)
from strandloom.llm.parcels import ParcelCodec, Routes, plan_routes, total_text_bytes
from strandloom.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    apply_arrow_kernel,
    cut,
    sliding_uint64,
    hash_spans,
    mix64,
)
from strandloom.llm.spans import (
    MARK_FIELDS,
    MARK_CODEC,
    NULL_ID_SENTINEL,
    span_coverage_mask,
    hash_document_keys,
    sort_deterministically,
    select_keyed_texts,
    pack_marks,
    merged,
    with_removed_spans,
)
from strandloom.llm.suffix_sorting import SuffixSorter

ANCHOR_BYTES = 16

# Bytes of text segmented per step, bytes of segments buffered per shuffle batch, and bytes of text per shard.
STEP_BYTES = 1 << 16
BATCH_BYTES = 24 << 20
SHARD_BYTES = 8 << 20

# A shard's segments are sorted in parts of about this size, so that each suffix array fits in the CPU cache.
PART_BYTES = 1 << 19

# An anchor is a hot key if it fills half a shard. It then appears about this many times among evenly spaced samples.
HOT_ANCHOR_SAMPLES = 32

# Caps the hot anchor broadcast at 32 MB. Any other anchor covers at most about 1 / MAX_HOT_ANCHORS of the suffixes and
# is routed to a single shard.
MAX_HOT_ANCHORS = 1 << 22

# A segment with no bytes denotes a known duplicate span.
_SEGMENT_CODEC = ParcelCodec(**MARK_FIELDS, bytes="binary")


class _RoutingConfig(NamedTuple):
    min_bytes: int
    routes: Routes
    hot_anchors: Broadcast


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the minimum hash of the `ANCHOR_BYTES`-long substrings in each sliding window of `min_bytes`."""
    width = min(ANCHOR_BYTES, min_bytes)
    chunks = sliding_uint64(data) << (64 - 8 * min(width, 8))
    n_substrings = len(data) - width + 1
    prefix_hashes = chunks[:n_substrings] * GOLDEN_GAMMA
    min_hashes = (
        (prefix_hashes ^ (prefix_hashes >> 32))
        + chunks[max(width - 8, 0) :][:n_substrings]
    ) * GOLDEN_GAMMA
    window_size = 1
    while step := min(window_size, min_bytes - width + 1 - window_size):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step
    return min_hashes


def _find_hot_anchors(
    texts: DataFrame, min_bytes: int, min_suffixes: int
) -> np.ndarray:
    """Find anchors with roughly `min_suffixes` suffixes or more. Missing one affects only routing, not correctness."""
    stride = max(min_suffixes // HOT_ANCHOR_SAMPLES, min_bytes)
    first_start = pmod(xxhash64("doc_id", "edition"), stride)
    last_start = octet_length("text") - min_bytes
    sampled_texts = texts.where(first_start <= last_start).select(
        col("text").cast("binary").alias("bytes"),
        sequence(first_start, last_start, lit(stride)).alias("starts"),
    )
    samples_df = sampled_texts.select("bytes", explode("starts").alias("start"))

    def compute_sample_anchors(samples: pa.Array) -> pa.Array:
        return pa.array(
            _compute_anchors(Ragged.of(samples).values, min_bytes)[::min_bytes].view(
                np.int64
            )
        )

    samples_df = samples_df.select(
        substring("bytes", (col("start") + 1).cast("int"), min_bytes).alias("probe")
    )
    anchor_counts = (
        samples_df.select(
            apply_arrow_kernel(compute_sample_anchors, "long", "probe").alias("anchor")
        )
        .groupBy("anchor")
        .count()
    )
    hot_anchors = anchor_counts.where(col("count") >= HOT_ANCHOR_SAMPLES).limit(
        MAX_HOT_ANCHORS
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))


def _split_into_segments(
    batch: pa.RecordBatch, layout: _RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments with a `route` hash. Suffixes with a hot anchor are routed by their first `min_bytes`."""
    texts = Ragged.of(batch["text"])
    min_bytes = layout.min_bytes
    hot_anchors = layout.hot_anchors.value
    start_limits = texts.offsets[1:] - min_bytes + 1
    for offset in range(0, len(texts.values) - min_bytes + 1, STEP_BYTES):
        data = texts.values[offset : offset + STEP_BYTES + min_bytes - 1]
        anchors = _compute_anchors(data, min_bytes)
        is_segment_start = np.append(True, anchors[1:] != anchors[:-1])
        is_segment_start[
            texts.offsets[
                slice(*np.searchsorted(texts.offsets, [offset, offset + len(anchors)]))
            ]
            - offset
        ] = True
        starts = np.flatnonzero(is_segment_start)
        if len(hot_anchors):
            is_hot = (
                hot_anchors.take(
                    np.searchsorted(hot_anchors, anchors[starts]), mode="clip"
                )
                == anchors[starts]
            )
            hot_positions = concat_ranges(
                starts[is_hot], np.diff(starts, append=len(anchors))[is_hot]
            )
            anchors[hot_positions], is_segment_start[hot_positions] = (
                hash_spans(data, hot_positions, hot_positions + min_bytes),
                True,
            )
            starts = np.flatnonzero(is_segment_start)
        rows = np.searchsorted(texts.offsets, offset + starts, "right") - 1
        n_suffixes = np.minimum(
            np.diff(starts, append=len(anchors)), start_limits[rows] - offset - starts
        )
        starts, rows, lengths = (
            column[n_suffixes > 0]
            for column in (starts, rows, n_suffixes + min_bytes - 1)
        )
        yield _SEGMENT_CODEC.batch(
            doc_id=batch["doc_id"].take(rows),
            edition=batch["edition"].take(rows),
            start=offset + starts - texts.offsets[rows],
            bytes=cut(data, starts, starts + lengths).binary(),
        ).append_column("route", pa.array(mix64(anchors[starts])))


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest document's copies of each distinct segment, and marks for the copies in later documents.

    This prevents a heavily duplicated passage or document from overloading a single shard.
    """
    group_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(group_ids), NULL_ID_SENTINEL)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[group_ids]
    marks = segments.select(["doc_id", "edition", "start"]).append_column(
        "length", pc.binary_length(segments["bytes"])
    )
    return segments.filter(~is_duplicate), merged(marks.filter(is_duplicate))


def _route_segments(
    batches: Iterator[pa.RecordBatch], layout: _RoutingConfig
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        segments = pa.concat_batches(buffer)
        buffer.clear()
        segments, duplicate_marks = _deduplicate_segments(segments)
        yield _SEGMENT_CODEC.pack(segments, segments["route"].to_numpy(), layout.routes)
        marks = _SEGMENT_CODEC.batch(
            **{name: duplicate_marks[name] for name in MARK_FIELDS}
        )
        yield _SEGMENT_CODEC.pack(
            marks, hash_document_keys(duplicate_marks), layout.routes
        )

    for batch in batches:
        for segments in _split_into_segments(batch, layout):
            buffer.append(segments)
            if (buffered_bytes := buffered_bytes + segments.nbytes) >= BATCH_BYTES:
                yield from flush()
                buffered_bytes = 0
    if buffer:
        yield from flush()


def _find_suffix_array_repeats(
    segments: pa.RecordBatch, min_bytes: int
) -> pa.RecordBatch:
    """Return marks for suffixes whose suffix array interval at depth `min_bytes` contains an earlier document."""
    text = Ragged.of(segments["bytes"])
    doc_ids = segments["doc_id"].to_numpy()
    sorter = SuffixSorter(text.values)
    duplicate_positions = [np.zeros(0, np.int64)]
    for block in sorter.buckets(
        concat_ranges(text.offsets[:-1], text.lengths - min_bytes + 1), min_bytes
    ):
        if not len(match_indices := sorter.agree_with_next(block, min_bytes)):
            continue
        matches_previous = np.zeros(len(block) + 1, bool)
        matches_previous[match_indices + 1] = True
        member_indices = np.flatnonzero(matches_previous[1:] | matches_previous[:-1])
        positions = block[member_indices]
        interval_starts = np.flatnonzero(~matches_previous[member_indices])
        suffix_doc_ids = doc_ids[np.searchsorted(text.offsets, positions, "right") - 1]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(suffix_doc_ids, interval_starts),
            np.diff(interval_starts, append=len(member_indices)),
        )
        duplicate_positions.append(positions[suffix_doc_ids > min_doc_ids])
    positions = np.sort(np.concatenate(duplicate_positions))
    rows = np.searchsorted(text.offsets, positions, "right") - 1
    return MARK_CODEC.batch(
        doc_id=doc_ids[rows],
        edition=segments["edition"].take(rows),
        start=segments["start"].to_numpy()[rows] + positions - text.offsets[rows],
        length=np.full(len(rows), min_bytes, np.int32),
    )


def _parts(shard: pa.RecordBatch, rows: np.ndarray, min_bytes: int) -> list[np.ndarray]:
    """Partition the segments in `rows` by anchor, skipping single-document anchors, which cannot yield duplicates."""
    prefixes = pc.binary_slice(shard["bytes"], 0, min_bytes).take(rows)
    chunks = (
        Ragged.of(prefixes[row_slice]).values
        for row_slice in iter_slices(prefixes, STEP_BYTES)
    )
    anchors = np.concatenate(
        [_compute_anchors(data, min_bytes)[::min_bytes].copy() for data in chunks]
    )
    order = np.argsort(anchors)
    rows = rows[order]
    group_starts = find_run_starts(anchors[order])
    doc_ids = shard["doc_id"].to_numpy()[rows]
    counts = np.diff(group_starts, append=len(rows))
    is_shared = np.minimum.reduceat(doc_ids, group_starts) < np.maximum.reduceat(
        doc_ids, group_starts
    )
    rows = rows[np.repeat(is_shared, counts)]
    group_starts = prefix_sums(counts[is_shared])[:-1]
    byte_offsets = prefix_sums(Ragged.of(shard["bytes"]).lengths[rows])[group_starts]
    return np.split(rows, group_starts[find_run_starts(byte_offsets // PART_BYTES)])[1:]


def _mark_repeats(
    shard: pa.RecordBatch, layout: _RoutingConfig
) -> Iterator[pa.RecordBatch]:
    has_bytes = Ragged.of(shard["bytes"]).lengths > 0
    marks = [shard.select(list(MARK_FIELDS)).filter(~has_bytes)]
    for rows in (
        _parts(shard, np.flatnonzero(has_bytes), layout.min_bytes)
        if has_bytes.any()
        else []
    ):
        segments, duplicate_marks = _deduplicate_segments(shard.take(rows))
        marks += [
            duplicate_marks,
            merged(_find_suffix_array_repeats(segments, layout.min_bytes)),
        ]
    yield pack_marks(pa.concat_batches(marks), layout.routes)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    texts = Ragged.of(texts)
    keep_mask = ~span_coverage_mask(spans, texts.offsets)

    def apply_mask() -> pa.Array:
        return Ragged(
            texts.values[keep_mask], prefix_sums(keep_mask)[texts.offsets]
        ).binary()

    kept_bytes = apply_mask()
    continuation_indices = np.flatnonzero(texts.values[1:] & 0xC0 == 0x80) + 1
    for _ in range(3):
        keep_mask[continuation_indices - 1] |= keep_mask[continuation_indices]
        keep_mask[continuation_indices] |= keep_mask[continuation_indices - 1]
    return pa.StructArray.from_arrays(
        [kept_bytes, apply_mask().view(pa.string())], ["bytes", "text"]
    )


def remove_earlier_passages(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte in a sequence of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Adds `removed_spans` (maximal half-open spans of UTF-8 bytes), `kept_bytes` (exactly the remaining bytes) and
    `kept_text`, which preserves any character that a span only partly covers. Matches never cross text boundaries, may
    overlap, and are detected on the original input. The result is exact: matches compare bytes, not hashes.

    Nothing is removed from a null text or one shorter than `min_bytes`. Duplicates within one `doc_id` are kept, so
    duplicate rows all get the same result. A null `doc_id` sorts last.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, got {min_bytes}")
    texts = select_keyed_texts(documents)
    n_bytes = total_text_bytes(documents)
    routes = plan_routes(documents, n_bytes, SHARD_BYTES)
    hot_anchors = _find_hot_anchors(
        texts, min_bytes, n_bytes // min(2 * routes.n_shards, MAX_HOT_ANCHORS)
    )
    layout = _RoutingConfig(
        min_bytes, routes, documents.sparkSession.sparkContext.broadcast(hot_anchors)
    )
    segments = sort_deterministically(texts).mapInArrow(
        partial(_route_segments, layout=layout), _SEGMENT_CODEC.schema
    )
    marks = _SEGMENT_CODEC.per_shard(
        segments, routes, partial(_mark_repeats, layout=layout), MARK_CODEC.schema
    )
    result_col = apply_arrow_kernel(
        _remove_spans, "bytes binary, text string", "text", "removed_spans"
    )
    result_df = with_removed_spans(documents, marks, routes).withColumn(
        "kept_text", result_col
    )
    return result_df.withColumns(
        {"kept_bytes": col("kept_text.bytes"), "kept_text": col("kept_text.text")}
    )
