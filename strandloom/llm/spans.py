"""Merge marks, the ranges flagged as duplicates on any shard, into maximal spans per document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, nullif

from strandloom.functions.vectorized import find_run_starts
from strandloom.llm.columns import content_hash, null_to_empty, join_results
from strandloom.llm.parcels import ParcelCodec, Routes
from strandloom.llm.ragged import mix64
from strandloom.storage.scratch import materialize

# Replaces a null `doc_id`, so that nulls sort last.
NULL_ID_SENTINEL = (1 << 63) - 1

SPANS_SCHEMA = "array<struct<start:int,end:int>>"
MARK_FIELDS = {
    "doc_id": "int64",
    "edition": "int64",
    "start": "int32",
    "length": "int32",
}
MARK_CODEC = ParcelCodec(**MARK_FIELDS)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select non-null `doc_id`, `edition` (the content hash) and `text` columns."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return documents.select(
        doc_id.alias("doc_id"),
        content_hash("text").alias("edition"),
        null_to_empty("text").alias("text"),
    )


def sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort the output of `select_keyed_texts` within partitions, so that a retried task sees the same row order.

    What a task sends to each shard depends on which texts share a batch. After an executor is lost, some shards have
    read the first attempt's output and others read the retry's, so the two must match.
    """
    return texts.sortWithinPartitions("doc_id", "edition")


def hash_document_keys(marks: pa.RecordBatch) -> np.ndarray:
    return mix64(
        (marks["doc_id"].to_numpy() + marks["edition"].to_numpy()).view(np.uint64)
    )


def merged(marks: pa.RecordBatch) -> pa.RecordBatch:
    """Sort marks by document and start, merging any that overlap or are adjacent."""
    doc_ids, content_hashes, starts, lengths = (
        marks[name].to_numpy() for name in MARK_FIELDS
    )
    run_starts = find_run_starts(doc_ids, content_hashes)
    run_order = np.lexsort((content_hashes[run_starts], doc_ids[run_starts]))
    key_starts = find_run_starts(
        doc_ids[run_starts[run_order]], content_hashes[run_starts[run_order]]
    )
    doc_ranks = np.empty(len(run_starts), np.int64)
    doc_ranks[run_order] = np.repeat(
        np.arange(len(key_starts)), np.diff(key_starts, append=len(run_starts))
    )
    # Put the document rank in the high 32 bits to keep documents disjoint, so starts and ends can be sorted separately.
    global_starts = (
        np.repeat(doc_ranks, np.diff(run_starts, append=len(starts))) << 32
    ) + starts
    global_starts, global_ends = np.sort(global_starts), np.sort(
        global_starts + lengths
    )
    is_gap = np.ones(len(global_starts) + 1, bool)
    is_gap[1:-1] = global_starts[1:] > global_ends[:-1]
    global_starts = global_starts[is_gap[:-1]]
    global_ends = global_ends[is_gap[1:]]
    rows = run_starts[run_order[key_starts]][global_starts >> 32]
    return MARK_CODEC.batch(
        doc_id=doc_ids[rows],
        edition=content_hashes[rows],
        start=global_starts & 0xFFFFFFFF,
        length=global_ends - global_starts,
    )


def pack_marks(marks: pa.RecordBatch, routes: Routes) -> pa.RecordBatch:
    """Merge marks and pack them for the shuffle, routing all marks of a document to the same shard."""
    marks = merged(marks)
    return MARK_CODEC.pack(marks, hash_document_keys(marks), routes)


def _merge_spans_by_document(marks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    marks = merged(marks)
    doc_ids, content_hashes, starts, lengths = (
        marks[name].to_numpy() for name in MARK_FIELDS
    )
    doc_starts = find_run_starts(doc_ids, content_hashes)
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    span_lists = pa.ListArray.from_arrays(
        np.append(doc_starts, len(starts)).astype(np.int32), spans
    )
    yield pa.record_batch(
        {
            "doc_id": doc_ids[doc_starts],
            "edition": content_hashes[doc_starts],
            "removed_spans": span_lists,
        }
    )


def with_removed_spans(
    documents: DataFrame, marks: DataFrame, routes: Routes
) -> DataFrame:
    """Add `removed_spans`: each document's sorted, maximal half-open spans, merged from the output of `pack_marks`."""
    spans = MARK_CODEC.per_shard(
        marks,
        routes,
        _merge_spans_by_document,
        f"doc_id long, edition long, removed_spans {SPANS_SCHEMA}",
    )
    spans = materialize(
        spans.withColumn("doc_id", nullif("doc_id", lit(NULL_ID_SENTINEL))),
        "spans",
        free_shuffles=True,
    )
    return join_results(documents, spans).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )


def span_coverage_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask over the elements of concatenated texts, delimited by `offsets`, that is true inside their spans."""
    base_offsets = np.repeat(offsets[:-1], spans.value_lengths().to_numpy())
    flat_spans = spans.flatten()
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    deltas[base_offsets + flat_spans.field("start").to_numpy()] += 1
    deltas[base_offsets + flat_spans.field("end").to_numpy()] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
