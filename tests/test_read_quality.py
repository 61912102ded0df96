"""Tests for the memory usage of the read quality profile, using synthetic reads."""

import tracemalloc

import pyarrow as pa

from strandloom.operators import read_quality


def test_count_bases_uses_bounded_memory_on_large_partitions():
    n_reads, read = 40_000, {
        "sample_id": 3,
        "sequence": "ACGTN" * 20,
        "quality_scores": "I5#I!" * 20,
    }
    batch = pa.RecordBatch.from_pylist([read] * n_reads)
    tracemalloc.start()
    partial_counts = pa.Table.from_batches(
        list(read_quality._count_bases(iter([batch] * 4)))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    totals = partial_counts.group_by(["position", "quality"]).aggregate(
        [("n", "sum"), ("n_uncalled", "sum")]
    )
    actual = sorted(
        (row["position"], row["quality"], row["n_sum"], row["n_uncalled_sum"])
        for row in totals.to_pylist()
    )
    assert actual == [
        (n, [40, 20, 2, 40, 0][n % 5], 4 * n_reads, 4 * n_reads * (n % 5 == 4))
        for n in range(100)
    ]
    assert peak_bytes < 80_000_000
