"""Compute base composition: each DNA sequence's counts of the 256 4-mers, a signature that distinguishes organisms."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, reduce, size, zip_with

from strandloom.functions.kmers import kmer_counts, reverse_complement_kmers
from strandloom.operators.tiles import split_and_repartition
from strandloom.storage.scratch import materialize

K = 4
N_KMERS = 4**K

# Maps each 4-mer's index to the index of its reverse complement.
REVERSE_COMPLEMENT_INDEX = reverse_complement_kmers(np.arange(N_KMERS), K)


def compute_compositions(sequences: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a materialized table of `sequence_id`, `extra_cols` and `counts` for sequences with at least one 4-mer.

    A sequence's per-tile counts are collected into one row and summed, which takes at most 45 MB for the longest string.
    """
    tile_counts = col("parts")
    remaining_counts = F.slice(tile_counts, 2, size(tile_counts))
    total = reduce(
        remaining_counts,
        tile_counts[0],
        lambda acc, counts: zip_with(acc, counts, lambda a, b: a + b),
    )
    counts_by_sequence = (
        split_and_repartition(
            sequences.select("sequence_id", *extra_cols, "sequence"), overlap=K - 1
        )
        .select("sequence_id", *extra_cols, kmer_counts("tile", K).alias("counts"))
        .where(array_max("counts") > 0)
        .groupBy("sequence_id", *extra_cols)
        .agg(collect_list("counts").alias("parts"))
    )
    return materialize(
        counts_by_sequence.select("sequence_id", *extra_cols, total.alias("counts")),
        "compositions",
    )


def counts_to_matrix(counts: pa.Array) -> np.ndarray:
    """Convert an Arrow batch of `counts` to a matrix with one row per sequence."""
    return counts.flatten().to_numpy().reshape(-1, N_KMERS).astype(np.float64)
