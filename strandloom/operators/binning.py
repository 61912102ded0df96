"""Bin DNA sequences by base composition, using k-means on their 4-mer frequencies over both strands.

Spark ML's k-means does not accept initial centroids, and its random initialization depends on partitioning. This
implementation starts from equal-sized GC-content bins, can only improve on them, and is deterministic across clusters.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, posexplode

from strandloom.operators.composition import (
    REVERSE_COMPLEMENT_INDEX,
    N_KMERS,
    K,
    counts_to_matrix,
)

# Profiles are summed as fixed-point integers so that the centroids do not depend on row order.
_FIXED_POINT_SCALE = 1 << 40
_PROFILE_EPSILON = 1e-9
_GC_STEPS = 10_000
_KMER_GC_FRACTION = (
    sum(np.isin(np.arange(N_KMERS) >> 2 * pos & 3, (1, 2)) for pos in range(K)) / K
)

# Maps a matrix of profiles to each row's bin number.
BinAssigner = Callable[[np.ndarray], np.ndarray]


class _BinStats(NamedTuple):
    """The number, mean profile and minimum sequence id of each non-empty bin, and the fraction of rows reassigned."""

    numbers: np.ndarray
    means: np.ndarray
    first_ids: np.ndarray
    moved: float


def _normalize_counts(counts: pa.Array) -> np.ndarray:
    forward_counts = counts_to_matrix(counts)
    return (forward_counts + forward_counts[:, REVERSE_COMPLEMENT_INDEX]) / (
        2 * forward_counts.sum(axis=1, keepdims=True)
    )


def _apply_profile_udf(
    func: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    def apply_to_profiles(counts: pa.Array) -> pa.Array:
        return pa.array(func(_normalize_counts(counts)))

    return arrow_udf(apply_to_profiles, return_type)("counts")


def _quantize_gc(profiles: np.ndarray) -> np.ndarray:
    return ((profiles * _KMER_GC_FRACTION).sum(axis=1) * _GC_STEPS).astype(np.int64)


def _assign_by_gc(cuts: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    return np.searchsorted(cuts, _quantize_gc(profiles))


def _centroid_distances(centres: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(profiles - centre, axis=1) for centre in centres])


def _assign_to_nearest_centroid(
    centres: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    return _centroid_distances(centres, profiles).argmin(axis=0)


def _compute_bin_stats(
    sequences: DataFrame, assigner: BinAssigner, prev_assigner: BinAssigner
) -> _BinStats:
    """Compute bin statistics in a single pass over the sequences.

    Each task pre-aggregates to a few rows per bin, and the driver collects one row per bin and 4-mer.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = _normalize_counts(batch["counts"])
            ids = batch["sequence_id"].to_numpy()
            bins = assigner(profiles)
            prev_bins = prev_assigner(profiles)
            for bin_number in np.unique(bins):
                in_bin = bins == bin_number
                sums = (
                    np.rint(profiles[in_bin] * _FIXED_POINT_SCALE)
                    .astype(np.int64)
                    .sum(axis=0)
                )
                row = [
                    bin_number,
                    in_bin.sum(),
                    (prev_bins[in_bin] != bin_number).sum(),
                    ids[in_bin].min(),
                    sums,
                ]
                yield pa.record_batch(
                    [[value] for value in row],
                    ["bin", "n", "n_moved", "first_id", "sums"],
                )

    totals = (
        sequences.select("sequence_id", "counts")
        .mapInArrow(
            compute_partial_sums,
            "bin long, n long, n_moved long, first_id long, sums array<long>",
        )
        .select(
            "bin", "n", "n_moved", "first_id", posexplode("sums").alias("kmer", "sum")
        )
        .groupBy("bin", "kmer")
        .agg(
            F.sum(col("sum").cast("decimal(38,0)")).cast("double").alias("sum"),
            F.sum("n").alias("n"),
            F.sum("n_moved").alias("n_moved"),
            F.min("first_id").alias("first_id"),
        )
        .toArrow()
        .sort_by([("bin", "ascending"), ("kmer", "ascending")])
    )
    arrays = {
        name: totals[name].to_numpy().reshape(-1, N_KMERS)
        for name in totals.column_names
    }
    means = arrays["sum"] / arrays["n"] / _FIXED_POINT_SCALE
    return _BinStats(
        arrays["bin"][:, 0],
        means,
        arrays["first_id"][:, 0],
        arrays["n_moved"].sum() / arrays["n"].sum(),
    )


def _find_farthest_profile(sequences: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the profile farthest from its nearest centroid as a one-row matrix, or no rows if all are centroids."""
    distance = _apply_profile_udf(
        lambda profiles: _centroid_distances(centres, profiles).min(axis=0), "double"
    )
    farthest = (
        sequences.withColumn("distance", distance)
        .orderBy(desc("distance"), "sequence_id")
        .first()
    )
    return _normalize_counts(pa.array([farthest["counts"]]))[
        : int(farthest["distance"] > _PROFILE_EPSILON)
    ]


def bin_by_composition(
    sequences: DataFrame, n_bins: int = 8, tolerance: float = 0.03
) -> DataFrame:
    """Cluster the output of `compute_compositions`, returning each sequence's `bin_id` and `distance` to its centroid.

    `bin_id` is the minimum sequence id in the bin. Iteration stops once every bin is non-empty (given enough distinct
    profiles) and the fraction of rows closer to another bin's centroid is at most `tolerance`. Each iteration reduces
    the sum of squared distances, which guarantees convergence.
    """
    histogram = sorted(
        sequences.groupBy(_apply_profile_udf(_quantize_gc, "long").alias("gc"))
        .count()
        .collect()
    )
    if not histogram:
        return sequences.select(
            "sequence_id",
            col("sequence_id").alias("bin_id"),
            lit(0.0).alias("distance"),
        )
    gc_values, counts = np.array(histogram).T
    assigner: BinAssigner = partial(
        _assign_by_gc,
        gc_values[
            np.searchsorted(
                counts.cumsum(), counts.sum() * np.arange(1, n_bins) / n_bins
            )
        ],
    )
    stats = _compute_bin_stats(sequences, assigner, assigner)

    def make_bin_indexer(bin_stats: _BinStats, assign_bins: BinAssigner) -> BinAssigner:
        return lambda profiles: np.searchsorted(
            bin_stats.numbers, assign_bins(profiles)
        )

    while True:
        centres = stats.means
        if len(centres) < n_bins:
            centres = np.concatenate(
                [centres, _find_farthest_profile(sequences, centres)]
            )
        next_assigner = partial(_assign_to_nearest_centroid, centres)
        next_stats = _compute_bin_stats(
            sequences, next_assigner, make_bin_indexer(stats, assigner)
        )
        if next_stats.moved <= tolerance and len(centres) == len(stats.means):
            break
        assigner, stats = next_assigner, next_stats

    indexer = make_bin_indexer(stats, assigner)
    bin_id = _apply_profile_udf(
        lambda profiles: stats.first_ids[indexer(profiles)], "long"
    )
    distance = _apply_profile_udf(
        lambda profiles: np.linalg.norm(
            profiles - stats.means[indexer(profiles)], axis=1
        ),
        "double",
    )
    return sequences.select(
        "sequence_id", bin_id.alias("bin_id"), distance.alias("distance")
    )
