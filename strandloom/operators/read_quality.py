"""Read quality control metrics per `sample_id`. A read is usable if it is non-empty and has a quality score per base."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from strandloom.functions.quality import (
    MAX_QUALITY,
    SANGER_OFFSET,
    is_valid_read,
    quality_totals,
)
from strandloom.functions.text import ascii_upper, char_count, count_occurrences, digest
from strandloom.functions.vectorized import (
    Texts,
    rebatch_by_bytes,
    find_run_starts,
    iter_slices,
)
from strandloom.schemas import LONG, table

# Bases are pre-aggregated in chunks of this size, so even a deep sequencing run returns few rows to Spark.
_MAX_BASES_PER_CHUNK = 1 << 22

_ROWS_PER_BATCH = 1 << 16


def _is_usable_read() -> Column:
    return is_valid_read(col("sequence"), col("quality_scores"))


def summarize_samples(reads: DataFrame) -> DataFrame:
    """Compute yield, read length, GC content and base quality per sample. Only `n_reads` includes unusable reads."""
    with_length = reads.withColumn(
        "length", when(_is_usable_read(), char_count("sequence"))
    )
    is_usable = col("length").isNotNull()
    read_metrics = with_length.select(
        "sample_id",
        "length",
        when(is_usable, count_occurrences(ascii_upper("sequence"), "GC")).alias("n_gc"),
        quality_totals(when(is_usable, col("quality_scores"))).alias("quality"),
    )
    n_bases = F.sum("length")
    return read_metrics.groupBy("sample_id").agg(
        count("*").alias("n_reads"),
        count("length").alias("n_usable"),
        coalesce(n_bases, lit(0)).alias("n_bases"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        (F.sum("n_gc") / n_bases).alias("gc_fraction"),
        (F.sum("quality.total") / n_bases).alias("mean_quality"),
        (F.sum("quality.n_q30") / n_bases).alias("q30_fraction"),
    )


def _sorted_histogram_indices(
    batch: pa.RecordBatch, sample_indices: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Return the flat index of each base in a histogram of the given `shape`, sorted.

    The batch is processed in slices, so only the result array holds an element for every base in the batch.
    """
    bin_indices = np.empty(pc.sum(pc.utf8_length(batch["sequence"])).as_py(), np.int64)
    offset = 0
    for rows in iter_slices(batch["sequence"]):
        bases = Texts.of(batch["sequence"][rows])
        qualities = Texts.of(batch["quality_scores"][rows])
        read_shifts = (
            sample_indices[rows].astype(np.int64) * shape[1] - bases.offsets[:-1]
        )
        position_bins = np.arange(len(bases.chars)) + np.repeat(
            read_shifts, bases.lengths
        )
        is_uncalled = (bases.chars == ord("N")) | (bases.chars == ord("n"))
        quality_bins = 2 * (qualities.chars - np.uint8(SANGER_OFFSET)) + is_uncalled
        bin_indices[offset : offset + len(position_bins)] = (
            position_bins * (2 * shape[2]) + quality_bins
        )
        offset += len(position_bins)
    bin_indices.sort()
    return bin_indices


def _count_bases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the bases of usable reads by sample, position, quality and whether they are uncalled."""
    # Chunks can only end at batch boundaries, so split the input into small batches first.
    small_batches = (
        batch[rows] for batch in batches for rows in iter_slices(batch["sequence"])
    )
    for batch in rebatch_by_bytes(small_batches, "sequence", _MAX_BASES_PER_CHUNK):
        samples = batch["sample_id"].dictionary_encode(null_encoding="encode")
        shape = (
            len(samples.dictionary),
            pc.max(pc.binary_length(batch["sequence"])).as_py(),
            MAX_QUALITY + 1,
            2,
        )
        bin_indices = _sorted_histogram_indices(
            batch, samples.indices.to_numpy(), shape
        )
        run_bounds = np.append(find_run_starts(bin_indices), len(bin_indices))
        bin_indices = bin_indices[run_bounds[:-1]]
        for start in range(0, len(bin_indices), _ROWS_PER_BATCH):
            counts = np.diff(run_bounds[start : start + _ROWS_PER_BATCH + 1])
            sample, position, quality, uncalled = np.unravel_index(
                bin_indices[start : start + _ROWS_PER_BATCH], shape
            )
            columns = [
                samples.dictionary.take(sample),
                position,
                quality,
                counts,
                counts * uncalled,
            ]
            yield pa.record_batch(
                columns, ["sample_id", "position", "quality", "n", "n_uncalled"]
            )


def compute_quality_by_position(reads: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of base quality at each position of the usable reads.

    Each task pre-aggregates its bases into a histogram, so a position has at most 94 rows regardless of read count.
    """
    group_keys = ["sample_id", "position"]
    schema = table(
        StructType([reads.schema["sample_id"]]),
        position=LONG,
        quality=LONG,
        n=LONG,
        n_uncalled=LONG,
    )
    histogram = (
        reads.where(_is_usable_read())
        .select("sample_id", "sequence", "quality_scores")
        .mapInArrow(_count_bases, schema)
        .groupBy(*group_keys, "quality")
        .agg(F.sum("n").alias("n"), F.sum("n_uncalled").alias("n_uncalled"))
    )
    window = Window.partitionBy(*group_keys)
    ranked = histogram.withColumns(
        {
            "rank": F.sum("n").over(window.orderBy("quality")),
            "total": F.sum("n").over(window),
        }
    )

    def quartile(number: int) -> Column:
        return F.min(when(4 * col("rank") >= number * col("total"), col("quality")))

    return ranked.groupBy(*group_keys).agg(
        F.sum("n").alias("n_bases"),
        F.sum("n_uncalled").alias("n_uncalled"),
        (F.sum(col("quality") * col("n")) / F.sum("n")).alias("mean_quality"),
        quartile(1).alias("lower_quartile"),
        quartile(2).alias("median"),
        quartile(3).alias("upper_quartile"),
    )


def compute_duplication_levels(reads: DataFrame) -> DataFrame:
    """Count each sample's distinct sequences by duplication level (`copies`), with each level's fraction of reads."""
    levels = (
        reads.where(col("sequence") != "")
        .groupBy("sample_id", digest(ascii_upper("sequence")))
        .agg(count("*").alias("copies"))
        .groupBy("sample_id", "copies")
        .agg(count("*").alias("n_sequences"))
    )
    n_reads = col("copies") * col("n_sequences")
    # A sample of n reads has at most sqrt(2n) levels, so the window partitions stay small.
    return levels.withColumn(
        "read_fraction", n_reads / F.sum(n_reads).over(Window.partitionBy("sample_id"))
    )


def find_overrepresented_sequences(reads: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return the uppercased sequences that occur more than once and in at least 1 in `one_in` reads.

    `one_in` can be at most 5,000. The first pass builds a frequent-items sketch of `2 * one_in` hashes, which has no
    false negatives. The second pass computes exact counts for those candidates only, so the reads are never shuffled.
    """
    sequences = reads.where(col("sequence") != "").select(
        ascii_upper("sequence").alias("sequence")
    )
    sequence_hash = xxhash64("sequence")
    candidates = (
        sequences.select(sequence_hash.alias("key"))
        .stat.freqItems(["key"], 0.5 / one_in)
        .first()[0]
    )
    counts = sequences.groupBy(
        when(sequence_hash.isin(candidates), col("sequence")).alias("sequence")
    ).agg(count("*").alias("n_reads"))
    # Safe to collect into a list: there is one row per candidate, plus one for all other reads.
    summary = counts.agg(
        collect_list(struct("sequence", "n_reads")), F.sum("n_reads")
    ).toDF("rows", "total_reads")
    n_reads = col("n_reads")
    return summary.select(inline("rows"), "total_reads").where(
        col("sequence").isNotNull()
        & (n_reads > 1)
        & (n_reads * one_in >= col("total_reads"))
    )
