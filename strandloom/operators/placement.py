"""Exhaustive, end-to-end ungapped alignment of reads to target sequences, with read depth and per-gene counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    left,
    octet_length,
    posexplode,
    struct,
    when,
)

from strandloom.distributed.skew import salted_join
from strandloom.functions.kmers import strided_hashes, count_mismatches
from strandloom.functions.spans import has_valid_span, span_length
from strandloom.functions.text import char_count
from strandloom.operators.intervals import compute_coverage, join_overlapping
from strandloom.operators.search import ReadSearch
from strandloom.operators.sequence_sets import filter_dna
from strandloom.storage.scratch import materialize


def _find_ungapped_alignments(search: ReadSearch, n_seeds: int) -> DataFrame:
    """Return one row per read, strand and distinct window with fewer than `n_seeds` mismatches, at its first location.

    By the pigeonhole principle, one of `n_seeds` contiguous seeds matches exactly, which finds the candidate windows.
    So does one of `n_seeds` spaced seeds (`comb`), which is the join key between windows and reads. Unlike a contiguous
    seed, a spaced seed spans the minimum read length of the length class, so a read that only partly overlaps a repeat
    rarely matches its other copies. Candidates are then verified against the full read.
    """

    def explode_spaced_seeds(
        df: DataFrame, sequence_col: str, hashes_col: str
    ) -> DataFrame:
        hashed = df.withColumn(
            hashes_col, strided_hashes(left(sequence_col, "shortest"), n_seeds)
        ).drop("shortest")
        return hashed.select("*", posexplode(hashes_col).alias("comb_no", "comb"))

    length = octet_length("bases")
    class_min_length = search.length_class(length)["shortest"].alias("shortest")
    reads = search.both_strands().select(
        "read_key", "strand", "bases", class_min_length
    )
    windows = (
        search.seeded_windows(n_seeds)
        .groupBy("window", "shortest")
        .agg(
            count("*").alias("n_places"),
            F.min(struct("sequence_id", "start")).alias("place"),
        )
    )
    pairs = salted_join(
        explode_spaced_seeds(reads, "bases", "ours"),
        explode_spaced_seeds(windows, "window", "theirs").drop("comb_no"),
        ["comb"],
    )
    # Deduplicate pairs by keeping only the match on their first shared seed.
    for seed_idx in range(n_seeds - 1):
        pairs = pairs.where(
            (col("comb_no") <= seed_idx)
            | (col("ours")[seed_idx] != col("theirs")[seed_idx])
        )
    n_mismatches = count_mismatches("bases", left("window", length)).alias("mismatches")
    in_bounds = pairs.where(length <= octet_length("window"))
    alignments = in_bounds.select(
        "read_key", "strand", "n_places", "place.*", n_mismatches
    )
    return alignments.where(col("mismatches") < n_seeds)


def place_reads(
    reads: DataFrame,
    targets: DataFrame,
    *passthrough_cols: str,
    max_mismatches: int = 2,
    min_length: int = 60
) -> DataFrame:
    """Return each read's best alignment fully within a target, on either strand, with at most `max_mismatches`.

    The search is exhaustive. Alignments are ranked by fewest `mismatches`, then lowest `sequence_id` and `start`, then
    FORWARD `strand`; `n_best` counts those tied for fewest mismatches. Any character other than A, C, G and T is a
    mismatch. `passthrough_cols` names the read columns to keep alongside `read_id`.
    """
    n_seeds = max_mismatches + 1
    search = ReadSearch(reads, targets, min_length)
    best = (
        _find_ungapped_alignments(search, n_seeds)
        .groupBy("read_key")
        .agg(
            F.min(struct("mismatches", "sequence_id", "start", "strand")).alias("best"),
            array(
                *(
                    F.sum(when(col("mismatches") == n, col("n_places")))
                    for n in range(n_seeds)
                )
            ).alias("n_fits"),
        )
    )
    n_best = get("n_fits", col("best.mismatches").cast("int")).alias("n_best")
    placements = best.select(
        "read_key",
        "best.sequence_id",
        "best.start",
        "best.strand",
        "best.mismatches",
        n_best,
    )
    return search.per_read(placements, "read_id", *passthrough_cols)


def _get_unique_placements(
    reads: DataFrame, targets: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the placements of reads with a unique best alignment, with an `end` column added."""
    placements = place_reads(
        reads.withColumn("n_bases", F.length("sequence")),
        targets,
        "n_bases",
        *passthrough_cols
    )
    return placements.where(col("n_best") == 1).withColumn(
        "end", col("start") + col("n_bases")
    )


def read_depth(reads: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the length, breadth of coverage, and mean and maximum depth of each target with uniquely placed reads."""
    coverage = compute_coverage(
        materialize(_get_unique_placements(reads, targets), "placed-reads"),
        by=["sequence_id"],
    )
    totals = coverage.groupBy("sequence_id").agg(
        F.sum(span_length()).alias("covered"),
        F.sum(span_length() * col("depth")).alias("n_bases"),
        F.max("depth").alias("max_depth"),
    )
    return totals.join(
        targets.select("sequence_id", char_count("sequence").alias("length")),
        "sequence_id",
    ).select(
        "sequence_id",
        "length",
        (col("covered") / col("length")).alias("breadth"),
        (col("n_bases") / col("length")).alias("mean_depth"),
        "max_depth",
    )


def count_reads_per_gene(
    reads: DataFrame, sequences: DataFrame, features: DataFrame
) -> DataFrame:
    """Count the uniquely placed reads overlapping each gene per `sample_id`, using the latest DNA sequence versions.

    Reads with the same placement are pre-aggregated and gene spans are deduplicated before the interval join.
    """
    latest_ids = (
        sequences.where(col("name").isNotNull())
        .groupBy(col("name").alias("reference_name"))
        .agg(F.max("sequence_id").alias("sequence_id"))
    )
    targets = (
        filter_dna(sequences)
        .select("sequence_id", "sequence")
        .join(latest_ids, "sequence_id")
    )
    targets = materialize(targets, "current-targets")
    by_placement = _get_unique_placements(reads, targets, "sample_id").groupBy(
        "sequence_id", "start", "end", "sample_id"
    )
    placement_counts = materialize(
        by_placement.agg(count("*").alias("n_reads")), "read-stacks"
    )
    span_cols = ["reference_name", "start", "end"]
    genes = features.where((col("feature_type") == "gene") & has_valid_span()).select(
        "feature_id", *span_cols
    )
    read_spans = salted_join(
        placement_counts, targets.drop("sequence"), ["sequence_id"]
    )
    counts = (
        join_overlapping(genes.select(*span_cols).distinct(), read_spans)
        .groupBy(*span_cols, col("other_sample_id").alias("sample_id"))
        .agg(F.sum("other_n_reads").alias("n_reads"))
    )
    return salted_join(genes, counts, span_cols).select(
        "feature_id", "sample_id", "n_reads"
    )
