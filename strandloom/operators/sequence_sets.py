"""Summaries of a sequences table keyed by `sequence_id`.

Lengths are always computed from `sequence`; the stored `length` is only a fallback for null sequences.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    lower,
    max_by,
    md5,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    substr,
    try_divide,
    when,
)

from strandloom.distributed.skew import get_latest_records
from strandloom.functions.alphabets import is_valid_sequence, reverse_complement
from strandloom.functions.text import ascii_upper, char_count, count_occurrences, digest
from strandloom.operators.tiles import cut


def filter_dna(sequences: DataFrame) -> DataFrame:
    """Return the rows with a non-null DNA sequence."""
    return sequences.where((col("alphabet") == "DNA") & col("sequence").isNotNull())


def best_known_length() -> Column:
    return coalesce(char_count("sequence"), col("length"))


def get_latest_versions(sequences: DataFrame) -> DataFrame:
    """Return the row with the highest `sequence_id` for each name."""
    return get_latest_records(
        sequences.where(col("name").isNotNull()), ["name"], ["sequence_id"]
    )


def build_sequence_dictionary(sequences: DataFrame) -> DataFrame:
    """Return one row per name with the length and MD5 of its latest version, as in a SAM header.

    `conflict` is true if any of the name's `n_rows` versions differ, ignoring case. No residues are shuffled.
    """
    upper_sequence = ascii_upper("sequence")
    versions = sequences.where(col("name").isNotNull()).select(
        "name",
        "sequence_id",
        "alphabet",
        best_known_length().alias("length"),
        md5(upper_sequence).alias("md5"),
    )
    by_name = versions.groupBy("name").agg(
        F.max(struct("sequence_id", "alphabet", "length", "md5")).alias("current"),
        count("*").alias("n_rows"),
        (~F.min("md5").eqNullSafe(F.max("md5"))).alias("conflict"),
    )
    return by_name.select("name", "current.*", "n_rows", "conflict")


def deduplicate_sequences(sequences: DataFrame) -> DataFrame:
    """Keep the row with the lowest `sequence_id` in each group of identical sequences, with the group's `n_members`.

    Comparison is case-insensitive and treats a DNA sequence and its reverse complement as equal. Null, empty and
    invalid sequences are dropped. Rows are grouped by hash, so only the retained rows need their residues shuffled.
    """
    alphabet = col("alphabet")
    sequence = col("sequence")
    valid = sequences.where(
        (sequence != "") & is_valid_sequence(sequence, alphabet)
    ).withColumn("sequence", lower(sequence))
    canonical = when(
        alphabet == "DNA", least(sequence, reverse_complement(sequence))
    ).otherwise(sequence)
    groups = valid.groupBy(alphabet, digest(canonical)).agg(
        F.min("sequence_id").alias("sequence_id"), count("*").alias("n_members")
    )
    deduplicated = sequences.join(
        groups.select("sequence_id", "n_members"), "sequence_id"
    )
    return deduplicated.withColumn("length", char_count(sequence))


def compute_assembly_stats(
    sequences: DataFrame, by: str = "taxon", min_gap: int = 10
) -> DataFrame:
    """Compute size, contiguity, GC content and gaps (runs of `min_gap` or more N) for each group of DNA sequences.

    `l50` is the minimum number of sequences covering half of the bases, and `n50` is the length of the shortest one.
    Sequences are pre-aggregated by length: n bases allow only about sqrt(2n) distinct lengths, which bounds the size
    of each window partition.
    """
    bases = col("bases")
    n_gaps = when(
        bases.contains("N" * min_gap), regexp_count(bases, lit(f"N{{{min_gap},}}"))
    ).otherwise(0)
    by_length = (
        sequences.where(col("sequence") != "")
        .select(by, ascii_upper("sequence").alias("bases"))
        .groupBy(by, char_count(bases).alias("length"))
        .agg(
            count("*").alias("n"),
            F.sum(count_occurrences(bases, "GC")).alias("gc"),
            F.sum(count_occurrences(bases, "AT")).alias("at"),
            F.sum(n_gaps).alias("gaps"),
        )
    )
    group_window = Window.partitionBy(by)
    longest_first = group_window.orderBy(desc("length"))
    length = col("length")
    n_bases = col("length") * col("n")
    cumulative = by_length.withColumns(
        {
            "n_taken": F.sum("n").over(longest_first),
            "double_surplus": 2 * F.sum(n_bases).over(longest_first)
            - F.sum(n_bases).over(group_window),
        }
    )
    covers_half = col("double_surplus") >= 0
    return cumulative.groupBy(by).agg(
        F.sum("n").alias("n_sequences"),
        F.sum(n_bases).alias("total_length"),
        F.max(length).alias("max_length"),
        F.max(when(covers_half, length)).alias("n50"),
        max_by(
            expr("n_taken - double_surplus div (2 * length)"), when(covers_half, length)
        ).alias("l50"),
        try_divide(F.sum("gc"), F.sum("gc") + F.sum("at")).alias("gc_fraction"),
        F.sum("gaps").alias("n_gaps"),
    )


def slice_sequences(sequences: DataFrame, width: int = 1_000) -> DataFrame:
    """Split sequences into slices with coordinates, laid out for `fetch_region` queries once written to Parquet.

    Adjacent slices are co-located in ranges of about a million residues and sorted to enable row group skipping.
    """
    start = col("tile_start")
    slices = cut(sequences.select("sequence_id", "name", "sequence"), width).select(
        "sequence_id",
        "name",
        start.alias("start"),
        least(start + width, "total_length").alias("end"),
        "total_length",
        col("tile").alias("sequence"),
    )
    partitioned = slices.repartition("sequence_id", shiftright("start", 20))
    return partitioned.sortWithinPartitions("name", "sequence_id", "start")


def fetch_region(slices: DataFrame, name: str, start: int, end: int) -> DataFrame:
    """Return the residues in [`start`, `end`) of each sequence called `name`, from the output of `slice_sequences`."""
    overlapping = slices.where(
        (col("name") == name) & (col("start") < end) & (col("end") > start)
    )
    clip_start = greatest("start", lit(start))
    clip_end = least("end", lit(end))
    fragment = substr(
        "sequence",
        (clip_start - col("start") + 1).cast("int"),
        (clip_end - clip_start).cast("int"),
    )
    sorted_fragments = sort_array(
        collect_list(struct("start", fragment.alias("piece")))
    )["piece"]
    return overlapping.groupBy("sequence_id", "name").agg(
        F.min(clip_start).alias("start"),
        F.max(clip_end).alias("end"),
        array_join(sorted_fragments, "").alias("sequence"),
    )
