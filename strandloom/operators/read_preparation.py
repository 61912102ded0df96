"""Read preprocessing: demultiplexing, trimming and mate pairing.

A sample sheet has one row per `sample_id`, with its `barcode` and `adapter`.
"""

from string import ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    max_by,
    min_by,
    nullif,
    octet_length,
    overlay,
    regexp_extract,
    sequence,
    struct,
    upper,
    when,
)

from strandloom.distributed.skew import broadcast_if_small
from strandloom.functions.headers import parse_mate_number, parse_template_name
from strandloom.functions.quality import is_valid_read, trim_low_quality_tail
from strandloom.functions.text import ascii_upper, char_count

BARCODE_TAG = "BC:Z:"


def _build_barcode_lookup(sample_sheet: DataFrame) -> DataFrame:
    """Map every barcode within one mismatch of a sample barcode to its sample, mismatch count and assignment status."""
    sample_barcode = col("own")
    position = col("at")
    letter = col("letter")
    barcodes = sample_sheet.where(col("barcode") != "").select(
        "sample_id", ascii_upper("barcode").alias("own")
    )
    n_positions = barcodes.agg(F.sum(length(sample_barcode))).first()[0] or 0
    variants = (
        barcodes.withColumn("at", explode(sequence(lit(1), length(sample_barcode))))
        .withColumn("letter", explode(lit(list(ascii_uppercase))))
        .withColumn("barcode", overlay(sample_barcode, letter, position))
    )
    distance = (col("barcode") != sample_barcode).cast("long")
    nearest_samples = variants.groupBy("barcode").agg(
        F.min(distance).alias("mismatches"),
        min_by("sample_id", struct(distance, "sample_id")).alias("first"),
        max_by("sample_id", struct(-distance, "sample_id")).alias("last"),
    )
    is_unique = col("first") == col("last")
    lookup = nearest_samples.select(
        "barcode",
        when(is_unique, col("first")).alias("sample_id"),
        "mismatches",
        when(is_unique, "assigned").otherwise("ambiguous").alias("status"),
    )
    return broadcast_if_small(lookup, n_positions * len(ascii_uppercase))


def demultiplex(reads: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Parse `barcode` from each description's `BC:Z:` tag and assign the nearest `sample_id` within one mismatch.

    `status` is assigned, ambiguous, unmatched or no_barcode. Sample barcodes are expanded into all single-mismatch
    variants, so reads are assigned with one equi-join instead of being compared with every sample.
    """
    barcode = upper(
        nullif(regexp_extract("description", f"{BARCODE_TAG}([A-Za-z]*)", 1), lit(""))
    )
    joined = reads.withColumn("barcode", barcode).join(
        _build_barcode_lookup(sample_sheet), "barcode", "left"
    )
    unassigned_status = when(col("barcode").isNull(), "no_barcode").otherwise(
        "unmatched"
    )
    status = coalesce("status", unassigned_status).alias("status")
    return joined.select(*reads.columns, "barcode", "sample_id", "mismatches", status)


def trim(
    reads: DataFrame,
    sample_sheet: DataFrame,
    min_overlap: int = 8,
    min_quality: int = 20,
    min_length: int = 30,
) -> DataFrame:
    """Trim adapters and low-quality tails from valid reads, and add `adapter_found`.

    A read is cut at the first occurrence of its sample's adapter, or where it ends in an adapter prefix of at least
    `min_overlap` bases. Trailing bases below `min_quality` are then removed, and reads left with fewer than
    `min_length` bases are dropped.
    """
    adapter, bases = col("adapter"), col("bases")
    adapters = sample_sheet.where(adapter != "").select(
        "sample_id", ascii_upper(adapter).alias("adapter")
    )
    joined = (
        reads.where(is_valid_read(col("sequence"), col("quality_scores")))
        .join(broadcast_if_small(adapters), "sample_id", "left")
        .withColumn("bases", ascii_upper("sequence"))
    )
    overlaps = F.filter(
        sequence(lit(min_overlap), length(adapter)),
        lambda n: bases.endswith(left(adapter, n)),
    )
    overlap_start = length(bases) - array_max(overlaps)
    insert_length = when(
        bases.contains(left(adapter, lit(min_overlap))),
        when(bases.contains(adapter), F.position(adapter, bases) - 1).otherwise(
            overlap_start
        ),
    )
    insert_scores = left(
        "quality_scores", coalesce("insert_length", octet_length("quality_scores"))
    )
    trimmed_scores = trim_low_quality_tail(insert_scores, min_quality)
    trimmed = joined.withColumn("insert_length", insert_length).withColumn(
        "quality_scores", trimmed_scores
    )
    return (
        trimmed.withColumn("length", char_count("quality_scores"))
        .where(col("length") >= min_length)
        .withColumn("sequence", left("sequence", col("length").cast("int")))
        .select(*reads.columns, col("insert_length").isNotNull().alias("adapter_found"))
    )


def pair_mates(reads: DataFrame) -> DataFrame:
    """Pair reads named `template/1` and `template/2`, returning their `read_id`s in one row per sample and template.

    `status` is paired if each mate occurs exactly once, orphan if either is missing, and ambiguous otherwise.
    """
    mate = parse_mate_number(col("name"))
    templates = (
        reads.where(mate.isNotNull())
        .groupBy("sample_id", parse_template_name(col("name")).alias("template"))
        .agg(
            count_if(mate == 1).alias("n_first"),
            count_if(mate == 2).alias("n_second"),
            F.min(when(mate == 1, col("read_id"))).alias("first_read_id"),
            F.min(when(mate == 2, col("read_id"))).alias("second_read_id"),
        )
    )
    n_min = least("n_first", "n_second")
    n_max = greatest("n_first", "n_second")
    return templates.withColumn(
        "status",
        when(n_min == 0, "orphan").when(n_max == 1, "paired").otherwise("ambiguous"),
    )
