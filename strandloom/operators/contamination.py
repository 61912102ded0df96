"""Find and mask DNA regions shared by multiple taxa, which indicate contamination or mislabelling."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from strandloom.distributed.skew import salted_join
from strandloom.functions.alphabets import reverse_complement
from strandloom.functions.kmers import MAX_K, super_kmers
from strandloom.operators.tiles import LOOKUP_TILE_WIDTH, split_and_repartition
from strandloom.storage.scratch import materialize


def _find_candidate_regions(sequences: DataFrame, length: int) -> DataFrame:
    """Return the bases (`stretch`) and `position` of each super-k-mer whose minimizer occurs in more than one taxon."""
    tiles = split_and_repartition(
        sequences.select("sequence_id", "taxon", "sequence"),
        length - 1,
        LOOKUP_TILE_WIDTH,
    )
    segmented_tiles = tiles.withColumn(
        "cut", super_kmers("tile", min(length // 2 + 1, MAX_K), length)
    )
    segments = segmented_tiles.select(
        "sequence_id", "taxon", "tile_start", inline("cut")
    )
    segments = materialize(
        segments.withColumn("position", col("tile_start") + col("offset")), "stretches"
    )
    taxon_hash = xxhash64("taxon")
    labelled = segments.where(col("taxon").isNotNull())
    shared_minimizers = (
        labelled.groupBy("minimizer")
        .agg((F.min(taxon_hash) < F.max(taxon_hash)).alias("is_mixed"))
        .where("is_mixed")
    )
    return materialize(
        salted_join(segments, shared_minimizers, ["minimizer"], "left_semi"),
        "suspect-stretches",
    )


def _explode_windows(segments: DataFrame, length: int) -> DataFrame:
    """Deduplicate the rows and explode each `stretch` into one row per canonical `window`, with its offset in `at`."""
    offset = col("at")
    max_offset = octet_length("mirrored") - length
    size = lit(length)
    canonical_window = least(
        substr("stretch", offset + 1, size),
        substr("mirrored", max_offset - offset + 1, size),
    )
    with_revcomp = segments.distinct().withColumn(
        "mirrored", reverse_complement("stretch")
    )
    exploded = with_revcomp.withColumn("at", explode(F.sequence(lit(0), max_offset)))
    return exploded.select(*segments.columns, offset, canonical_window.alias("window"))


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans within each group."""
    window_spec = Window.partitionBy(*group_cols).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("is_apart", col("start") > prev_max_end).withColumn(
        "run", count_if("is_apart").over(window_spec)
    )
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("n_taxa").alias("n_taxa"),
    ]
    return runs.groupBy(*group_cols, "run").agg(*agg_exprs).drop("run")


def find_shared_regions(sequences: DataFrame, length: int = 50) -> DataFrame:
    """Return the maximal spans of each `sequence_id` covered by windows of `length` bases found in two or more taxa.

    Matching ignores strand and case. `n_taxa` is the maximum taxon count of any window in the span. Sequences with a
    null `taxon` are screened but do not add to the count. Windows are shuffled as super-k-mers (runs that share a
    minimizer). Only those whose minimizer occurs in multiple taxa are exploded, once per taxon regardless of how many
    sequences contain them.
    """
    candidates = _find_candidate_regions(sequences, length)
    taxon_windows = _explode_windows(candidates.select("stretch", "taxon"), length)
    shared_windows = (
        taxon_windows.groupBy("window")
        .agg(count_distinct("taxon").alias("n_taxa"))
        .where(col("n_taxa") > 1)
    )
    hits = salted_join(
        _explode_windows(candidates.select("stretch"), length),
        shared_windows,
        ["window"],
    )
    # Windows that start less than `length` apart overlap, so each offset bucket forms a single span.
    relative_spans = hits.groupBy(
        "stretch", floor(col("at") / length).alias("part")
    ).agg(
        F.min("at").alias("low"),
        (F.max("at") + length).alias("high"),
        F.max("n_taxa").alias("n_taxa"),
    )
    matches = salted_join(
        candidates.select("sequence_id", "tile_start", "position", "stretch"),
        relative_spans,
        ["stretch"],
    )
    spans = matches.withColumns(
        {"start": col("position") + col("low"), "end": col("position") + col("high")}
    )
    return _merge_spans(_merge_spans(spans, "sequence_id", "tile_start"), "sequence_id")


def mask_regions(sequences: DataFrame, regions: DataFrame) -> DataFrame:
    """Replace the bases in each region's `[start, end)` with N, leaving the rest unchanged. Regions must be disjoint."""

    def mask_sequence(sequence: str, spans: list[dict]) -> str:
        chunks, prev_end = [], 0
        for span in spans:
            chunks += [
                sequence[prev_end : span["start"]],
                "N" * (span["end"] - span["start"]),
            ]
            prev_end = span["end"]
        return "".join([*chunks, sequence[prev_end:]])

    def mask_batch(sequence_batch: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(mask_sequence, sequence_batch.to_pylist(), spans.to_pylist())),
            pa.string(),
        )

    spans_by_sequence = regions.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("_spans")
    )
    matched = sequences.join(spans_by_sequence, "sequence_id")
    matched = matched.withColumn(
        "sequence", arrow_udf(mask_batch, "string")("sequence", "_spans")
    ).drop("_spans")
    return sequences.join(spans_by_sequence, "sequence_id", "left_anti").unionByName(
        matched
    )
