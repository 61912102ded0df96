"""Taxonomic profiling of samples using taxon-specific marker k-mers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)

from strandloom.functions.kmers import pack_canonical_kmers, valid_window_mask
from strandloom.operators.kmer_lookup import (
    Buckets,
    in_blocks,
    look_up,
    sole_values,
    texts_of,
)
from strandloom.operators.tiles import split_for_scan
from strandloom.session import get_shuffle_partitions
from strandloom.storage.scratch import materialize_with_metrics


def _count_bases(sequences: DataFrame) -> int:
    return sequences.agg(F.sum(octet_length("sequence"))).first()[0] or 0


def find_taxon_markers(references: DataFrame, k: int = 31) -> DataFrame:
    """Return each canonical `kmer` that occurs in exactly one taxon, with the hash of that taxon as `taxon_key`."""

    def extract_kmers_with_taxa(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = texts_of(block, "tile")
        is_valid = valid_window_mask(texts, k)
        return (
            pack_canonical_kmers(texts, k)[is_valid],
            np.repeat(block["taxon_key"].to_numpy(), texts.lengths)[is_valid],
        )

    labelled = references.where(col("taxon").isNotNull()).withColumn(
        "taxon_key", xxhash64("taxon")
    )
    tiles = split_for_scan(
        labelled.select("sequence_id", "taxon_key", "sequence"), k - 1
    )
    n_bases = _count_bases(labelled)
    blocks = in_blocks(tiles, n_bases, "sequence_id", "tile_start").select(
        "block", "taxon_key", "tile"
    )
    buckets = Buckets.holding(
        n_bases, k, get_shuffle_partitions(references.sparkSession)
    )
    return sole_values(blocks, extract_kmers_with_taxa, buckets).withColumnRenamed(
        "value", "taxon_key"
    )


def _count_marker_hits(
    read_blocks: DataFrame, markers: DataFrame, buckets: Buckets
) -> DataFrame:
    """Count marker hits per deduplicated read (`stack`) and `taxon_key`."""

    def extract_kmers(block: pa.Table) -> np.ndarray:
        texts = texts_of(block, "sequence")
        return pack_canonical_kmers(texts, buckets.k)[
            valid_window_mask(texts, buckets.k)
        ]

    def count_hits(
        block: pa.Table, is_marker: np.ndarray, taxon_keys: np.ndarray
    ) -> pa.Table:
        texts = texts_of(block, "sequence")
        read_keys = np.repeat(block["stack"].to_numpy(), texts.lengths)[
            valid_window_mask(texts, buckets.k)
        ][is_marker]
        hits = pa.table({"stack": read_keys, "taxon_key": taxon_keys}).group_by(
            ["stack", "taxon_key"], use_threads=False
        )
        return hits.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "count"}
        )

    return look_up(
        read_blocks,
        markers,
        buckets,
        extract_kmers,
        count_hits,
        "stack long, taxon_key long, count long",
    )


def compute_taxon_profile(
    reads: DataFrame, references: DataFrame, k: int = 31
) -> DataFrame:
    """Return the read count and fraction of the sample's reads per `sample_id`, `status` and `taxon`.

    Each occurrence of a marker from `find_taxon_markers` in a read is one hit. A read is classified if a single taxon
    has the most hits, ambiguous if several tie, and unclassified if it has no hits; only classified reads have a
    `taxon`. Identical reads within a sample are deduplicated before the lookup.
    """
    unique_reads = reads.groupBy("sample_id", "sequence").agg(
        count("*").alias("n_reads")
    )
    unique_reads = unique_reads.withColumn("stack", monotonically_increasing_id())
    unique_reads, metrics = materialize_with_metrics(
        unique_reads, "read-stacks", n_bases=F.sum(octet_length("sequence"))
    )
    n_bases = metrics["n_bases"] or 0
    buckets = Buckets.holding(
        max(n_bases, _count_bases(references)),
        k,
        get_shuffle_partitions(reads.sparkSession),
    )
    blocks = in_blocks(unique_reads.select("stack", "sequence"), n_bases, "stack")
    hit_counts = _count_marker_hits(blocks, find_taxon_markers(references, k), buckets)
    key, n_hits = col("taxon_key"), col("count")
    top_taxa = hit_counts.groupBy("stack").agg(
        max_by(key, struct(n_hits, key)).alias("taxon_key"),
        min_by(key, struct(-n_hits, key)).alias("other"),
    )
    is_classified = key == col("other")
    status = (
        when(key.isNull(), "unclassified")
        .when(is_classified, "classified")
        .otherwise("ambiguous")
        .alias("status")
    )
    assigned_key = when(is_classified, key).alias("winner")
    by_classification = unique_reads.join(top_taxa, "stack", "left").groupBy(
        "sample_id", status, assigned_key
    )
    taxon_names = (
        references.select("taxon")
        .dropna()
        .distinct()
        .withColumn("winner", xxhash64("taxon"))
    )
    read_counts = by_classification.agg(F.sum("n_reads").alias("n_reads")).join(
        taxon_names, "winner", "left"
    )
    fraction = col("n_reads") / F.sum("n_reads").over(Window.partitionBy("sample_id"))
    return read_counts.select(
        "sample_id", "status", "taxon", "n_reads", fraction.alias("read_fraction")
    )
