"""Jobs that process the stored sequences."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strandloom.operators import (
    binning,
    contamination,
    sequence_scans,
    sequence_sets,
    taxonomy,
)
from strandloom.operators.composition import compute_compositions
from strandloom.operators.overlap_groups import find_overlap_groups
from strandloom.operators.protein_clusters import cluster_proteins
from strandloom.operators.similarity import find_similar_pairs
from strandloom.plans.warehouse import load
from strandloom.storage.scratch import materialize, save, new_scratch_path

log = logging.getLogger(__name__)

# The EcoRI site, the TATA box and the BglI site.
MOTIFS = ("GAATTC", "TATAWAWR", "GCCNNNNNGGC")


def is_held_out() -> Column:
    """Flag every fifth sequence as held out from training for evaluation. Models still predict on all sequences."""
    return col("sequence_id") % 5 == 0


def report_metric(
    spark: SparkSession, metric: str, value: float | None, root: str | None
) -> None:
    """Write a model metric to a (`metric`, `value`) table, and log it as a warning so it is visible by default."""
    path = root or new_scratch_path(spark, "metrics")
    metric_df = spark.range(1, numPartitions=1).select(
        lit(metric), lit(value).cast("double")
    )
    metric_df.toDF("metric", "value").write.parquet(path)
    log.warning("%s: %s (written to %s)", metric, value, path)


def _load_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_sequences")


def _load_dna(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_sets.filter_dna(_load_sequences(spark, data_dir))


def sequence_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sequence name with its length and checksum, flagging names with conflicting versions."""
    return sequence_sets.build_sequence_dictionary(_load_sequences(spark, data_dir))


def assembly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute assembly size, N50, L50, GC content and gaps for the DNA of each taxon."""
    return sequence_sets.compute_assembly_stats(_load_dna(spark, data_dir))


def sequence_slices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split all sequences into slices of 1,000 residues, and write them to a table for region queries."""
    return save(
        sequence_sets.slice_sequences(_load_sequences(spark, data_dir)),
        root or new_scratch_path(spark, "slices"),
    )


def nonredundant_sequences(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate sequences, treating DNA reverse complements as duplicates, and write the result to a table."""
    deduplicated_df = save(
        sequence_sets.deduplicate_sequences(_load_sequences(spark, data_dir)),
        root or new_scratch_path(spark, "nonredundant"),
    )
    return deduplicated_df.select(
        "sequence_id", "name", "alphabet", "length", "n_members"
    )


def gc_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GC content and cumulative GC skew in sliding windows of 200 bases with a step of 100."""
    return sequence_scans.compute_gc_windows(_load_dna(spark, data_dir))


def motif_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every EcoRI site, TATA box and BglI site on both strands."""
    return sequence_scans.find_motif_sites(_load_dna(spark, data_dir), MOTIFS)


def open_reading_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and translate open reading frames of at least 150 bases in all six frames."""
    return sequence_scans.find_open_reading_frames(_load_dna(spark, data_dir))


def similar_sequence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of closely related DNA sequences, such as strain variants, that share half of their 21-mers."""
    return find_similar_pairs(_load_dna(spark, data_dir))


def sequence_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group DNA sequences into connected components, linking sequences that share 100 bases."""
    return find_overlap_groups(_load_dna(spark, data_dir))


def contaminant_screen(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find DNA regions where multiple taxa share 50 bases, and write a copy of the DNA with those regions masked."""
    dna_df = _load_dna(spark, data_dir)
    shared_regions_df = materialize(
        contamination.find_shared_regions(dna_df), "shared-regions"
    )
    contamination.mask_regions(dna_df, shared_regions_df).write.parquet(
        root or new_scratch_path(spark, "masked-sequences")
    )
    return shared_regions_df


def protein_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Map every protein to a cluster representative at 90% identity, and write the representatives to a table."""
    sequences_df = _load_sequences(spark, data_dir)
    members_df = materialize(cluster_proteins(sequences_df), "protein-clusters")
    representatives_df = members_df.where(
        col("sequence_id") == col("representative_id")
    )
    sequences_df.join(representatives_df, "sequence_id", "left_semi").write.parquet(
        root or new_scratch_path(spark, "representatives")
    )
    return members_df


def taxon_classifier(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train a taxon classifier on the base composition of labelled DNA, predict on all DNA, and report held-out accuracy."""
    compositions_df = compute_compositions(
        _load_dna(spark, data_dir), "taxon"
    ).withColumn("held_out", is_held_out())
    predictions_df = taxonomy.predict_taxa(
        taxonomy.train_taxon_model(compositions_df.where(~col("held_out"))),
        compositions_df,
    )
    report_metric(
        spark,
        "held_out_accuracy",
        taxonomy.compute_accuracy(predictions_df.where("held_out")),
        root,
    )
    return predictions_df.drop("taxon")


def composition_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the DNA sequences into eight bins by base composition, without using labels."""
    return binning.bin_by_composition(compute_compositions(_load_dna(spark, data_dir)))
