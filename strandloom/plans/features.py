"""Jobs that analyze sequence features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandloom.functions.spans import has_valid_span
from strandloom.operators import annotation, coding_potential, feature_stats, intervals
from strandloom.plans.loading import genbank_dna_features
from strandloom.plans.sequences import is_held_out, report_metric
from strandloom.plans.warehouse import load
from strandloom.storage.scratch import materialize

NON_CODING_TYPES = ("ncRNA", "rRNA", "tRNA")


def _features(spark: SparkSession, data_dir: str, *types: str) -> DataFrame:
    features = load(spark, data_dir, "stored_features")
    return features.where(col("feature_type").isin(*types)) if types else features


def _load_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_sequences")


def feature_strand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the DNA GenBank files, the number and total length of the features of each type on each strand."""
    return feature_stats.summarize_strands(genbank_dna_features(spark, data_dir))


def approx_feature_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate length percentiles for each type of stored feature."""
    return feature_stats.approx_length_percentiles(_features(spark, data_dir))


def feature_parent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored features that fail validation against their parent sequence, with the reason."""
    return annotation.check_parents(
        _features(spark, data_dir), _load_sequences(spark, data_dir)
    )


def feature_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the residues of each stored feature, oriented to its strand."""
    return annotation.extract_feature_sequences(
        _features(spark, data_dir), _load_sequences(spark, data_dir)
    )


def cds_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each coding feature to protein, flagging spans that are not a valid reading frame."""
    return annotation.translate_cds(
        _features(spark, data_dir), _load_sequences(spark, data_dir)
    )


def feature_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of stored features that overlap."""
    return intervals.find_feature_overlaps(_features(spark, data_dir))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a coverage track: the runs of equal annotation depth along each sequence."""
    return intervals.compute_coverage(
        _features(spark, data_dir).where(has_valid_span())
    )


def nearest_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest gene for each variation and repeat region."""
    sites = _features(spark, data_dir, "variation", "repeat_region")
    nearest = intervals.find_nearest_features(sites, _features(spark, data_dir, "gene"))
    return nearest.withColumnsRenamed(
        {"target_id": "gene_id", "target_name": "gene_name"}
    )


def coding_classifier(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train a classifier on coding features versus non-coding RNA genes, score them all and report held-out ROC AUC."""
    features = _features(spark, data_dir, "CDS", *NON_CODING_TYPES).withColumn(
        "coding", col("feature_type") == "CDS"
    )
    spans = annotation.extract_feature_sequences(
        features, _load_sequences(spark, data_dir), "coding"
    )
    spans = spans.where(col("alphabet") == "DNA").withColumn("held_out", is_held_out())
    spans = spans.select("feature_id", "coding", "held_out", "sequence")
    examples = materialize(
        coding_potential.with_coding_signals(spans), "coding-signals"
    )
    score = coding_potential.train_coding_score(examples.where(~col("held_out")))
    scored = examples.withColumn("score", score).drop("signals")
    report_metric(
        spark,
        "held_out_roc_area",
        coding_potential.area_under_roc(scored.where("held_out")),
        root,
    )
    return scored
