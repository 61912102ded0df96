"""Operators that join features to their parent, the latest version of the sequence named by `reference_name`.

Features are keyed by `feature_id` and sequences by `sequence_id`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from strandloom.distributed.skew import salted_join
from strandloom.functions.alphabets import (
    ALPHABETS,
    COMPLEMENTS,
    normalize_case,
    reverse_complement,
)
from strandloom.functions.codons import START, STOP, translate
from strandloom.functions.spans import has_valid_span, span_length
from strandloom.functions.text import char_count, count_occurrences, map_values
from strandloom.operators.sequence_sets import best_known_length, get_latest_versions
from strandloom.operators.tiles import with_residues


def _join_parents(features: DataFrame, versions: DataFrame, how: str) -> DataFrame:
    parents = get_latest_versions(versions).withColumnRenamed("name", "reference_name")
    return salted_join(features, parents, ["reference_name"], how)


def check_parents(features: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return the features that fail validation against their parent, with the first failed check in `problem`.

    The checks, in order, are no_reference, unknown_reference, no_span, bad_span and past_end.
    """
    start, end = col("start"), col("end")
    versions = sequences.select(
        "name", "sequence_id", best_known_length().alias("parent_length")
    )
    joined = _join_parents(
        features.select("feature_id", "reference_name", start, end), versions, "left"
    )
    problem = (
        when(col("reference_name").isNull(), "no_reference")
        .when(col("sequence_id").isNull(), "unknown_reference")
        .when(start.isNull() | end.isNull(), "no_span")
        .when((start < 0) | (start >= end), "bad_span")
        .when(end > col("parent_length"), "past_end")
    )
    invalid_features = joined.where(problem.isNotNull())
    return invalid_features.select(
        "feature_id", "reference_name", problem.alias("problem"), "parent_length"
    )


def extract_feature_sequences(
    features: DataFrame, sequences: DataFrame, *extra_cols: str
) -> DataFrame:
    """Extract the case-normalized residues of each feature within its parent's bounds, on the feature's strand.

    `extra_cols` lists additional columns of `features` to pass through.
    """
    alphabet = col("alphabet")
    residues = col("residues")
    versions = sequences.select(
        "name", "sequence_id", "alphabet", char_count("sequence").alias("parent_length")
    )
    valid_features = features.where(has_valid_span()).select(
        "feature_id", *extra_cols, "reference_name", "start", "end", "strand"
    )
    spans = (
        _join_parents(valid_features, versions, "inner")
        .where(alphabet.isin(*ALPHABETS) & (col("end") <= col("parent_length")))
        .drop("reference_name", "parent_length")
    )
    reverse_strand = map_values(
        alphabet, {label: reverse_complement(residues, label) for label in COMPLEMENTS}
    )
    return (
        with_residues(spans, sequences)
        .withColumn("residues", normalize_case(residues, alphabet))
        .select(
            "feature_id",
            *extra_cols,
            "sequence_id",
            alphabet,
            coalesce(when(col("strand") == "REVERSE", reverse_strand), residues).alias(
                "sequence"
            ),
            span_length().alias("length"),
        )
    )


def translate_cds(features: DataFrame, sequences: DataFrame) -> DataFrame:
    """Translate each DNA CDS feature into a `protein`.

    A CDS is `complete` if it consists of whole codons, begins with a start codon and ends with its only stop codon.
    """
    cds_sequences = extract_feature_sequences(
        features.where(col("feature_type") == "CDS"), sequences
    )
    proteins = cds_sequences.where(col("alphabet") == "DNA").withColumn(
        "protein", translate("sequence")
    )
    protein = col("protein")
    ends_with_stop = protein.endswith(STOP)
    n_internal_stops = count_occurrences(protein, STOP) - ends_with_stop.cast("long")
    return proteins.select(
        "feature_id",
        protein,
        n_internal_stops.alias("n_internal_stops"),
        (
            (col("length") % 3 == 0)
            & protein.startswith(START)
            & ends_with_stop
            & (n_internal_stops == 0)
        ).alias("complete"),
    )
