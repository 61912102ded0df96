"""Summary statistics for a features table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
)

from strandloom.functions.spans import has_valid_span, span_length
from strandloom.operators.intervals import compute_coverage


def total_length() -> Column:
    """Return an aggregate that sums span lengths as `total_length`. Features without a span contribute 0."""
    return coalesce(F.sum(span_length()), lit(0)).alias("total_length")


def summarize_strands(features: DataFrame) -> DataFrame:
    """Return the feature count and total length per feature type and strand."""
    return features.groupBy("feature_type", "strand").agg(
        count("*").alias("n_features"), total_length()
    )


def approx_length_percentiles(
    features: DataFrame,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the approximate `length` percentile for each feature type and `percent`.

    The rank error is at most `n_features / accuracy`. Only one quantile sketch per type and task is shuffled.
    """
    percentiles = percentile_approx(
        span_length(), [percent / 100 for percent in percents], accuracy
    )
    return (
        features.where(has_valid_span())
        .groupBy("feature_type")
        .agg(count("*").alias("n_features"), percentiles.alias("lengths"))
        .select(
            "feature_type", "n_features", posexplode("lengths").alias("at", "length")
        )
        .withColumn("percent", get(lit(list(percents)), "at").cast("long"))
        .select("feature_type", "percent", "n_features", "length")
    )


def summarize_annotations(
    sequences: DataFrame, features: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add `n_features`, `n_genes` and `coding_length` (the number of positions covered by a CDS) to each sequence.

    The `join_keys` columns identify a sequence in both tables.
    """
    join_keys = list(join_keys)
    feature_type = col("feature_type")
    counts = features.groupBy(join_keys).agg(
        count("*").alias("n_features"),
        count_if(feature_type == "gene").alias("n_genes"),
    )
    cds_coverage = compute_coverage(features.where(feature_type == "CDS"), join_keys)
    coding_lengths = cds_coverage.groupBy(join_keys).agg(
        F.sum(span_length()).alias("coding_length")
    )
    summary = sequences.join(counts, join_keys, "left").join(
        coding_lengths, join_keys, "left"
    )
    return summary.fillna(0, ["n_features", "n_genes", "coding_length"])
