"""Classify DNA sequences into taxa by base composition, using multinomial naive Bayes over 4-mers."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    col,
    collect_list,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from strandloom.operators.composition import (
    REVERSE_COMPLEMENT_INDEX,
    N_KMERS,
    counts_to_matrix,
)
from strandloom.storage.scratch import materialize, materialize_with_count

# The model is broadcast in shards of about this many taxa, 8 MB each.
TAXA_PER_PASS = 4_096

# Weights are summed as fixed-point integers with this scale, so the model does not depend on row order.
_FIXED_POINT_SCALE = 1 << 16


def train_taxon_model(labelled: DataFrame) -> DataFrame:
    """Return the 4-mer `weights` per `taxon` from labelled `compute_compositions` output. Null taxa are ignored.

    Each sequence contributes relative 4-mer frequencies regardless of its length, so one mislabelled chromosome cannot
    dominate a taxon. Prediction applies additive smoothing equal to one extra sequence with uniform 4-mer frequencies.
    """
    n_kmers = aggregate("counts", lit(0).cast("long"), lambda acc, count: acc + count)
    return (
        labelled.where(col("taxon").isNotNull())
        .select(
            "taxon", "counts", (_FIXED_POINT_SCALE * N_KMERS / n_kmers).alias("unit")
        )
        .select("taxon", "unit", posexplode("counts").alias("kmer", "count"))
        .groupBy("taxon", "kmer")
        .agg(F.sum((col("count") * col("unit")).cast("long")).alias("weight"))
        .groupBy("taxon")
        .agg(
            sort_array(collect_list(struct("kmer", "weight")))["weight"].alias(
                "weights"
            )
        )
    )


def _most_likely_taxon(model_shard: DataFrame) -> Column:
    """Return the `cost` (negative log-likelihood) and `taxon` of the best match in a model shard of bounded size."""
    shard_table = model_shard.toArrow().sort_by("taxon")
    if not len(shard_table):
        return lit(None)
    weights = (
        counts_to_matrix(shard_table["weights"].combine_chunks()) / _FIXED_POINT_SCALE
    )
    weights = weights + weights[:, REVERSE_COMPLEMENT_INDEX] + 2
    costs = -np.log(weights / weights.sum(axis=1, keepdims=True))
    # Rounding to integers makes the products below exact, so predictions do not depend on batch size or CPU.
    broadcast_model = model_shard.sparkSession.sparkContext.broadcast(
        (shard_table["taxon"].combine_chunks(), np.rint(costs.T * _FIXED_POINT_SCALE))
    )

    @arrow_udf("struct<cost:double,taxon:string>")
    def predict_batch(counts: pa.Array) -> pa.Array:
        taxa, kmer_costs = broadcast_model.value
        total_costs = counts_to_matrix(counts) @ kmer_costs
        return pa.StructArray.from_arrays(
            [total_costs.min(axis=1), taxa.take(total_costs.argmin(axis=1))],
            ["cost", "taxon"],
        )

    return predict_batch("counts")


def predict_taxa(model: DataFrame, sequences: DataFrame) -> DataFrame:
    """Replace `counts` in `compute_compositions` output with `predicted_taxon`, null only if the model is empty."""
    model, n_taxa = materialize_with_count(model, "taxon-model")
    n_passes = math.ceil(n_taxa / TAXA_PER_PASS)
    scored = sequences.withColumn(
        "best", lit(None).cast("struct<cost:double,taxon:string>")
    )
    for pass_index in range(n_passes):
        if pass_index:
            scored = materialize(scored, "taxon-scores")
        model_shard = model.where(pmod(xxhash64("taxon"), lit(n_passes)) == pass_index)
        scored = scored.withColumn(
            "best", least("best", _most_likely_taxon(model_shard))
        )
    return scored.withColumn("predicted_taxon", col("best.taxon")).drop(
        "best", "counts"
    )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows whose `predicted_taxon` equals `taxon`, or None if no row is labelled."""
    return predictions.agg(
        avg((col("taxon") == col("predicted_taxon")).cast("double"))
    ).first()[0]
