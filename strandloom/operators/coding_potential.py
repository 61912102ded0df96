"""Classify DNA as protein-coding or non-coding RNA genes, using logistic regression on the sequence alone."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    exp,
    greatest,
    length,
    lit,
    log,
    log1p,
    split,
    transform,
)

from strandloom.functions.codons import START, STOP, translate
from strandloom.functions.text import count_occurrences

# Fallback when the training data lacks a class: a stop-free run of this many codons scores about 0.5.
EVEN_ODDS_CODONS = 100


def with_coding_signals(spans: DataFrame) -> DataFrame:
    """Replace `sequence` (sense-strand DNA) with `signals`, an array of predictors from its first reading frame."""
    protein = col("protein")
    longest_run = col("longest")
    n_codons = length(protein) + 1
    signals = [
        log1p(longest_run),
        longest_run / n_codons,
        log(n_codons),
        count_occurrences(protein, STOP) / n_codons,
        protein.startswith(START),
        protein.endswith(STOP),
        length("sequence") % 3 == 0,
        count_occurrences("sequence", "GCgc") / greatest(length("sequence"), lit(1)),
    ]
    return (
        spans.withColumn("protein", translate("sequence"))
        .withColumn(
            "longest",
            array_max(transform(split(protein, f"[{STOP}]"), lambda run: length(run))),
        )
        .withColumn("signals", array(*(signal.cast("double") for signal in signals)))
        .drop("sequence", "protein", "longest")
    )


def _has_both_classes(examples: DataFrame) -> bool:
    return bool(examples.agg(F.min("coding") != F.max("coding")).first()[0])


def train_coding_score(examples: DataFrame, regularization: float = 0.01) -> Column:
    """Fit a model on `signals` and the boolean `coding` label, and return a column expression for the probability."""
    signals = col("signals")
    if not _has_both_classes(examples):
        return 1 / (1 + EVEN_ODDS_CODONS * exp(-signals[0]))
    training_df = examples.select(
        array_to_vector(signals), col("coding").cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=regularization, tol=1e-4).fit(training_df)
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (signals[i] * weight for i, weight in enumerate(weights)), model.intercept
    )
    return 1 / (1 + exp(-log_odds))


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of `score` against the `coding` label, or None unless both classes are present."""
    if not _has_both_classes(scored):
        return None
    labelled = scored.select("score", col("coding").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
