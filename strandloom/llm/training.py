"""Shared classifier training utilities: bounded sampling of labelled texts, sigmoid and log loss."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from strandloom.llm.columns import null_to_empty

# Default limit on the number of labelled documents used to train a model.
MAX_EXAMPLES = 12_000


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return distinct `text` rows with a 0/1 `label_col`, for at most `max_examples` document IDs sampled by hash.

    Rows with a null label or ID are ignored. Conflicting labels for the same ID or text resolve to 1.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col(label_col).isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("boolean").cast("int")).alias(label_col)
    )
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled_texts = documents.select(
        "doc_id", null_to_empty("text").alias("text")
    ).join(sampled_labels, "doc_id")
    return labelled_texts.groupBy("text").agg(F.max(label_col).alias(label_col))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, logits) - targets * logits))
