"""Score quality with a small network on pooled word vectors, calibrated by temperature scaling (Guo et al. 2017)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from strandloom.llm.ragged import Ragged, broadcast_model, apply_arrow_kernel
from strandloom.llm.random_indexing import (
    N_FEATURES,
    WORD_BITS,
    learn_word_vectors,
    compute_pooled_features,
)
from strandloom.llm.training import (
    MAX_EXAMPLES,
    sample_labelled_texts,
    log_loss,
    sigmoid,
)

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_ROWS = 128
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4

# One in this many examples is held out from training and used to fit the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 8, 101)


class Network(NamedTuple):
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.output_weights + self.output_bias

    def gradients(self, features: np.ndarray, targets: np.ndarray) -> "Network":
        """Return the gradient of the mean log loss with respect to each parameter."""
        hidden = self.hidden(features)
        errors = (
            sigmoid(hidden @ self.output_weights + self.output_bias) - targets
        ) / len(targets)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return Network(
            features.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            errors @ hidden,
            errors.sum(),
        )


def fit_network(features: np.ndarray, targets: np.ndarray, seed: int = 0) -> Network:
    """Train with Adam on random mini-batches. With no examples, the network outputs a logit of 0 for every input."""
    rng = np.random.default_rng(seed)
    initial_weights = rng.normal(0, 0.3, (features.shape[1], HIDDEN_UNITS))
    network = Network(
        initial_weights, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(1)
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, STEPS + 1 if len(targets) else 0):
        batch_indices = rng.integers(len(targets), size=BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(features[batch_indices], targets[batch_indices])
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            gradient = gradient + WEIGHT_DECAY * param
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimises log loss, or 1 if either class is missing.

    Targets are smoothed with one pseudo-example per class (Platt 1999). Otherwise, perfectly separable data would
    drive the temperature to 0.
    """
    n_positive = targets.sum()
    n_negative = len(targets) - targets.sum()
    if not n_positive or not n_negative:
        return 1.0
    smoothed_targets = np.where(
        targets, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return float(
        min(
            TEMPERATURES,
            key=lambda temperature: log_loss(logits / temperature, smoothed_targets),
        )
    )


class QualityModel(NamedTuple):
    word_vectors: np.ndarray
    network: Network
    temperature: float

    def score(self, texts: pa.Array) -> pa.Array:
        logits = self.network.logits(compute_pooled_features(texts, self.word_vectors))
        # Round off floating-point noise, which depends on a text's position in its batch.
        return pa.array(sigmoid(logits / self.temperature).round(9))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    word_bits: int = WORD_BITS,
) -> QualityModel:
    """Learn word vectors from all texts, then train on at most `max_examples` texts with a `quality` in `labels`.

    See `sample_labelled_texts` for how null and conflicting labels are handled. With no labels, every text scores 0.5.
    Words are hashed into `2 ** word_bits` vectors of 256 bytes each, so increase `word_bits` for a large vocabulary.
    """
    vectors = learn_word_vectors(documents, word_bits)
    broadcast = broadcast_model(documents, vectors)

    def featurize(texts: pa.Array) -> pa.Array:
        return Ragged(
            compute_pooled_features(texts, broadcast.value).ravel(),
            N_FEATURES * np.arange(len(texts) + 1),
        ).lists()

    columns = [
        xxhash64("text").alias("hash"),
        apply_arrow_kernel(featurize, "array<double>", "text").alias("features"),
    ]
    examples = sample_labelled_texts(documents, labels, "quality", max_examples).select(
        *columns, "quality"
    )
    table = examples.toArrow().sort_by("hash")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    targets = table["quality"].to_numpy()
    is_holdout = table["hash"].to_numpy() % CALIBRATION_STRIDE == 0
    network = fit_network(features[~is_holdout], targets[~is_holdout])
    return QualityModel(
        vectors,
        network,
        fit_temperature(network.logits(features[is_holdout]), targets[is_holdout]),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `quality_score`, the probability from 0 to 1 that a document is high quality.

    The score depends only on the text, so duplicate rows get the same score. Null texts and texts with no words get
    the score of the zero vector. No shuffle is required.
    """
    broadcast = broadcast_model(documents, model)
    return documents.withColumn(
        "quality_score",
        apply_arrow_kernel(
            lambda texts: broadcast.value.score(texts), "double", "text"
        ),
    )
