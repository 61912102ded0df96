"""A linear-chain conditional random field (Lafferty et al. 2001) for BIO (begin, inside, outside) token tagging."""

from collections.abc import Iterable
from math import isqrt
from typing import NamedTuple

import numpy as np

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)

EPOCHS = 5
WINDOWS_PER_STEP = 128
LEARNING_RATE = 0.25

# Features with fewer occurrences than this in the training data get zero weight.
MIN_FEATURE_COUNT = 3


class Crf(NamedTuple):
    """`weights[feature]` scores BEGIN and INSIDE relative to OUTSIDE; `transitions[a, b]` scores tag b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return per-tag emission scores along a new last axis. Each input array holds one feature ID per token."""
        scores = sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)
        return np.concatenate([np.zeros((*scores.shape[:-1], 1)), scores], axis=-1)


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring tags for one sequence, assuming it is preceded by an OUTSIDE token.

    The sequence is split into blocks that are decoded together with vectorized operations. The first pass computes each
    block's best score for every pair of entry and exit tags, which determines the tags at block boundaries. The second
    pass follows backpointers within each block.
    """
    n_tokens = len(emissions)
    block_size = isqrt(len(emissions)) + 1
    # Left-pad the sequence with tokens that can only be tagged OUTSIDE.
    padding = np.tile([0.0, -np.inf, -np.inf], (block_size * block_size - n_tokens, 1))
    blocks = np.ascontiguousarray(
        np.concatenate([padding, emissions])
        .reshape(block_size, block_size, 3)
        .transpose(1, 2, 0)
    )
    identity = np.where(np.eye(3, dtype=bool), 0.0, -np.inf)
    transition_scores = transitions[:, :, None]

    def find_best_path(
        scores: np.ndarray,
        steps: Iterable[np.ndarray],
        end_tags: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each block's tag before and after every step. Step axes are (previous tag, next tag, block)."""
        backpointers = []
        block_indices = np.arange(scores.shape[1])
        for step in steps:
            candidates = scores[:, None] + step
            scores = candidates.max(axis=0)
            backpointers.append(
                (candidates[0] < scores) * (1 + (candidates[1] < scores).view(np.uint8))
            )
        tags = [scores.argmax(axis=0) if end_tags is None else end_tags]
        for backpointer in reversed(backpointers):
            tags.append(backpointer[tags[-1], block_indices])
        return np.array(tags[::-1], np.uint8)

    block_scores = identity[:, :, None]
    for step_emissions in blocks:
        block_scores = (block_scores[:, :, None] + transition_scores).max(
            axis=1
        ) + step_emissions
    boundary_tags = find_best_path(
        identity[:, [OUTSIDE]], np.split(block_scores, block_size, axis=2)
    )[:, 0]
    tags = find_best_path(
        identity[:, boundary_tags[:-1]],
        (transition_scores + step_emissions for step_emissions in blocks),
        boundary_tags[1:],
    )
    return tags[1:].T.ravel()[len(padding) :]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return tag marginals and expected transition counts for emissions indexed by (position, window, tag)."""
    likelihoods = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    forward = normalize(likelihoods)
    backward = np.ones_like(likelihoods)
    for position in range(1, len(emissions)):
        forward[position] = normalize(
            forward[position - 1] @ exp_transitions * likelihoods[position]
        )
        backward[-position - 1] = normalize(
            backward[-position] * likelihoods[-position] @ exp_transitions.T
        )
    prev_probs = forward[:-1].reshape(-1, 3)
    next_probs = (backward * likelihoods)[1:].reshape(-1, 3)
    next_probs = next_probs / (prev_probs @ exp_transitions * next_probs).sum(
        axis=1, keepdims=True
    )
    return normalize(forward * backward), prev_probs.T @ next_probs * exp_transitions


def fit_crf(features: np.ndarray, tags: np.ndarray, n_features: int) -> Crf:
    """Maximize the likelihood of `tags[window, position]` with AdaGrad, conditioned on each window's first tag.

    `features[window, position]` lists a token's feature IDs, each of which must be less than `n_features`.
    """
    feature_counts = sum(
        np.bincount(feature_ids.ravel(), minlength=n_features)
        for feature_ids in features.T
    )
    is_frequent = feature_counts >= MIN_FEATURE_COUNT
    weight_indices = (np.cumsum(is_frequent) * is_frequent).astype(np.int32)
    model = Crf(np.zeros((weight_indices.max() + 1, 2)), np.zeros((3, 3)))
    accumulators = [np.ones_like(param) for param in model]
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        order = rng.permutation(len(tags))
        for start in range(0, len(order), WINDOWS_PER_STEP):
            batch = order[start : start + WINDOWS_PER_STEP]
            batch_features, targets = (
                weight_indices[features[batch].T],
                np.eye(3)[tags[batch].T],
            )
            emissions = model.emissions(batch_features)
            emissions[0] = np.where(targets[0], 0, -np.inf)
            marginals, expected_counts = forward_backward(emissions, model.transitions)
            residuals = np.broadcast_to(targets - marginals, (*batch_features.shape, 3))
            weight_grads = [
                np.bincount(
                    batch_features.ravel(),
                    residuals[..., tag].ravel(),
                    len(model.weights),
                )
                for tag in TAGS[1:]
            ]
            gradients = (
                np.stack(weight_grads, axis=1),
                np.einsum("pwa,pwb->ab", targets[:-1], targets[1:]) - expected_counts,
            )
            gradients[0][0] = 0
            for param, gradient, accumulator in zip(
                model, gradients, accumulators, strict=True
            ):
                accumulator += gradient**2
                param += LEARNING_RATE * gradient / np.sqrt(accumulator)
    return Crf(model.weights.astype(np.float32)[weight_indices], model.transitions)
