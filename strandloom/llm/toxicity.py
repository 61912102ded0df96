"""Score toxicity with a classifier chain (Read et al. 2011): one linear model per category, applied in sequence.

Each model's features are the text's terms and the predicted probabilities of the preceding categories. Training uses
out-of-fold predictions for those probabilities, so that they are no more reliable than they will be at inference time.
"""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from string import punctuation
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from strandloom.functions.vectorized import find_run_starts
from strandloom.llm.columns import nest_extra_columns, unnest_extra_columns
from strandloom.llm.ragged import (
    Ragged,
    Words,
    broadcast_model,
    apply_arrow_kernel,
    hash_spans,
)
from strandloom.llm.training import (
    MAX_EXAMPLES,
    sample_labelled_texts,
    log_loss,
    sigmoid,
)
from strandloom.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

Counts = TypeVar("Counts", np.ndarray, Column)

# Default limit on the number of term rates (12 bytes each) collected to the driver during training.
MAX_RATES = 4_000_000

# Each word yields two terms: the whole word and its stem (a prefix). Each kind uses half of the 2**TERM_BITS buckets.
TERM_BITS = 21
STEM_BYTES = 6

# Term rates are counts per 100 words, smoothed by adding this many words to each text's length.
LENGTH_PRIOR = 40

# A term is selected only if its log-likelihood ratio for being more frequent in the category exceeds this threshold.
MIN_TERM_SIGNIFICANCE = 6.0
L2_PENALTY = 1.0

# Common English insults, used only to split examples already labelled toxic into categories.
INSULT_WORDS = "bastard clown creep dumb fool freak idiot imbecile jerk loser moron pathetic scum stupid trash worthless"

_SEPARATORS_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


def _hash_terms(texts: pa.Array) -> Ragged:
    """Return the hash buckets of each text's terms, ignoring case and punctuation."""
    lowercased = Ragged.of(pc.utf8_lower(texts))
    data = np.frombuffer(
        lowercased.values.tobytes().translate(_SEPARATORS_TO_SPACE), np.uint8
    )
    starts, ends, offsets = Words.of(Ragged(data, lowercased.offsets))
    word_hashes = hash_spans(data, starts, ends)
    stem_hashes = hash_spans(data, starts, np.minimum(ends, starts + STEM_BYTES))
    buckets = np.column_stack(
        [word_hashes >> 65 - TERM_BITS << 1, stem_hashes >> 64 - TERM_BITS | 1]
    )
    return Ragged(buckets.ravel().view(np.int64), 2 * offsets)


def _term_rate_scale(terms: Ragged) -> np.ndarray:
    return 100 / (terms.lengths / 2 + LENGTH_PRIOR)


def _compute_term_rates(texts: pa.Array) -> pa.Array:
    terms = _hash_terms(texts)
    keys = np.sort(terms.owners() << TERM_BITS | terms.values)
    run_starts = find_run_starts(keys)
    rows, buckets = np.divmod(keys[run_starts], 1 << TERM_BITS)
    rates = np.diff(run_starts, append=len(keys)) * _term_rate_scale(terms)[rows]
    entries = pa.StructArray.from_arrays(
        [buckets.astype(np.int32), rates.astype(np.float32)], ["term", "rate"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), entries
    )


class _Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "_Sparse":
        return _Sparse(*(array[mask] for array in self))

    def times(self, vector: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], n_rows)

    def transposed(self) -> "_Sparse":
        return _Sparse(self.columns, self.rows, self.values)


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Approximately solve `matvec(x) = target` for `x`."""
    solution = np.zeros_like(target)
    residual = target
    direction = target
    while (squared_norm := residual @ residual) > 1e-3 * (target @ target):
        product = matvec(direction)
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution


def _fit_logistic(
    sparse: _Sparse, n_sparse: int, dense: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method. Return the sparse, then the dense feature weights."""

    def forward(weights: np.ndarray) -> np.ndarray:
        return sparse.times(weights, len(targets)) + dense @ weights[n_sparse:]

    def backward(errors: np.ndarray) -> np.ndarray:
        return np.append(sparse.transposed().times(errors, n_sparse), errors @ dense)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            log_loss(forward(weights), targets) + L2_PENALTY * (weights @ weights) / 2
        )

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(forward(weights))
        gradient = backward(probs - targets) + L2_PENALTY * weights
        variance = probs * (1 - probs)
        return _conjugate_gradient(
            lambda vector: backward(variance * forward(vector)) + L2_PENALTY * vector,
            gradient,
        )

    weights = np.zeros(n_sparse + dense.shape[1])
    while True:
        step = compute_newton_step(weights)
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - new_loss <= 1e-4 * prev_loss:
            return weights


class CategoryModel(NamedTuple):
    """One category's model, with weights for the term buckets, the intercept and preceding categories' probabilities."""

    term_weights: np.ndarray
    chain_weights: np.ndarray

    def probabilities(self, rates: _Sparse, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(
            rates.times(self.term_weights, len(earlier)) + earlier @ self.chain_weights
        )


def _select_informative_terms(
    n_pos: Counts, n_total: Counts, prior: float, ln: Callable[[Counts], Counts]
) -> tuple[Counts, Counts]:
    """Return whether each term is informative for a category, and its naive Bayes log ratio (Wang and Manning 2012).

    Of the `n_total` examples containing the term, `n_pos` are positive. `prior` is the positive rate over all examples.
    """
    n_pos = n_pos + 1e-9 * prior
    n_total = n_total + 1e-9
    n_neg = n_total - n_pos
    log_likelihood_ratio = n_pos * ln(n_pos / n_total / prior) + n_neg * ln(
        n_neg / n_total / (1 - prior)
    )
    nb_ratios = ln((n_pos + 4 * prior) / prior) - ln(
        (n_neg + 4 * (1 - prior)) / (1 - prior)
    )
    return (log_likelihood_ratio > MIN_TERM_SIGNIFICANCE) & (nb_ratios > 1), nb_ratios


def _fit_link(
    rates: _Sparse,
    n_terms: int,
    earlier: np.ndarray,
    targets: np.ndarray,
    seen: np.ndarray,
) -> CategoryModel:
    """Fit one category on the rows in the `seen` mask, using their informative terms scaled by naive Bayes ratio."""
    rates = rates.where(seen[rates.rows])
    n_pos, n_total = (
        np.bincount(term_ids, minlength=n_terms)
        for term_ids in (rates.columns[targets[rates.rows]], rates.columns)
    )
    is_selected, nb_ratios = _select_informative_terms(
        n_pos, n_total, (targets[seen].sum() + 0.5) / (seen.sum() + 1), np.log
    )
    rows, columns, values = rates.where(is_selected[rates.columns])
    features = _Sparse(
        np.cumsum(seen)[rows] - 1,
        np.cumsum(is_selected)[columns] - 1,
        values * nb_ratios[columns],
    )
    weights = _fit_logistic(
        features, n_selected := int(is_selected.sum()), earlier[seen], targets[seen]
    )
    term_weights = np.zeros(n_terms, np.float32)
    term_weights[is_selected] = weights[:n_selected] * nb_ratios[is_selected]
    return CategoryModel(term_weights, weights[n_selected:])


def _intercept_feature(n_rows: int) -> np.ndarray:
    """Return the intercept column. Its value is large so that regularization has little effect on the intercept."""
    return np.full((n_rows, 1), 10.0)


class ToxicityChain(NamedTuple):
    categories: tuple[str, ...]
    links: tuple[CategoryModel | None, ...]

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's probability per category. A category without positive examples has no model and scores 0."""
        terms = _hash_terms(texts)
        earlier = _intercept_feature(len(texts))
        rates = _Sparse(
            terms.owners(),
            terms.values,
            np.repeat(_term_rate_scale(terms), terms.lengths),
        )
        for model in self.links:
            earlier = np.column_stack(
                [
                    earlier,
                    (
                        model.probabilities(rates, earlier)
                        if model
                        else np.zeros(len(texts))
                    ),
                ]
            )
        return pa.StructArray.from_arrays(
            list(earlier.T[1:] * (terms.lengths > 0)), self.categories
        )


def _telling_rates(
    examples: DataFrame, fits: list[tuple[Column, Column, float]]
) -> DataFrame:
    """Return (`example`, `term`, `rate`) rows for the few terms that are informative in at least one of the `fits`.

    Each fit is a (training row filter, target, class prior) tuple. The number of hash buckets bounds the broadcast size.
    """
    rates = examples.select(*examples.drop("entries").columns, inline("entries"))
    conditions = (
        _select_informative_terms(
            count_if(is_train & target), count_if(is_train), prior, F.ln
        )[0]
        for is_train, target, prior in fits
    )
    selected_terms = (
        rates.groupBy("term")
        .agg(reduce(or_, conditions).alias("is_telling"))
        .where("is_telling")
    )
    return materialize(
        rates.join(broadcast(selected_terms), "term").select("example", "term", "rate"),
        "telling-rates",
    )


def _build_training_set(
    examples: DataFrame, categories: Sequence[str], n_folds: int, max_rates: int
) -> tuple[pa.Table, _Sparse]:
    """Collect the `fold`, targets and informative term rates of as many examples as fit within `max_rates` rates."""
    targets = {
        f"_{n}": coalesce(col(name).cast("boolean"), lit(False))
        for n, name in enumerate(categories)
    }
    features_df = examples.select(
        xxhash64("text").alias("hash"),
        apply_arrow_kernel(
            _compute_term_rates, "array<struct<term:int,rate:float>>", "text"
        ).alias("entries"),
        *(target.alias(name) for name, target in targets.items()),
    ).withColumns(
        {"example": monotonically_increasing_id(), "fold": pmod("hash", lit(n_folds))}
    )
    # The extra fold `n_folds` is empty, so holding it out trains on all rows.
    fits = {
        f"{name}_{fold}": (col("fold") != fold, col(name))
        for fold in range(n_folds + 1)
        for name in targets
    }
    priors = {
        key: (count_if(is_train & target) + 0.5) / (count_if(is_train) + 1)
        for key, (is_train, target) in fits.items()
    }
    materialized_df, priors = materialize_with_metrics(
        features_df, "term-rates", **priors
    )
    rates = _telling_rates(
        materialized_df, [(*fit, priors[key]) for key, fit in fits.items()]
    )

    counts_df = (
        materialized_df.drop("entries")
        .join(rates.groupBy("example").count(), "example", "left")
        .fillna(0, "count")
    )
    # Sort by hash so that the model does not depend on how the examples were partitioned.
    candidates = counts_df.toArrow().sort_by(
        [(name, "ascending") for name in ("hash", *targets)]
    )
    selected = candidates[
        : int(
            np.searchsorted(
                np.cumsum(candidates["count"].to_numpy()), max_rates, "right"
            )
        )
    ]
    if len(selected) < len(candidates):
        log.warning(
            "%d of %d examples fit into max_rates=%d",
            len(selected),
            len(candidates),
            max_rates,
        )
    row_index_df = materialized_df.sparkSession.createDataFrame(
        pa.table({"example": selected["example"], "row": np.arange(len(selected))})
    )
    entries = (
        rates.join(broadcast(row_index_df), "example")
        .select(col("row").cast("int"), "term", "rate")
        .toArrow()
    )
    drop_materialized(materialized_df, rates)
    entries = entries.sort_by([("row", "ascending"), ("term", "ascending")])
    return selected.select(["fold", *targets]), _Sparse(
        *(column.to_numpy() for column in entries.columns)
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    n_folds: int = 4,
    max_rates: int = MAX_RATES,
) -> ToxicityChain:
    """Fit a chain on rows of `text` and a 0/1 label per category (null is 0). The last category is the overall label.

    A few values per example are collected to the driver, so pass a bounded sample, e.g. from `sample_labelled_texts`.
    Feature selection runs in Spark over all examples, and at most `max_rates` rates of the selected terms are collected,
    regardless of text length. Above that limit, whole examples are sampled by hash and the number kept is logged.
    """
    table, rates = _build_training_set(examples, categories, n_folds, max_rates)
    terms, columns = np.unique(rates.columns, return_inverse=True)
    rates = rates._replace(columns=columns)
    n_terms = len(terms)
    folds, *all_targets = (column.to_numpy() for column in table.columns)

    models = []
    earlier = _intercept_feature(len(table))
    for targets in all_targets:
        model, out_of_fold = None, np.zeros(len(table))
        if targets.any():
            fitted = _fit_link(
                rates, n_terms, earlier, targets, np.ones(len(table), bool)
            )
            model = CategoryModel(
                np.zeros(1 << TERM_BITS, np.float32), fitted.chain_weights
            )
            model.term_weights[terms] = fitted.term_weights
            for fold in range(n_folds if targets is not all_targets[-1] else 0):
                fold_probs = _fit_link(
                    rates, n_terms, earlier, targets, folds != fold
                ).probabilities(rates, earlier)
                out_of_fold[folds == fold] = fold_probs[folds == fold]
        models.append(model)
        earlier = np.column_stack([earlier, out_of_fold])
    return ToxicityChain(tuple(categories), tuple(models))


def fit_chain_on_binary_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_rates: int = MAX_RATES,
) -> ToxicityChain:
    """Fit a chain on at most `max_examples` documents whose `labels` provide only a binary `toxic` label.

    The chain's categories are `insult` (toxic and containing one of the `INSULT_WORDS`), `other_abuse` (any other toxic
    text, in any language) and `toxic`. See `fit_chain` for `max_rates`.
    """
    is_toxic = col("toxic") == 1
    has_insult = col("text").rlike(rf"(?i)\b({'|'.join(INSULT_WORDS.split())})\b")
    examples = sample_labelled_texts(documents, labels, "toxic", max_examples)
    examples = examples.withColumns(
        {"insult": is_toxic & has_insult, "other_abuse": is_toxic & ~has_insult}
    )
    return fit_chain(examples, ["insult", "other_abuse", "toxic"], max_rates=max_rates)


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add `toxicity`, a struct of per-category probabilities, and `is_toxic`, true if the last is at least `threshold`.

    Scores depend only on the text, so duplicate rows get the same score. Null texts and texts without words score 0,
    as do categories without positive examples. No shuffle is needed, and the model size is fixed by `TERM_BITS`.
    """
    broadcast_chain = broadcast_model(documents, chain)
    schema = "struct<" + ",".join(f"`{name}`:double" for name in chain.categories) + ">"
    scored_df = documents.withColumn(
        "toxicity",
        apply_arrow_kernel(
            lambda texts: broadcast_chain.value.score(texts), schema, "text"
        ),
    )
    return scored_df.withColumn(
        "is_toxic", col("toxicity")[chain.categories[-1]] >= threshold
    )


def drop_toxic(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` flags as toxic, leaving the remaining rows unchanged."""
    return unnest_extra_columns(
        score_toxicity(nest_extra_columns(documents), chain, threshold).where(
            ~col("is_toxic")
        ),
        documents,
    )
