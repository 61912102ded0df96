import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from strandloom.llm import random_indexing, toxicity
from strandloom.llm.quality_classifier import (
    fit_network,
    fit_quality_model,
    fit_temperature,
    score_quality,
)
from strandloom.llm.random_indexing import (
    DIMENSIONS,
    learn_word_vectors,
    compute_pooled_features,
)
from strandloom.llm.toxicity import fit_chain, score_toxicity
from strandloom.llm.training import sample_labelled_texts, sigmoid
from strandloom.storage.scratch import materialize
from tests.llm.support import collect_by_doc_id, generate_prose, table, split_words
from tests.support.compare import assert_rows_equal

# Synthetic placeholder words for two toxicity categories.
RUDE = ["grobnik", "zlurp", "Skrunt!"]
MENACING = ["vextor", "drazzle"]


def example(seed):
    rng = random.Random(-seed)
    words = generate_prose(seed, 100).split(" ")
    rude = rng.random() < 0.12
    menacing = rng.random() < 0.08
    for word in rng.choices(RUDE, k=3 * rude) + rng.choices(MENACING, k=3 * menacing):
        words.insert(rng.randrange(100), word)
    return " ".join(words), int(rude), int(menacing), int(rude or menacing)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [*map(example, range(500)), (None, None, None, None)]
    return spark.createDataFrame(rows, "text string, rude int, menacing int, toxic int")


def test_classifier_chain_predicts_categories_on_unseen_texts(examples):
    chain = fit_chain(examples, ["rude", "menacing", "toxic"])
    texts, *labels_by_category = zip(*map(example, range(500, 900)))
    for scores, labels in zip(
        chain.score(pa.array(texts)).flatten(), labels_by_category
    ):
        assert np.mean((scores.to_numpy() >= 0.5) == labels) >= 0.99
    assert (chain.links[-1].chain_weights[1:] > 0).all()
    assert chain.score(pa.array([None, "", "?!"])).field("toxic").to_pylist() == [
        0,
        0,
        0,
    ]


def test_toxicity_scores_match_per_word_reference(spark, examples):
    chain = fit_chain(examples, ["rude", "menacing", "toxic"])
    texts = [example(n)[0] for n in range(900, 930)]
    for doc_id, row in collect_by_doc_id(
        score_toxicity(table(spark, texts), chain)
    ).items():
        words, inputs = re.findall("[a-z]+", texts[doc_id].lower()), [10]
        terms = [
            term
            for word in words
            for term in toxicity._hash_terms(pa.array([word])).values
        ]
        for link in chain.links:
            term_score = (
                sum(float(link.term_weights[term]) for term in terms)
                * 100
                / (len(words) + 40)
            )
            inputs.append(
                1
                / (1 + math.exp(-term_score - math.sumprod(inputs, link.chain_weights)))
            )
        assert list(row["toxicity"].values()) == pytest.approx(inputs[1:])


def test_later_classifiers_train_on_out_of_fold_probabilities(examples, monkeypatch):
    fits, fit_link = [], toxicity._fit_link

    def fit_link_spy(rates, n_terms, chain_inputs, targets, train_mask):
        link = fit_link(rates, n_terms, chain_inputs, targets, train_mask)
        fits.append((chain_inputs, train_mask, link.probabilities(rates, chain_inputs)))
        return link

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    fit_chain(examples, ["rude", "toxic"], n_folds=3)
    _, *folds, (final_inputs, _, _) = fits
    assert (sum(~train_mask for _, train_mask, _ in folds) == 1).all()
    assert all(
        np.array_equal(final_inputs[~train_mask, 1], probabilities[~train_mask])
        for _, train_mask, probabilities in folds
    )


def test_training_set_collects_complete_examples_up_to_limit(examples, caplog):
    categories = ["rude", "menacing", "toxic"]
    all_examples, all_rates = toxicity._build_training_set(
        examples, categories, 4, toxicity.MAX_RATES
    )
    assert len(all_examples) == examples.count() and not caplog.records

    limit = len(all_rates.rows) // 2
    subset, rates = toxicity._build_training_set(
        examples.repartition(3), categories, 4, limit
    )
    assert (
        subset == all_examples[: len(subset)]
        and f"{len(subset)} of {len(all_examples)} examples" in caplog.text
    )
    assert all(
        map(np.array_equal, rates, all_rates.where(all_rates.rows < len(subset)))
    )
    assert len(rates.rows) <= limit < np.sum(all_rates.rows <= len(subset))


def test_feature_selection_in_spark_does_not_change_fitted_chain(examples, monkeypatch):
    def select_all_rates(stored_df, fits):
        return materialize(
            stored_df.selectExpr("example", "inline(entries)"), "all-rates"
        )

    categories = ["rude", "menacing", "toxic"]
    filtered_chain = fit_chain(examples, categories)
    monkeypatch.setattr(toxicity, "_telling_rates", select_all_rates)
    for link, baseline_link in zip(
        filtered_chain.links, fit_chain(examples, categories).links
    ):
        assert all(map(np.array_equal, link, baseline_link))


def test_uninformative_terms_are_not_collected_from_long_texts(spark):
    filler = " ".join(map(str, range(20_000)))
    rows = [(f"{RUDE[0] * (n < 6)} {filler} page{n}", n < 6) for n in range(40)]
    _, rates = toxicity._build_training_set(
        spark.createDataFrame(rows, "text string, toxic boolean"), ["toxic"], 4, 1 << 30
    )
    assert len(rates.rows) == 6 * 2


def test_sample_is_bounded_and_handles_conflicting_and_null_labels(spark):
    documents = table(spark, ["a", "a", "b", None, "c", "d"])
    rows = [(0, 0), (1, 1), (2, 0), (2, 0), (3, 0), (4, None), (None, 1), (99, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    assert_rows_equal(
        sample_labelled_texts(documents, labels, "toxic"), [("a", 1), ("b", 0), ("", 0)]
    )
    assert (
        sample_labelled_texts(documents, labels, "toxic", max_examples=2).count() <= 2
    )


def test_words_in_same_context_get_similar_vectors(spark, monkeypatch):
    texts = [f"we feed {pet} twice daily" for pet in ("cats", "dogs")] + [
        "they drive trucks up hills",
        generate_prose(0, 900),
    ]
    vectors = learn_word_vectors(table(spark, texts))
    assert np.array_equal(vectors, learn_word_vectors(table(spark, texts).coalesce(1)))
    cats, dogs, trucks = compute_pooled_features(
        pa.array(["cats", "dogs", "trucks"]), vectors
    )[:, :DIMENSIONS]
    assert cats @ dogs > 0.99 and cats @ trucks < 0.5
    unbatched = compute_pooled_features(pa.array([*texts, None]), vectors)
    monkeypatch.setattr(random_indexing, "WORDS_AT_ONCE", 7)
    assert (
        np.allclose(
            compute_pooled_features(pa.array([*texts, None]), vectors),
            unbatched,
            atol=1e-5,
        )
        and not unbatched[-1].any()
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    labels = points[:, 0] * points[:, 1] > 0
    assert (
        np.mean(
            (fit_network(points[:1500], labels[:1500]).logits(points[1500:]) > 0)
            == labels[1500:]
        )
        > 0.95
    )


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.06)


def test_quality_scores_match_per_word_reference(spark):
    texts = [
        (
            generate_prose(n, 5 + n % 30).upper()
            if n % 3
            else generate_prose(n, 5 + n % 30)
        )
        for n in range(90)
    ]
    documents = table(spark, texts)
    model = fit_quality_model(
        documents,
        documents.selectExpr("doc_id", "doc_id % 3 = 0 AS quality"),
        word_bits=10,
    )
    assert model.word_vectors.shape == (1024, DIMENSIONS)
    for doc_id, row in collect_by_doc_id(score_quality(documents, model)).items():
        word_features = compute_pooled_features(
            pa.array(split_words(texts[doc_id])), model.word_vectors
        )
        features, similarities, n = (
            word_features.mean(axis=0),
            word_features[:, :DIMENSIONS] @ word_features[:, :DIMENSIONS].T,
            len(word_features),
        )
        features[DIMENSIONS : DIMENSIONS + 3] = (
            (similarities.sum() - n) / n**2,
            np.trace(similarities, 1) / n,
            math.log(n) / 20,
        )
        hidden_weights, hidden_bias, output_weights, [output_bias] = model.network
        hidden = [
            max(math.sumprod(features, weights) + bias, 0)
            for weights, bias in zip(hidden_weights.T, hidden_bias)
        ]
        logit = math.sumprod(hidden, output_weights) + output_bias
        assert row["quality_score"] == pytest.approx(
            1 / (1 + math.exp(-logit / model.temperature)), abs=1e-5
        )
