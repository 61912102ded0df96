import random
import re
from collections import Counter

import numpy as np
import pytest
from strandloom.llm.quality_rules import (
    BAD,
    fit_label_model,
    evaluate_quality,
    compute_text_signals,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    find_repeated_window_positions,
    generate_prose,
    table,
    split_words,
)
from tests.support.compare import physical_plan


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_repeated_window_positions([text], 8)[0]),
    }


def test_signals_match_reference_without_udf_or_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx\r\n#|",
        f"{generate_prose(1, 9)} y {generate_prose(1, 12)} z {generate_prose(1, 30)}",
    ]
    signals_df = table(spark, texts).withColumn("signals", compute_text_signals("text"))
    assert not re.search("Python|Arrow|Exchange", physical_plan(signals_df))
    for doc_id, row in collect_by_doc_id(signals_df).items():
        assert row["signals"].items() >= expected_base_counts(texts[doc_id]).items()


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.9)

    def sample_votes(label):
        return tuple(
            (rng.random() < 0.7) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(sample_votes(1 if rng.random() < 0.75 else -1) for _ in range(30_000)),
        5,
    )
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.75, *accuracies), abs=0.02
    )


def test_keeps_document_with_one_bad_vote_and_drops_junk(spark):
    # Synthetic junk: words with trailing symbols, all-caps text and repeated words.
    junk = [generate_prose(n, 80).replace(" ", "### ") for n in range(5)] + [
        generate_prose(n, 80).upper() for n in range(4)
    ]
    junk.append("".join(f"{word} " * 5 for word in split_words(generate_prose(0, 12))))
    texts = [
        generate_prose("list", 100) + "\nnext" * 12,
        *junk,
        *(generate_prose(n, 100) for n in range(50)),
        generate_prose(0, 19),
        None,
    ]
    result = collect_by_doc_id(evaluate_quality(table(spark, texts)))
    assert result[0]["votes"]["repeated_lines"] == BAD
    assert [result[n]["kept"] for n in range(len(texts))] == [True] + [False] * 10 + [
        True
    ] * 50 + [False] * 2
    assert [n for n in range(len(texts)) if result[n]["base_failed"]] == [61, 62]


def test_posteriors_match_per_document_expectation_maximization(spark, sample_texts):
    rows = list(
        collect_by_doc_id(
            evaluate_quality(
                table(spark, list(sample_texts.values())), max_accuracy=0.9
            )
        ).values()
    )
    votes = np.array([list(row["votes"].values()) for row in rows])
    prior, accuracies = 0.5, np.full(votes.shape[1], 0.8)
    for _ in range(500):
        likelihood_good, likelihood_bad = (
            np.choose(label * votes + 1, [1 - accuracies, 1, accuracies]).prod(1)
            for label in (1, -1)
        )
        posteriors = (
            prior
            * likelihood_good
            / (prior * likelihood_good + (1 - prior) * likelihood_bad)
        )
        n_correct = posteriors @ (votes == 1) + (1 - posteriors) @ (votes == -1)
        accuracies = np.clip(
            (n_correct + 8) / (np.abs(votes).sum(axis=0) + 10), 0.5, 0.9
        )
        prior = min((posteriors.sum() + 5) / (len(posteriors) + 10), 0.9)
    assert np.allclose(
        [row["quality_probability"] for row in rows], posteriors, atol=1e-4
    )
