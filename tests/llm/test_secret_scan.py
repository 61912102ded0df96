"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

import random
import re
import string
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from strandloom.llm.crf import OUTSIDE, TAGS, forward_backward, viterbi
from strandloom.llm.secret_scan import (
    fit_secret_tagger,
    predict_spans,
)
from tests.llm.support import generate_prose, table

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def random_alphanumeric(seed, length):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_rule_spans(text, group=2):
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span(group)) for m in assignments if len(m[2]) >= 8]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(tags, emissions, transitions):
    return sum(scores[tag] for scores, tag in zip(emissions, tags)) + sum(
        transitions[pair] for pair in pairwise(tags)
    )


@pytest.mark.parametrize("n_tokens", range(9))
def test_viterbi_finds_highest_scoring_path(n_tokens):
    rng = np.random.default_rng(n_tokens)
    emissions = rng.normal(size=(n_tokens, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    paths = ((OUTSIDE, *tags) for tags in product(TAGS, repeat=n_tokens))
    best_path = max(
        paths, key=lambda tags: path_score(tags, [[0], *emissions], transitions)
    )
    assert tuple(viterbi(emissions, transitions)) == best_path[1:]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(TAGS, repeat=4)))
    path_probs = np.exp(
        [path_score(tuple(tags), emissions, transitions) for tags in paths]
    )
    path_probs = path_probs / path_probs.sum()
    one_hot = np.eye(3)[paths]
    tag_marginals, transition_counts = forward_backward(emissions[:, None], transitions)
    assert np.allclose(tag_marginals[:, 0], np.einsum("p,pta->ta", path_probs, one_hot))
    assert np.allclose(
        transition_counts,
        np.einsum("p,pta,ptb->ab", path_probs, one_hot[:, :-1], one_hot[:, 1:]),
    )


def test_tagger_learns_custom_secret_format_from_labels(spark):
    def make_example(seed):
        prefix = f"é {generate_prose(seed, 20)} room {seed:04}-77 door code "
        code = f"{seed * 7:04}-{seed % 90 + 10}"
        return f"{prefix}{code} {generate_prose(-seed, 9)}", [
            (len(prefix), len(prefix + code))
        ]

    schema = "text string, secret_spans array<struct<start:long,end:long>>"
    tagger = fit_secret_tagger(
        spark.createDataFrame([*map(make_example, range(600)), (None, None)], schema),
        500,
    )
    texts, spans = zip(*map(make_example, range(600, 650)))
    assert list(predict_spans(pa.array(texts), tagger)) == [
        (row_index, *row_spans[0]) for row_index, row_spans in enumerate(spans)
    ]
