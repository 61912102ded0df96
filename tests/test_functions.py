"""Test column functions against pure-Python reference implementations on random synthetic strings."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, posexplode

from strandloom.functions import kmers, locations
from strandloom.functions.text import ascii_lower, ascii_upper, chunks
from tests.support import biology, formats
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    weights = [30] * 8 + [1, 1, 1]
    lengths = [*range(40), *range(40, 400, 9)]
    return [
        "A" * 90,
        *(
            "".join(rng.choices("ACGTacgtNſ\U0001f9ec", weights, k=length))
            for length in lengths
        ),
    ]


@pytest.fixture
def column_of(spark):
    return lambda values: spark.createDataFrame(
        [(value,) for value in values], "text string"
    )


def test_case_conversion_affects_only_ascii_letters(column_of):
    result_df = column_of(["aZßKſ"]).select(ascii_upper("text"), ascii_lower("text"))
    assert_rows_equal(result_df, [("AZßKſ", "azßKſ")])


@pytest.mark.parametrize("overlap", [0, 3, 20])
def test_chunks_count_code_points(column_of, texts, overlap):
    expected = [
        ([text[start : start + 7 + overlap] for start in range(0, len(text), 7)],)
        for text in texts
    ]
    assert_rows_equal(column_of(texts).select(chunks("text", 7, overlap)), expected)


@pytest.mark.parametrize("k", [1, 4, 21, 31])
def test_canonical_kmers(column_of, texts, k):
    result_df = column_of([*texts, None]).select(
        "text", posexplode(kmers.canonical_kmers("text", k))
    )
    expected = [
        (text, *entry)
        for text in texts
        for entry in enumerate(biology.canonical_kmers(text, k))
    ]
    assert_rows_equal(
        result_df.withColumn("col", kmers.decode_kmer("col", k)), expected
    )


@pytest.mark.parametrize(("k", "span"), [(3, 12), (13, 20), (20, 20)])
def test_sampled_minimizers_are_subset_of_all_minimizers(column_of, texts, k, span):
    minimizers_df = column_of(texts).select(
        "text",
        kmers.minimizers("text", k, span).alias("all"),
        kmers.sampled_minimizers("text", k, span, 1).alias("runs"),
    )
    for text, all_minimizers, sampled_minimizers in minimizers_df.collect():
        assert len(sampled_minimizers) == len(biology.kmers(text, span))
        assert set(sampled_minimizers) <= set(all_minimizers)


def test_strided_hashes_match_iff_subsequences_match(column_of):
    sequences = [
        "".join(letters) + "G" * tail_length
        for letters in product("AC", repeat=7)
        for tail_length in (0, 17, 18, 60)
    ]
    key_hash_pairs = {
        ((len(sequence), offset, sequence[offset::3]), hash_value)
        for sequence, hashes in collect_rows(
            column_of(sequences).select("text", kmers.strided_hashes("text", 3))
        )
        for offset, hash_value in enumerate(hashes)
    }
    assert (
        len(key_hash_pairs)
        == len({key for key, _ in key_hash_pairs})
        == len({hash_value for _, hash_value in key_hash_pairs})
    )


def test_parse_strand_handles_deeply_nested_locations(column_of):
    rng = random.Random(0)

    def generate_location(depth):
        operator = rng.choice(
            ["", "complement", "complement", "join", "order"][: 5 if depth else 1]
        )
        operands = [
            generate_location(depth - 1)
            for _ in range(rng.choice([1, 1, 2, 3]) if operator else 0)
        ]
        return (
            f"{operator}({','.join(operands)})"
            if operator
            else rng.choice(["1..5", "<3..>9", "A1.2:7"])
        )

    nested_locations = [generate_location(5) for _ in range(400)]
    result_df = column_of(nested_locations).select(
        "text", locations.parse_strand(col("text"))
    )
    assert_rows_equal(
        result_df, [(text, formats.location(text)[2]) for text in nested_locations]
    )


def best_extension_score(read, window):
    """Return the best affine-gap alignment score anchored at the start of both sequences.

    Fills the full dynamic programming matrix and adds a bonus for aligning the entire read.
    """
    scores, insertion_scores, deletion_scores = (
        defaultdict(lambda: -999) for _ in range(3)
    )
    for row, column in product(range(len(read) + 1), range(len(window) + 1)):
        insertion_scores[row, column] = (
            max(insertion_scores[row - 1, column], scores[row - 1, column] - 6) - 1
        )
        deletion_scores[row, column] = (
            max(deletion_scores[row, column - 1], scores[row, column - 1] - 6) - 1
        )
        diagonal_score = scores[row - 1, column - 1] + (
            1 if read[row - 1] == window[column - 1] else -4
        )
        scores[row, column] = (
            max(
                diagonal_score,
                insertion_scores[row, column],
                deletion_scores[row, column],
            )
            if row or column
            else 0
        )
    return max(score + 5 * (row == len(read)) for (row, _), score in scores.items())
