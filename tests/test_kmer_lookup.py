"""Tests that k-mer lookups match join results without shuffling one row per k-mer. All sequences are synthetic."""

import random

import pytest

from strandloom.distributed import skew
from strandloom.operators.placement import place_reads
from strandloom.operators.profiling import compute_taxon_profile
from strandloom.operators.read_correction import correct_reads
from tests.support.compare import assert_rows_equal, spark_work


def bases(length, seed=0):
    return "".join(random.Random(seed).choices("ACGT", k=length))


@pytest.fixture(autouse=True)
def without_broadcasts(monkeypatch, configure):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_correct_reads_does_not_shuffle_one_row_per_window(spark):
    genome = bases(20_000)
    corrupted_read = genome[:900] + "N" + genome[901:]
    reads_df = spark.createDataFrame(
        list(enumerate([genome] * 3 + [corrupted_read])),
        "read_id long, sequence string",
    )
    with spark_work(spark) as metrics:
        assert_rows_equal(
            correct_reads(reads_df),
            [(read_id, genome, read_id // 3, read_id // 3) for read_id in range(4)],
        )
    assert metrics["shuffled_rows"] < 5_000


def test_taxon_profile_does_not_shuffle_one_row_per_kmer(spark):
    shared = bases(5_000)
    unique_a = bases(9_000, 1)
    unique_b = bases(9_000, 2)
    reference_rows = [
        (1, "a", shared + "N" + unique_a),
        (2, "b", unique_b + "N" + shared),
        (3, None, unique_a),
    ]
    references_df = spark.createDataFrame(
        reference_rows, "sequence_id long, taxon string, sequence string"
    )
    sequences = [unique_a, shared, unique_a[:50] + "N" + unique_b[:50], None]
    reads_df = spark.createDataFrame(
        [(7, sequence) for sequence in sequences], "sample_id long, sequence string"
    )
    expected = [
        (7, "classified", "a", 1, 0.25),
        (7, "ambiguous", None, 1, 0.25),
        (7, "unclassified", None, 2, 0.5),
    ]
    with spark_work(spark) as metrics:
        assert_rows_equal(compute_taxon_profile(reads_df, references_df), expected)
    assert metrics["shuffled_rows"] < 5_000


def test_place_reads_does_not_shuffle_unmatched_seeds(spark):
    genome = bases(100_000)
    targets_df = spark.createDataFrame(
        [(1, genome)], "sequence_id long, sequence string"
    )
    reads_df = spark.createDataFrame(
        [(5, genome[47_990:48_090])], "read_id long, sequence string"
    )
    with spark_work(spark) as metrics:
        assert_rows_equal(
            place_reads(reads_df, targets_df), [(5, 1, 47_990, "FORWARD", 0, 1)]
        )
    assert metrics["shuffled_rows"] < 5_000
