"""Tests for record conversions and violation handling at each stringency level."""

import logging
import threading
import time
from unittest import mock

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql.functions import lit

import strandloom as sl
from strandloom.schemas import (
    FASTQ_RECORDS_SCHEMA,
    PLAIN_RECORDS_SCHEMA,
    READS_SCHEMA,
    RICH_RECORDS_SCHEMA,
    SEQUENCES_SCHEMA,
)
from tests.support.compare import assert_rows_equal, physical_plan


def make_rich_record(*features, alphabet="DNA"):
    return "dna", "dna description", alphabet, "actg", list(features)


def make_feature(contiguous=True, token="+", name="f"):
    return (
        "ANY",
        "text source",
        "term type",
        "text type",
        (1, 206, contiguous),
        token,
        name,
    )


VALID_CASES = [
    (
        sl.fastq_to_reads,
        FASTQ_RECORDS_SCHEMA,
        [("read/1", "actg", "e896")],
        [("read/1", "read/1", "DNA", "actg", 4, "e896")],
    ),
    (
        sl.reads_to_fastq,
        READS_SCHEMA,
        [("read/1", None, "DNA", "actg", None, "e896")],
        [("read/1", "actg", "e896")],
    ),
    (
        sl.plain_to_sequences,
        PLAIN_RECORDS_SCHEMA,
        [
            ("d", "DNA", "actg", {"description_line": "d x"}),
            ("r", "RNA", "acug", {}),
            ("p", "PROTEIN-TERM", "mgws", None),
        ],
        [
            ("d", "d x", "DNA", "actg", 4),
            ("r", None, "RNA", "acug", 4),
            ("p", None, "PROTEIN", "mgws", 4),
        ],
    ),
    (
        sl.rich_to_sequences,
        RICH_RECORDS_SCHEMA,
        [make_rich_record()],
        [("dna", "dna description", "DNA", "actg", 4)],
    ),
    (
        sl.sequences_to_plain,
        SEQUENCES_SCHEMA,
        [
            ("d", "x", "DNA", "ACTG", None),
            ("p", None, "PROTEIN", "mgws", None),
            ("o", None, "OTHER", "?", None),
        ],
        [
            ("d", "DNA", "actg", [("description_line", "x")]),
            ("p", "PROTEIN-TERM", "MGWS", []),
        ],
    ),
    (
        sl.rich_to_features,
        RICH_RECORDS_SCHEMA,
        [
            make_rich_record(make_feature(), make_feature(token=None, name=None)),
            make_rich_record(),
        ],
        [
            (0, "dna", "text source", "term type", 0, 206, "FORWARD", "f"),
            (1, "dna", "text source", "term type", 0, 206, None, None),
        ],
    ),
    (
        sl.normalize_alphabet,
        "alphabet_name string",
        [("RNA",), ("PROTEIN-TERM",)],
        [("RNA", "RNA"), ("PROTEIN-TERM", "PROTEIN")],
    ),
    (
        sl.resolve_alphabet,
        "alphabet string",
        [("PROTEIN",), ("OTHER",)],
        [("PROTEIN", "PROTEIN"), ("OTHER", None)],
    ),
]

# Each case: conversion, input schema, invalid row, error message, output row count under LENIENT and SILENT.
VIOLATION_CASES = [
    (sl.fastq_to_reads, FASTQ_RECORDS_SCHEMA, (None,) * 3, "null record", 0),
    (sl.reads_to_fastq, READS_SCHEMA, (None,) * 6, "no name or description", 0),
    (
        sl.reads_to_fastq,
        READS_SCHEMA,
        ("r", None, "DNA", "ac", 2, "I"),
        "differ in length",
        0,
    ),
    (sl.plain_to_sequences, PLAIN_RECORDS_SCHEMA, (None,) * 4, "null record", 0),
    (
        sl.plain_to_sequences,
        PLAIN_RECORDS_SCHEMA,
        ("n", "dna", "ac", None),
        "unknown alphabet 'dna'",
        1,
    ),
    (sl.rich_to_sequences, RICH_RECORDS_SCHEMA, (None,) * 5, "null record", 0),
    (
        sl.rich_to_sequences,
        RICH_RECORDS_SCHEMA,
        make_rich_record(alphabet=None),
        "no alphabet",
        1,
    ),
    (
        sl.sequences_to_plain,
        SEQUENCES_SCHEMA,
        ("n", None, None, "ac", 2),
        "no alphabet",
        0,
    ),
    (
        sl.sequences_to_plain,
        SEQUENCES_SCHEMA,
        ("n", None, "RNA", "act", 3),
        "illegal residue",
        0,
    ),
    (sl.rich_to_features, RICH_RECORDS_SCHEMA, (None,) * 5, "null record", 0),
    (
        sl.rich_to_features,
        RICH_RECORDS_SCHEMA,
        make_rich_record(make_feature(contiguous=False)),
        "not contiguous",
        1,
    ),
    (
        sl.rich_to_features,
        RICH_RECORDS_SCHEMA,
        make_rich_record(make_feature(token="x")),
        "unknown strand token",
        1,
    ),
    (
        sl.normalize_alphabet,
        "alphabet_name string",
        ("INTEGER",),
        "unknown alphabet",
        1,
    ),
    (sl.resolve_alphabet, "alphabet string", (None,), "no alphabet", 1),
]


@pytest.mark.parametrize(("convert", "schema", "rows", "expected"), VALID_CASES)
def test_valid_rows_convert_in_strict_mode_without_shuffle(
    spark, convert, schema, rows, expected
):
    converted_df = spark.createDataFrame(rows, schema).transform(convert)
    assert_rows_equal(converted_df, expected)
    assert "Exchange" not in physical_plan(converted_df)


@pytest.mark.parametrize(
    ("convert", "schema", "row", "message", "n_kept"), VIOLATION_CASES
)
def test_violation_handling_by_stringency(
    spark, tmp_path, convert, schema, row, message, n_kept
):
    # Read from Parquet to verify that predicate pushdown cannot drop the row before it is validated.
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(
        str(tmp_path / "table")
    )
    df = spark.read.parquet(str(tmp_path / "table"))
    with pytest.raises(PySparkException, match=f"{convert.__name__}: .*{message}"):
        convert(df).count()
    for stringency, n_warnings in (("LENIENT", 1), ("SILENT", 0)):
        report = sl.Report()
        assert convert(df, stringency, report).count() == n_kept
        assert sum(report.counts().values()) == n_warnings


def test_lenient_logs_warning_without_report(spark, caplog):
    with caplog.at_level(logging.WARNING, "strandloom"):
        sl.resolve_alphabet(
            spark.createDataFrame([(None,), (None,)], "alphabet string"), "LENIENT"
        ).collect()
        deadline = time.monotonic() + 30
        while "resolve_alphabet" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.05)
    assert "resolve_alphabet violations: 2" in caplog.text


def test_unexecuted_lenient_plans_share_one_background_thread(spark):
    df = spark.createDataFrame([], "alphabet string")
    initial_thread_count = threading.active_count()
    for _ in range(5):
        sl.resolve_alphabet(df, "LENIENT")
    assert threading.active_count() <= initial_thread_count + 1


def test_report_counts_zero_for_pruned_branch_but_propagates_errors(spark, monkeypatch):
    report = sl.Report()
    observed_df = report.watch(spark.range(3), "all", lit(True))
    assert observed_df.join(spark.range(3).limit(0), "id").collect() == []
    assert report.counts() == {"all": 0}
    report.watch(spark.range(3), "all", lit(True)).collect()
    monkeypatch.setattr(
        Observation, "get", mock.PropertyMock(side_effect=Py4JError("lost"))
    )
    with pytest.raises(Py4JError):
        report.counts()


def test_fastq_round_trip_prepends_name_to_header(spark):
    records_df = spark.createDataFrame(
        [("r1 lane 7", "ac", "II")], FASTQ_RECORDS_SCHEMA
    )
    assert_rows_equal(
        records_df.transform(sl.fastq_to_reads).transform(sl.reads_to_fastq),
        [("r1 r1 lane 7", "ac", "II")],
    )


def test_rejects_unknown_stringency(spark):
    with pytest.raises(ValueError, match="lax"):
        sl.resolve_alphabet(spark.createDataFrame([], "alphabet string"), "lax")
