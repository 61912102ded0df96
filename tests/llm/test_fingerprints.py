import re
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from strandloom.llm import fingerprints as prints
from strandloom.llm.fingerprints import N_LANES, fingerprint
from strandloom.llm.neighbours import with_next_document
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support.compare import assert_rows_equal, physical_plan


def make_paragraphs(*numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def create_fingerprints_df(spark, *texts):
    """Return a single-row DataFrame with one fingerprint column per text, named `a`, `b` and `c`."""
    df = spark.createDataFrame(
        [texts], ", ".join(f"{name} string" for name in "abc"[: len(texts)])
    )
    return df.select(*(fingerprint(name).alias(name) for name in df.columns))


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    row = create_fingerprints_df(
        spark,
        make_paragraphs(1, 2, 2),
        make_paragraphs(2, 1, 2) + "\n\n",
        make_paragraphs(1, 2),
    ).first()
    assert row.a == row.b != row.c and len(row.a) == N_LANES


def test_add_and_subtract_update_fingerprints_incrementally(spark):
    df = create_fingerprints_df(
        spark, make_paragraphs(1, 3), make_paragraphs(2, 3), make_paragraphs(1, 2, 3, 3)
    )
    assert all(
        df.select(
            prints.add_fingerprint("a", "b") == col("c"),
            prints.subtract_fingerprint("c", "b") == col("a"),
        ).first()
    )


def test_lanes_wrap_on_overflow(spark):
    total = prints.add_fingerprint(lit([2**31 - 1, -1]), lit([1, -1]))
    assert tuple(
        spark.range(1).select(total, prints.fingerprint_to_hex(total)).first()
    ) == ([-(2**31), -2], "80000000FFFFFFFE")


def test_estimate_similarity_approximates_paragraph_jaccard(spark):
    shifts = [0, 300, 1000, 2000, 3000]
    rows = [
        (make_paragraphs(*range(3000)), make_paragraphs(*range(shift, shift + 3000)))
        for shift in shifts
    ]
    pairs_df = spark.createDataFrame(
        [*rows, (None, ""), ("", "x")], "a string, b string"
    )
    estimates = [
        row[0]
        for row in pairs_df.select(
            prints.estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert estimates[:5] == pytest.approx(
        [(3000 - shift) / (3000 + shift) for shift in shifts], abs=0.12
    )
    assert (estimates[0], *estimates[5:]) == (1, 1, 0)


def test_distinct_texts_get_distinct_fingerprints_without_udf_or_shuffle(spark):
    result_df = prints.with_fingerprints(
        table(spark, [*EDGE_CASE_TEXTS, *map(str, range(500))])
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
    actual = [tuple(row.fingerprint) for row in result_df.collect()]
    assert (
        actual[0] == actual[1] == (0,) * N_LANES and len(set(actual)) == len(actual) - 1
    )


def test_aggregated_fingerprint_matches_concatenated_text(spark):
    rows = [
        ("x", make_paragraphs(1, 2)),
        ("x", make_paragraphs(3)),
        ("x", None),
        (None, make_paragraphs(3, 2, 1)),
    ]
    aggregated_df = prints.aggregate_fingerprints(
        prints.with_fingerprints(spark.createDataFrame(rows, ["key", "text"])), "key"
    )
    expected = create_fingerprints_df(spark, make_paragraphs(1, 2, 3)).first().a
    assert dict(aggregated_df.collect()) == {"x": expected, None: expected}


def spark_xxhash64(*parts):
    """Reproduce Spark's `xxhash64`, which seeds each argument's hash with the previous argument's hash."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def expected_lanes(text):
    totals = np.zeros((prints.N_HASHES, prints.LANES_PER_HASH))
    for paragraph in filter(None, text.split("\n")):
        for seed, lane in np.ndindex(totals.shape):
            lane_key = (
                spark_xxhash64((seed + 1).to_bytes(4, "little"), paragraph.encode())
                ^ lane + 1
            )
            totals[seed, lane] += (
                spark_xxhash64(lane_key.to_bytes(8, "little", signed=True))
                >> 64 - prints.VALUE_BITS
                | 1
            )
    return totals.ravel()


def test_with_next_document_preserves_other_columns(spark):
    documents_df = table(spark, "abc").withColumns(
        {"guest": lit(1), "home": lit(2), "next": lit(3)}
    )
    paired_df = with_next_document(documents_df).withColumn("next", col("next.text"))
    assert_rows_equal(
        paired_df, [(0, "a", 1, 2, "c"), (1, "b", 1, 2, "a"), (2, "c", 1, 2, "b")]
    )
