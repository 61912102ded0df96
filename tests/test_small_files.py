"""Tests that the small-file fast path matches the regular reader. All records, including malformed ones, are synthetic."""

import bz2
import gzip
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, substring_index

from strandloom.plans import deliveries
from strandloom.sources import splits
from strandloom.sources.scan import scan_text
from tests.support.compare import assert_rows_equal, physical_plan, collect_rows

BOM = b"\xef\xbb\xbf"


def pieces(spark, input_dir, marker):
    df = scan_text(spark, str(input_dir), marker).rows
    return df.withColumn("text", F.hex("text"))


@pytest.mark.parametrize("marker", ["", ">", "LOCUS", "é"])
def test_binary_file_scan_splits_records_like_text_scan(
    spark, tmp_path, monkeypatch, marker
):
    rng = random.Random(marker)
    delimiter = b"\n" + marker.encode()
    fragments = [
        delimiter,
        delimiter,
        marker.encode(),
        b"\n",
        b"\r",
        b"\r\n",
        b"LO",
        "é€".encode(),
        b"\xff",
        b"\xe2",
        BOM,
    ]
    contents = [
        b"",
        BOM,
        BOM + b"\n",
        b"\n",
        b"\r",
        delimiter,
        BOM + delimiter,
        delimiter * 2,
    ]
    contents += [
        b"".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"file {i}").write_bytes(content)
    binary_scan_df = pieces(spark, tmp_path, marker)
    assert "FileScan binaryFile" in physical_plan(
        binary_scan_df
    ) and "FileScan text" not in physical_plan(binary_scan_df)
    monkeypatch.setattr(splits, "MAX_ROW_BYTES", 0)
    text_scan_df = pieces(spark, tmp_path, marker)
    assert binary_scan_df.dtypes == text_scan_df.dtypes
    assert_rows_equal(binary_scan_df, collect_rows(text_scan_df))


def test_reads_compressed_and_large_files_mixed_with_small_files(
    spark, tmp_path, configure
):
    configure("spark.sql.files.minPartitionNum", 2)
    configure("spark.sql.files.openCostInBytes", 100)
    text = b">a\nAC\n>b\nGT\n"
    files = {
        "x.fa": text,
        "long.fa": text * 50,
        "x.bz2": bz2.compress(text),
        "x.gz": gzip.compress(text),
    }
    for name, content in {**files, "x.GZIP": files["x.gz"]}.items():
        (tmp_path / name).write_bytes(content)
    df = scan_text(spark, str(tmp_path), ">").placed()
    counts = df.groupBy(substring_index("source_file", "/", -1)).agg(
        count_distinct("index")
    )
    assert_rows_equal(
        counts,
        [("x.fa", 2), ("long.fa", 100), ("x.bz2", 2), ("x.gz", 2), ("x.GZIP", 2)],
    )


def test_feature_contiguity_uses_binary_file_scan_for_small_files(
    odd_tables, configure
):
    configure("spark.sql.files.minPartitionNum", 1)
    plan = physical_plan(odd_tables.run(deliveries.feature_contiguity))
    assert "FileScan binaryFile" in plan and "FileScan text" not in plan
