"""Test inputs that mix single-volume and multi-volume files. All records, including malformed ones, are synthetic."""

import pytest
from pyspark.sql.functions import substring_index, url_decode

from strandloom.sources.fastq import fastq_files
from strandloom.sources.scan import compute_file_fingerprints
from tests.support.compare import assert_rows_equal, physical_plan
from tests.test_loaders import measure_bytes_read

FASTQ_RECORD = "@r\nACGT\n+\nIIII\n"


def file_name_column():
    return substring_index("source_file", "/", -1)


def write_input_files(root, contents_by_path):
    for relative_path, content in contents_by_path.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_text(content)
    return str(root)


@pytest.mark.parametrize("min_tasks", [1, 100])
def test_multi_volume_file_adds_no_index_scan_of_single_volume_files(
    spark, tmp_path, configure, min_tasks
):
    configure("spark.sql.files.minPartitionNum", min_tasks)
    # Use long reads so the stored index is a negligible share of the bytes read.
    long_read = FASTQ_RECORD.replace("ACGT", "ACGT" * 100).replace("IIII", "IIII" * 100)
    single_volume_files = {
        f"whole{n}/reads.fq": long_read * 500 + "@cut short\n" for n in range(3)
    }
    volume_files = {
        "long/volume=9/reads.fq": FASTQ_RECORD + FASTQ_RECORD[:8],
        "long/volume=10/reads.fq": FASTQ_RECORD[8:] + "@cut short\n",
    }
    files = fastq_files(
        spark,
        write_input_files(tmp_path, single_volume_files | volume_files),
        volumes=True,
    )
    assert (
        round(
            measure_bytes_read(spark, lambda: files.salvage()[0])
            / sum(map(len, single_volume_files.values()))
        )
        == 1
    )
    reads_df, malformed_df = files.salvage()
    read_counts = {"whole0": 500, "whole1": 500, "whole2": 500, "long": 2}
    expected_positions = [
        (name, n) for name in read_counts for n in range(read_counts[name])
    ]
    assert_rows_equal(
        reads_df.select(file_name_column(), "record_index"), expected_positions
    )
    assert_rows_equal(
        malformed_df.select(file_name_column(), "record_index"), read_counts.items()
    )


@pytest.mark.parametrize("second", ["long/b.fq", "long/volume=1/a.fq"])
def test_volume_outside_volume_directory_is_not_treated_as_standalone_file(
    spark, tmp_path, second
):
    path = write_input_files(
        tmp_path,
        {
            "whole/a.fq": FASTQ_RECORD,
            "long/a.fq": FASTQ_RECORD + FASTQ_RECORD[:8],
            second: FASTQ_RECORD[8:],
        },
    )
    reads_df, malformed_df = fastq_files(spark, path, volumes=True).salvage()
    assert_rows_equal(
        reads_df.select(file_name_column(), "record_index"),
        [("whole", 0), ("long", 0), ("long", 1)],
    )
    assert malformed_df.isEmpty()


def test_fingerprints_resolve_source_file_without_per_line_regex(spark, tmp_path):
    single_volume_dirs = ["a b", "volume=x", "volume=", "my-volume=1", "volume=2/inner"]
    single_volume_files = {
        f"{directory}/volume=3.fq": FASTQ_RECORD for directory in single_volume_dirs
    }
    assert "regexp_replace" not in physical_plan(
        compute_file_fingerprints(
            spark, write_input_files(tmp_path, single_volume_files), volumes=True
        )
    )
    volume_files = {
        "long/volume=9/reads.fq": FASTQ_RECORD[:8],
        "long/volume=10/reads.fq": FASTQ_RECORD[8:],
    }
    fingerprints_df = compute_file_fingerprints(
        spark, write_input_files(tmp_path, volume_files), volumes=True
    )
    relative_dir_col = url_decode(
        substring_index("source_file", f"{tmp_path.name}/", -1)
    )
    assert_rows_equal(
        fingerprints_df.select(relative_dir_col, "n_lines"),
        [(directory, 4) for directory in [*single_volume_dirs, "long"]],
    )
    assert fingerprints_df.drop("source_file").distinct().count() == 1
