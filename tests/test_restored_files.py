"""Tests that restoring archived files to a mounted directory avoids Hadoop's per-file overhead. All data is synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from strandloom.plans import deliveries, loading
from strandloom.sinks import text
from strandloom.sources.archive import restore_files
from tests.support.compare import spark_work

JOBS = [
    deliveries.annotated_release_load,
    deliveries.feature_contiguity,
    deliveries.genbank_embl_agreement,
    loading.fastq_skip_malformed,
    deliveries.resent_files,
]


@pytest.fixture
def without_text_writer(monkeypatch):
    def fail_on_write(*_, **__):
        raise AssertionError("the files went through Hadoop's commit protocol")

    monkeypatch.setattr(DataFrameWriter, "text", fail_on_write)


def read_file_contents(root):
    return {
        str(path.parent.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_files_are_restored_verbatim_across_batches(
    spark, tmp_path, configure, without_text_writer
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = [(1, n, line) for n, line in enumerate(["é\r", "", None, "c", "d"])] + [
        (-2, 0, "x"),
        (3, 0, "y"),
    ]
    lines = spark.createDataFrame(rows[::-1], "file_id long, line_no long, line string")
    files = spark.createDataFrame(
        [(1, "a/b c"), (-2, None)], "file_id long, label string"
    )
    restore_files(lines, str(tmp_path / "out"), files=files)
    assert read_file_contents(tmp_path / "out") == {
        "label=a%2Fb c/file_id=1": "é\r\n\n\nc\nd\n".encode(),
        "label=__HIVE_DEFAULT_PARTITION__/file_id=-2": b"x\n",
    }
    with pytest.raises(FileExistsError):
        restore_files(lines, str(tmp_path / "out"))


def test_restore_shuffles_lines_of_selected_files_once(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = spark.range(4_000).selectExpr(
        "id % 4 as file_id", "id div 4 as line_no", "'acgt' as line"
    )
    files = spark.createDataFrame(
        [(1, "DNA"), (2, "RNA")], "file_id long, alphabet string"
    )
    with spark_work(spark) as metrics:
        restore_files(lines, str(tmp_path / "out"), files=files)
    assert metrics["shuffled_rows"] <= 2_000 + spark.sparkContext.defaultParallelism
    partition_dirs = ["alphabet=DNA/file_id=1", "alphabet=RNA/file_id=2"]
    assert read_file_contents(tmp_path / "out") == dict.fromkeys(
        partition_dirs, b"acgt\n" * 1_000
    )


def test_task_retry_does_not_duplicate_files(tmp_path):
    batch = pa.record_batch(
        {"folder": ["a", "a", "b"], "line": [b"1\n", b"2\n", b"3\n"]}
    )
    for _ in range(2):
        list(text._write_partition_files(iter([batch]), str(tmp_path)))
    assert (
        read_file_contents(tmp_path) == {"a": b"1\n2\n", "b": b"3\n"}
        and len(list(tmp_path.glob("*/*"))) == 2
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_restores_files_without_hadoop_commit_protocol(
    odd_tables, without_text_writer, job
):
    assert odd_tables.run(job).columns
