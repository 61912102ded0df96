"""Tests that many small files need few tasks, even in a session the library did not configure. All data is synthetic."""

import pytest

import strandloom
from strandloom.session import LISTING_PARALLELISM_KEY
from strandloom.sources.flatfile import GENBANK
from strandloom.streaming import annotations
from strandloom.streaming.triggers import run_available_now
from tests.support.compare import spark_work

GENBANK_RECORD = "LOCUS       DEMO\nFEATURES             Location/Qualifiers\n     gene            1..4\nORIGIN\n 1 acgt\n//\n"


@pytest.fixture
def n_files(spark, tmp_path, configure):
    """Write one file per partition directory in `inbox`, reset listing parallelism to Spark's default, and return the count."""
    count = 12 * spark.sparkContext.defaultParallelism + 32
    for file_id in range(count):
        (tmp_path / "inbox" / f"file_id={file_id}").mkdir(parents=True)
        (tmp_path / "inbox" / f"file_id={file_id}" / "records.gb").write_text(
            GENBANK_RECORD
        )
    configure("spark.sql.files.maxPartitionBytes", "16m")
    configure(LISTING_PARALLELISM_KEY, 1)
    spark.conf.unset(LISTING_PARALLELISM_KEY)
    return count


def test_batch_load_lists_and_reads_small_files_in_few_tasks(spark, tmp_path, n_files):
    with spark_work(spark) as metrics:
        assert (
            strandloom.read_genbank(spark, str(tmp_path / "inbox"), "DNA").count()
            == n_files
        )
    assert metrics["most_tasks"] <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING_PARALLELISM_KEY, None) is None


def test_streaming_load_lists_and_reads_small_files_in_few_tasks(
    spark, tmp_path, n_files
):
    with spark_work(spark) as metrics:
        run_available_now(
            spark,
            annotations.watch_flat_files(
                spark, str(tmp_path / "inbox"), str(tmp_path), GENBANK, "DNA"
            ),
        )
    assert metrics["most_tasks"] <= max(2 * spark.sparkContext.defaultParallelism, 8)
    assert (
        annotations.features_store(spark, str(tmp_path)).read("features").count()
        == n_files
    )
