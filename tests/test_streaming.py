"""Test that streaming jobs neither lose nor duplicate rows on redelivery or on batch replay after a crash."""

from datetime import UTC, datetime, timedelta

import pytest

from strandloom.plans.warehouse import TABLE_SCHEMAS
from strandloom.sources.flatfile import EMBL
from strandloom.streaming import annotations, reads
from strandloom.streaming.triggers import run_available_now
from tests.support.compare import assert_rows_equal

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)

# Synthetic records. The second batch redelivers the first and includes a record that arrives a year late.
FIRST_BATCH = [(1, "m", NOON, "t/1", "AC", "I!"), (2, "m", None, "bad", "AC", "I")]
SECOND_BATCH = [
    *FIRST_BATCH,
    (3, "m", NOON + timedelta(minutes=10), "t/2", "ACG", "III"),
    (4, "m", NOON.replace(year=2024), "t/2", "A", "I"),
]


@pytest.fixture
def run_with_crash(spark, tmp_path, configure):
    """Run a job over two batches, then restart it from a checkpoint whose last batch was written but not committed."""
    configure("spark.sql.shuffle.partitions", 2)

    def run(write_batch, build_writers):
        root = tmp_path / "root"
        for batch_index in range(2):
            write_batch(batch_index)
            run_available_now(spark, *build_writers(str(root)))
        commit_files = list(root.glob("checkpoints/*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        run_available_now(spark, *build_writers(str(root)))
        assert all(commit_file.exists() for commit_file in commit_files)
        return str(root)

    return run


@pytest.fixture
def run_on_feed(spark, tmp_path, run_with_crash):
    def run(job, table_name="fastq_records", batches=(FIRST_BATCH, SECOND_BATCH)):
        input_dir = str(tmp_path / "inbox")
        schema = TABLE_SCHEMAS[table_name]

        def build_writers(root):
            writers = job(spark.readStream.schema(schema).parquet(input_dir), root)
            return writers if isinstance(writers, tuple) else [writers]

        return run_with_crash(
            lambda i: spark.createDataFrame(batches[i], schema).write.parquet(
                input_dir, "append"
            ),
            build_writers,
        )

    return run


def test_appends_valid_reads_and_quarantines_invalid_records(spark, run_on_feed):
    root = run_on_feed(reads.append_reads)
    assert_rows_equal(
        spark.read.parquet(f"{root}/reads").select("record_id"), [(1,), (3,), (4,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{root}/quarantine").select("record_id", "reason"),
        [(2, "sequence and quality differ in length")],
    )


def test_late_records_update_their_hourly_window(spark, run_on_feed):
    hourly_yield_df = reads.hourly_yield_table(
        spark, run_on_feed(reads.track_hourly_yield)
    ).read()
    assert_rows_equal(
        hourly_yield_df,
        [
            ("m", datetime(2025, 3, 1, 12), 2, 5, 4),
            ("m", datetime(2024, 3, 1, 12), 1, 1, 1),
        ],
    )


def test_pairs_mates_across_restarts(spark, run_on_feed):
    assert_rows_equal(
        spark.read.parquet(f"{run_on_feed(reads.append_mate_pairs)}/mate_pairs"),
        [(1, 3, "t", 600_000_000)],
    )


def test_older_revision_does_not_overwrite_newer(spark, run_on_feed):
    def make_revision(record_id, revised_at, name):
        return record_id, revised_at, name, None, "DNA", "ac", None

    batches = [make_revision(1, NOON, "a"), make_revision(2, NOON, "b")], [
        make_revision(3, None, "a"),
        make_revision(4, NOON, "b"),
    ]
    root = run_on_feed(annotations.track_latest_sequences, "rich_records", batches)
    assert_rows_equal(
        annotations.latest_sequences_table(spark, root)
        .read()
        .select("name", "record_id"),
        [("a", 1), ("b", 4)],
    )


def test_each_watched_file_is_appended_exactly_once(spark, tmp_path, run_with_crash):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    root = run_with_crash(
        lambda batch_index: (input_dir / f"{batch_index}.embl").write_text(
            f"ID   R{batch_index};\nFT   gene            1..5\n//\n"
        ),
        lambda root: [
            annotations.watch_flat_files(spark, str(input_dir), root, EMBL, "DNA")
        ],
    )
    assert_rows_equal(
        annotations.features_store(spark, root)
        .read("features")
        .select("reference_name"),
        [("R0",), ("R1",)],
    )
