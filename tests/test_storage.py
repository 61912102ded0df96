"""Tests that tables stay consistent across interrupted and repeated runs."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from strandloom.operators import releases
from strandloom.plans import deliveries
from strandloom.schemas import LONG, TEXT, table
from strandloom.sources.ingest import FastqIngest
from strandloom.storage import files, scratch
from strandloom.storage.keyed import KeyedTable
from strandloom.storage.store import Store
from strandloom.streaming.upsert import UpsertTable
from tests.support.compare import assert_rows_equal, collect_rows

ID_SCHEMA = table(id=LONG)


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the scratch directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_scratch_path_uses_configured_checkpoint_dir(master):
    session = make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(session, "x").startswith("hdfs:///shared/x-")


def test_only_local_session_falls_back_to_temp_dir():
    session = make_stub_session("local[2]", {})
    first, second = (Path(scratch.new_scratch_path(session, "x")) for _ in range(2))
    assert first != second and first.parent == second.parent and first.parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_stub_session("yarn", {}), "x")


def test_drop_materialized_only_drops_scratch_tables_from_current_run(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3), "own")
    saved_df = scratch.save(spark.range(3), str(tmp_path / "kept"))
    table_dir = Path(scratch_df.inputFiles()[0].removeprefix("file://")).parent
    scratch.drop_materialized(scratch_df)
    with pytest.raises(KeyError):
        scratch.drop_materialized(saved_df)
    assert (
        table_dir.parent.is_dir() and not table_dir.exists() and saved_df.count() == 3
    )


def test_append_is_idempotent_and_replace_preserves_snapshots(spark, tmp_path):
    store = Store(spark, f"file://{tmp_path}/a [store]", ids=ID_SCHEMA)
    assert_rows_equal(store.read("ids"), [])
    for batch_id in (0, 1, 1, 0):
        store.append(batch_id, ids=spark.range(batch_id, batch_id + 1))
    snapshot_df = store.read("ids")
    store.replace(ids=snapshot_df.select((col("id") + 10).alias("id")))
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert_rows_equal(store.read("ids"), [(10,), (11,)])


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path), first=ID_SCHEMA, second=ID_SCHEMA)
    store.replace(first=spark.range(1), second=spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            first=spark.range(5),
            second=spark.range(5).select(raise_error("stopped").alias("id")),
        )
    assert_rows_equal(store.read("first"), [(0,)])
    assert_rows_equal(store.read("second"), [(0,)])


def test_upsert_keeps_highest_version_across_compaction(spark, tmp_path):
    schema = table(key=LONG, version=LONG)
    upsert_table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], ["version"], compact_every=2
    )
    for rows in (
        [(1, 5), (None, None)],
        [(1, 3), (2, 1)],
        [(None, 0)],
        [(2, 2), (1, None)],
    ):
        upsert_table.upsert(spark.createDataFrame(rows, schema))
    assert_rows_equal(upsert_table.read(), [(1, 5), (2, 2), (None, 0)])
    assert len(upsert_table.store.commits()) == 2


@pytest.mark.parametrize(
    "job",
    [
        deliveries.sequence_catalog,
        deliveries.sequence_release_upsert,
        deliveries.feature_release_replace,
    ],
)
def test_job_is_idempotent(odd_tables, tmp_path, job):
    first_run_rows = collect_rows(
        odd_tables.run(job, root=str(tmp_path)).drop("action")
    )
    assert_rows_equal(
        odd_tables.run(job, root=str(tmp_path)).drop("action"), first_run_rows
    )


def test_merging_single_record_release_writes_one_row(spark, tmp_path):
    columns = [
        "string(id) name",
        "string(null) description",
        "'DNA' alphabet",
        "'ACGT' sequence",
        "4L length",
    ]
    initial_df = spark.range(5_000).selectExpr(*columns)
    sequences = releases.sequence_table(spark, str(tmp_path))
    sequences.overwrite(releases.with_content_hash(initial_df))
    for residues, action in [
        ("acgt", "unchanged"),
        ("ttgt", "updated"),
        ("ttgt", "unchanged"),
    ]:
        existing_files = set(tmp_path.glob("*/*/*.parquet"))
        releases.merge_sequences(
            sequences,
            initial_df.where("name = '7'").withColumn("sequence", lit(residues)),
        )
        new_files = set(tmp_path.glob("*/*/*.parquet")) - existing_files
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in new_files
                if path.parent.name == "rows"
            )
            == 1
        )
        assert_rows_equal(sequences.last_keys(), [("7", action)])
        assert_rows_equal(
            sequences.read().groupBy("sequence").count(),
            [("ACGT", 4_999), (residues, 1)],
        )


def test_replace_keys_is_atomic_and_survives_compaction(spark, tmp_path):
    schema = table(key=TEXT, value=LONG)
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, table(key=TEXT), compact_every=2
    )
    expected = [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    keyed_table.overwrite(spark.createDataFrame(expected, schema))
    for keys, rows in [
        ("a", []),
        ("bc", [("b", 4), ("b", 4), ("c", 5)]),
        ("ac", [("a", 6)]),
    ]:
        keys_df = spark.createDataFrame(list(zip(keys)), ["key"])
        new_rows_df = spark.createDataFrame(rows, schema)
        with pytest.raises(Exception, match="stopped"):
            keyed_table.replace_keys(
                keys_df.withColumn("key", raise_error("stopped")), new_rows_df
            )
        assert_rows_equal(keyed_table.read(), expected)
        keyed_table.replace_keys(keys_df, new_rows_df)
        expected = [row for row in expected if row[0] not in set(keys)] + rows
    assert_rows_equal(keyed_table.read(), expected)
    active_dirs = {commit.folder for commit in keyed_table.store.commits()}
    assert (
        len(active_dirs) == 2
        and len(keyed_table.store.superseded()) >= 5
        and not active_dirs & set(keyed_table.store.superseded())
    )


def test_ingest_recovers_from_interruption_before_commit(spark, tmp_path, monkeypatch):
    def write_input_file(batch, file_id, text):
        partition_dir = tmp_path / "inbox" / f"batch={batch}" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "reads.fq").write_text(text)

    def interrupt(*_):
        raise InterruptedError

    def make_manifest(*rows):
        return spark.createDataFrame(rows, "file_id long, batch string")

    # The reads are synthetic, and the second file is intentionally truncated.
    write_input_file("jan", 1, "@a\nAC\n+\nII\n")
    write_input_file("jan", 2, "@b\nAC\n+\nII\n@c\n")
    write_input_file("feb", 3, "@d\nAC\n+\nII\n")
    write_input_file("feb", 4, "@e\nAC\n+\nII\n")
    ingest = FastqIngest(spark, str(tmp_path / "inbox"), str(tmp_path / "store"))
    manifest = make_manifest((1, "jan"), (2, "jan"), (3, "feb"))
    ingest.load_batch(manifest, "jan")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", interrupt)
        ingest.load_pending(manifest)

    # Add a corrupt file so that reprocessing the January batch would fail.
    (tmp_path / "inbox" / "batch=jan" / "file_id=1" / "more.gz").write_text("not gzip")
    ingest.load_pending(manifest)
    assert_rows_equal(ingest.store.read("reads").select("name"), "ad")
    ingest.load_pending(manifest.union(make_manifest((4, "feb"))))
    assert_rows_equal(ingest.store.read("reads").select("name"), "ade")
    ledger = ingest.store.read("ledger").select("file_id", "status", "first_malformed")
    assert_rows_equal(
        ledger,
        [
            (1, "loaded", None),
            (2, "refused", 1),
            (3, "loaded", None),
            (4, "loaded", None),
        ],
    )
