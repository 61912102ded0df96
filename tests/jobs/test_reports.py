"""Test that the side outputs written by jobs can be read back."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from strandloom.plans import features, reads, sequences
from tests.support.compare import assert_rows_equal


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "out")


def test_demultiplexed_reads_are_partitioned_by_sample(odd_tables, root, tmp_path):
    rows = odd_tables.run(reads.demultiplex_reads, root=root).collect()
    expected = Counter(
        (f"sample={row.sample_id or 'unassigned'}", row.record_id) for row in rows
    )
    files = tmp_path.glob("out/*/*.parquet")
    written = Counter(
        (path.parent.name, record_id)
        for path in files
        for record_id in pq.read_table(path)["record_id"].to_pylist()
    )
    assert written == expected
    assert len({partition for partition, _ in expected}) > 2


def test_held_out_accuracy_is_written_and_logged(spark, sample_tables, root, caplog):
    taxa = {
        row.sequence_id: row.taxon
        for row in sample_tables.rows("stored_sequences")
        if row.taxon is not None
    }
    rows = (
        sample_tables.run(sequences.taxon_classifier, root=root)
        .where("held_out")
        .collect()
    )
    accuracy = np.mean(
        [
            row.predicted_taxon == taxa[row.sequence_id]
            for row in rows
            if row.sequence_id in taxa
        ]
    )
    assert_rows_equal(
        spark.read.parquet(root), [("held_out_accuracy", float(accuracy))]
    )
    assert "held_out_accuracy" in caplog.text


def test_held_out_roc_auc_is_written_and_logged(spark, sample_tables, root, caplog):
    rows = (
        sample_tables.run(features.coding_classifier, root=root)
        .where("held_out")
        .collect()
    )
    auc = np.mean(
        [
            np.sign(a.score - b.score) / 2 + 0.5
            for a in rows
            for b in rows
            if a.coding > b.coding
        ]
    )
    assert tuple(spark.read.parquet(root).first()) == (
        "held_out_roc_area",
        pytest.approx(auc),
    )
    assert "held_out_roc_area" in caplog.text
