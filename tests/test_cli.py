import pyarrow.parquet as pq
import pytest

from strandloom.cli import main


@pytest.fixture(autouse=True)
def keep_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "UTC")


def test_load_then_export(tmp_path, caplog):
    # Synthetic file whose second record is deliberately malformed.
    (tmp_path / "in.fa").write_text(">a first\nACGU\n>b\nxx\n")
    main(
        [
            "load",
            "fasta",
            str(tmp_path / "in.fa"),
            "--alphabet",
            "RNA",
            "--on-malformed",
            "skip",
            "--output",
            str(tmp_path / "table"),
        ]
    )
    main(["export", "fasta", str(tmp_path / "table"), str(tmp_path / "out")])
    assert [path.read_text() for path in (tmp_path / "out").glob("part-*")] == [
        ">a first\nacgu\n"
    ]
    assert "malformed records skipped: 1" in caplog.text


def test_audit(tmp_path):
    # Synthetic file whose second record is deliberately truncated.
    (tmp_path / "in.gb").write_text("LOCUS A\n//\nLOCUS B\nLOCUS C\n//\n")
    main(
        [
            "audit",
            "genbank",
            str(tmp_path / "in.gb"),
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    [row] = pq.read_table(tmp_path / "audit").to_pylist()
    assert (row["n_records"], row["first_malformed"], row["kept_skip"]) == (3, 1, 2)


def test_list_and_run_jobs(odd_tables, capsys):
    main(["jobs"])
    assert (
        "feature_strand_summary    From the DNA GenBank files"
        in capsys.readouterr().out
    )
    main(["run", "resolve_alphabet", odd_tables.folder])
    assert "alphabet_name" in capsys.readouterr().out
