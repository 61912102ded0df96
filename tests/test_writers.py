"""Test the writers by checking raw file contents and reading the output back."""

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

import strandloom
from strandloom.schemas import FEATURES, LONG, READS_SCHEMA, SEQUENCES_SCHEMA, table
from strandloom.sinks.text import write_lines
from strandloom.sources import archive
from tests.support.compare import assert_rows_equal

FEW_EXAMPLES = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def read_output_texts(output_dir):
    sorted_paths = sorted(
        output_dir.rglob("part-*"), key=lambda path: (len(str(path)), path)
    )
    return [pa.input_stream(path).read().decode() for path in sorted_paths]


@pytest.mark.parametrize(
    ("codec", "extension"),
    [("none", ".txt"), ("gzip", ".gz"), ("bzip2", ".bz2"), ("zstd", ".zst")],
)
def test_fasta_output_is_wrapped_compressed_and_partitioned(
    spark, tmp_path, codec, extension
):
    rows = [
        ("a", "a b", "DNA", "ACGTA", 0),
        ("p", "x", "PROTEIN", "mk*", 0),
        ("e", None, "DNA", "", 0),
        ("bad", None, "DNA", "x", 0),
    ]
    output_dir = tmp_path / "out"
    report = strandloom.Report()
    sequences_df = spark.createDataFrame(rows, SEQUENCES_SCHEMA).coalesce(1)
    strandloom.write_fasta(
        sequences_df,
        str(output_dir),
        "LENIENT",
        compression=codec,
        width=3,
        folders=["alphabet"],
        report=report,
    )
    assert {path.suffix for path in output_dir.rglob("part-*")} == {extension}
    assert read_output_texts(output_dir) == [">a b\nacg\nta\n>e\n", ">p x\nMK*\n"]
    assert report.counts() == {"write_fasta violations": 1}
    assert_rows_equal(
        strandloom.read_fasta(spark, str(output_dir / "alphabet=DNA"), "DNA").select(
            "sequence"
        ),
        [("acgta",), ("",)],
    )


def test_fastq_writer_rejects_records_that_cannot_be_read_back(spark, tmp_path):
    rows = [
        ("r", "r x", "DNA", "ac", 2, "II"),
        ("r", "two\nlines", "DNA", "ac", 2, "II"),
        ("r", None, "DNA", "ac", 2, "I "),
    ]
    reads_df = spark.createDataFrame(rows, READS_SCHEMA).coalesce(1)
    strandloom.write_fastq(reads_df, str(tmp_path / "lenient"), "SILENT")
    assert read_output_texts(tmp_path / "lenient") == ["@r r x\nac\n+\nII\n"]
    with pytest.raises(Exception, match="write_fastq: line break"):
        strandloom.write_fastq(reads_df, str(tmp_path / "strict"))


def test_writers_do_not_modify_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        strandloom.write_fastq(
            spark.createDataFrame([], READS_SCHEMA), str(tmp_path), compression="zstd"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_every_gff3_file_starts_with_version_header(spark, tmp_path, configure):
    configure("spark.sql.files.maxRecordsPerFile", 2)
    rows = [
        (feature_id, '#"chr 1', None, "gene", 0, 9, "REVERSE", "a;b\t ")
        for feature_id in range(5)
    ]
    strandloom.write_gff3(
        spark.createDataFrame(rows, table(table(feature_id=LONG), FEATURES)).coalesce(
            1
        ),
        str(tmp_path / "out"),
    )
    expected_lines = [
        f'#"chr 1\t.\tgene\t1\t9\t.\t-\t.\tID={feature_id};Name=a%3Bb%09 \n'
        for feature_id in range(5)
    ]
    assert read_output_texts(tmp_path / "out") == [
        "##gff-version 3\n" + "".join(expected_lines[start : start + 2])
        for start in (0, 2, 4)
    ]


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.text(st.characters(codec="utf-8", exclude_characters="\r\n")),
            st.text("@+!~I"),
        ),
        min_size=20,
    )
)
def test_fastq_round_trip_preserves_reads(spark, tmp_path_factory, records):
    reads = [
        ("r", f"r {description}", "DNA", "N" * len(quality), len(quality), quality)
        for description, quality in records
    ]
    path = str(tmp_path_factory.mktemp("trip") / "out")
    strandloom.write_fastq(
        spark.createDataFrame(reads, READS_SCHEMA), path, dedupe_name=True
    )
    assert_rows_equal(strandloom.read_fastq(spark, path), reads)


def test_failed_zstd_export_leaves_no_part_files_or_success_marker(spark, tmp_path):
    reads_df = spark.createDataFrame(
        [("r", None, "DNA", "ac", 2, "II")] * 20 + [("r", None, "DNA", "ac", 2, "I")],
        READS_SCHEMA,
    )
    with pytest.raises(Exception, match="write_fastq"):
        strandloom.write_fastq(reads_df, str(tmp_path / "out"), compression="zstd")
    assert not [*tmp_path.glob("out/part-*"), *tmp_path.glob("out/_SUCCESS")]


def test_checksum_files_are_omitted_only_for_restored_files(spark, tmp_path):
    archived_df = spark.createDataFrame(
        [(7, 0, ">s")], "file_id long, line_no long, line string"
    )
    archive.restore_files(archived_df, str(tmp_path / "restored"))
    write_lines(
        archived_df.withColumnRenamed("line", "value"), str(tmp_path / "exported")
    )
    assert read_output_texts(tmp_path / "restored" / "file_id=7") == [">s\n"]
    assert not [*tmp_path.glob("restored/**/.*.crc")] and [
        *tmp_path.glob("exported/.part-*.crc")
    ]
