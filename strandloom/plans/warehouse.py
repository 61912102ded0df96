"""Load the tables at `<data_dir>/<name>.parquet` and restore the delivered files archived in them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, left, lit, timestamp_add, unix_micros
from pyspark.sql.types import TimestampType

from strandloom import schemas
from strandloom.functions.alphabets import ALPHABETS
from strandloom.schemas import LONG, TEXT, table
from strandloom.sources import fasta
from strandloom.sources.archive import partition_value, restore_files
from strandloom.sources.fastq import fastq_files
from strandloom.sources.flatfile import EMBL, GENBANK, flat_files
from strandloom.sources.records import RecordFiles
from strandloom.sources.scan import scan_text
from strandloom.storage.scratch import new_scratch_path

TIMESTAMP = TimestampType()
_LINES_SCHEMA = table(file_id=LONG, line_no=LONG, line=TEXT)

TABLE_SCHEMAS = {
    # Delivered file metadata, including the alphabet declared by the sender, and file contents with one row per line.
    "seq_files": table(
        file_id=LONG,
        file_name=TEXT,
        file_format=TEXT,
        alphabet=TEXT,
        sample_id=LONG,
        arrived_at=TIMESTAMP,
    ),
    "fastq_lines": _LINES_SCHEMA,
    "fasta_lines": _LINES_SCHEMA,
    "genbank_lines": _LINES_SCHEMA,
    "embl_lines": _LINES_SCHEMA,
    # Records parsed by upstream systems. The two feeds (the tables with an event time) may contain duplicate rows.
    "fastq_records": table(
        table(record_id=LONG, instrument=TEXT, called_at=TIMESTAMP),
        schemas.FASTQ_RECORDS_SCHEMA,
    ),
    "plain_records": table(table(record_id=LONG), schemas.PLAIN_RECORDS_SCHEMA),
    "rich_records": table(
        table(record_id=LONG, revised_at=TIMESTAMP), schemas.RICH_RECORDS_SCHEMA
    ),
    # Data persisted by earlier loads.
    "stored_reads": table(table(read_id=LONG, sample_id=LONG), schemas.READS_SCHEMA),
    "strain_reads": table(table(read_id=LONG, sample_id=LONG), schemas.READS_SCHEMA),
    "stored_sequences": table(
        table(sequence_id=LONG), schemas.SEQUENCES_SCHEMA, taxon=TEXT
    ),
    "stored_features": table(
        feature_id=LONG,
        reference_name=TEXT,
        source=TEXT,
        feature_type=TEXT,
        start_pos=LONG,
        end_pos=LONG,
        strand=TEXT,
        name=TEXT,
    ),
    "sample_sheet": table(sample_id=LONG, sample_name=TEXT, barcode=TEXT, adapter=TEXT),
}

DIALECTS = {"GENBANK": GENBANK, "EMBL": EMBL}
RECORD_MARKERS = {
    "FASTQ": "",
    "FASTA": fasta.RECORD_MARKER,
    "GENBANK": GENBANK.marker,
    "EMBL": EMBL.marker,
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table in `TABLE_SCHEMAS`, renaming span columns to `start` and `end` to match other features tables."""
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return df.withColumnsRenamed({"start_pos": "start", "end_pos": "end"})


def arrival_month() -> Column:
    """Return the UTC month of `arrived_at` as yyyy-MM, regardless of the session time zone."""
    arrived_at_utc = timestamp_add(
        "MICROSECOND", unix_micros("arrived_at"), expr("timestamp_ntz'1970-01-01'")
    )
    return left(arrived_at_utc.cast("string"), lit(7))


def list_delivered_files(
    spark: SparkSession, data_dir: str, *alphabets: str
) -> DataFrame:
    """Return the delivered files whose declared alphabet is in `alphabets`."""
    return load(spark, data_dir, "seq_files").where(col("alphabet").isin(*alphabets))


def restore_format(
    spark: SparkSession,
    data_dir: str,
    file_format: str,
    files_df: DataFrame | None = None,
    path: str | None = None,
    compression: str = "none",
) -> str:
    """Restore the archived files of a format as text and return the output directory; see `restore_files`."""
    path = path or new_scratch_path(spark, file_format.lower())
    restore_files(
        load(spark, data_dir, f"{file_format.lower()}_lines"),
        path,
        RECORD_MARKERS[file_format],
        files_df,
        compression,
    )
    return path


def restore_alphabet(
    spark: SparkSession, data_dir: str, file_format: str, alphabet: str
) -> str:
    """Restore the archived files of a format that declare `alphabet`, and return the output directory."""
    return restore_format(
        spark,
        data_dir,
        file_format,
        list_delivered_files(spark, data_dir, alphabet).select("file_id"),
    )


def scan_delivered_files(
    spark: SparkSession, data_dir: str, file_format: str
) -> RecordFiles:
    """Read all FASTQ files, or all FASTA, GenBank or EMBL files that declare a known alphabet, in a single scan."""
    if file_format == "FASTQ":
        return fastq_files(
            spark, restore_format(spark, data_dir, file_format), volumes=True
        )
    files_df = list_delivered_files(spark, data_dir, *ALPHABETS).select(
        "file_id", "alphabet"
    )
    path = restore_format(spark, data_dir, file_format, files_df)
    if file_format == "FASTA":
        return fasta.fasta_files(spark, path, partition_value("alphabet"), volumes=True)
    scan = scan_text(spark, path, RECORD_MARKERS[file_format], volumes=True)
    return flat_files(scan, DIALECTS[file_format], partition_value("alphabet"))
