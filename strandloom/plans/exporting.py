"""Jobs that write text files and return their contents. Rejected rows are counted and logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, rtrim

from strandloom.plans.warehouse import scan_delivered_files, load
from strandloom.sinks.fasta import write_fasta
from strandloom.sinks.fastq import write_fastq
from strandloom.sinks.gff3 import VERSION_LINE, write_gff3
from strandloom.sources import fasta
from strandloom.sources.archive import partition_value
from strandloom.sources.fastq import FASTQ_FIELDS, group_record_lines, read_fastq
from strandloom.sources.records import OnMalformed
from strandloom.sources.scan import read_text, scan_text
from strandloom.storage.scratch import new_scratch_path
from strandloom.validation import Stringency

LENIENT = Stringency.LENIENT


def _round_trip_fasta(
    spark: SparkSession, sequences: DataFrame, root: str | None, *folders: str
) -> DataFrame:
    path = root or new_scratch_path(spark, "fasta-export")
    write_fasta(sequences, path, LENIENT, folders=folders)
    record_text = concat(lit(fasta.RECORD_MARKER), rtrim("text", lit("\n")))
    records = scan_text(spark, path, fasta.RECORD_MARKER).unnumbered()
    return records.select(
        *(partition_value(name).alias(name) for name in folders),
        record_text.alias("record_text")
    )


def export_fastq(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the stored reads as FASTQ."""
    path = root or new_scratch_path(spark, "fastq-export")
    write_fastq(load(spark, data_dir, "stored_reads"), path, LENIENT)
    return group_record_lines(scan_text(spark, path)).select(
        concat_ws("\n", *FASTQ_FIELDS).alias("record_text")
    )


def export_fasta(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the stored sequences as FASTA."""
    return _round_trip_fasta(spark, load(spark, data_dir, "stored_sequences"), root)


def export_gff3(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the stored features as GFF3."""
    path = root or new_scratch_path(spark, "gff3-export")
    write_gff3(load(spark, data_dir, "stored_features"), path, LENIENT)
    return read_text(spark, path).where(col("value") != VERSION_LINE).toDF("line")


def genbank_to_fasta(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert the GenBank files, each truncated at its first malformed record, to FASTA partitioned by alphabet."""
    return _round_trip_fasta(
        spark,
        scan_delivered_files(spark, data_dir, "GENBANK").keep(OnMalformed.TRUNCATE),
        root,
        "alphabet",
    )


def fastq_to_fasta(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert the well-formed FASTQ records to FASTA, preserving their headers and validating their bases."""
    reads = scan_delivered_files(spark, data_dir, "FASTQ").keep(OnMalformed.SKIP)
    # Clear the name because a read's description already contains its full header.
    return _round_trip_fasta(
        spark, reads.withColumn("name", lit(None).cast("string")), root
    )


def fastq_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the well-formed FASTQ records as gzipped FASTQ and read them back, failing on any malformed record."""
    path = root or new_scratch_path(spark, "fastq-export")
    write_fastq(
        scan_delivered_files(spark, data_dir, "FASTQ").keep(OnMalformed.SKIP),
        path,
        compression="gzip",
    )
    return read_fastq(spark, path)
