"""Jobs that load the delivered files of one format. Each job first restores the archived text to files."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, md5

from strandloom.plans.warehouse import (
    arrival_month,
    list_delivered_files,
    restore_format,
    restore_alphabet,
)
from strandloom.session import run_concurrently
from strandloom.sources.archive import partition_value, with_file_id
from strandloom.sources.fasta import read_fasta
from strandloom.sources.fastq import fastq_files, scan_fastq
from strandloom.sources.flatfile import (
    read_embl,
    read_embl_features,
    read_genbank,
    read_genbank_features,
)
from strandloom.sources.records import RecordFiles, OnMalformed
from strandloom.storage.files import glob, qualify_uri
from strandloom.storage.scratch import new_scratch_path
from strandloom.validation import Stringency

CODECS = ("none", "gzip", "bzip2", "zstd")

_TRUNCATE_OPTIONS = {
    "on_malformed": OnMalformed.TRUNCATE,
    "with_position": True,
    "volumes": True,
}


def _reject_malformed_files(
    spark: SparkSession, files: RecordFiles, root: str | None
) -> DataFrame:
    files.report_damage(root or new_scratch_path(spark, "refused-files"))
    return with_file_id(files.keep(OnMalformed.REFUSE))


def fastq_reads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load reads from all FASTQ files. Any file with a malformed record is rejected and reported in a table."""
    return _reject_malformed_files(
        spark,
        fastq_files(
            spark, restore_format(spark, data_dir, "FASTQ"), volumes=True
        ).indexed(),
        root,
    )


def fastq_wrapped_reads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load reads from all FASTQ files, allowing line wrapping. Malformed files are rejected and reported in a table."""
    records = scan_fastq(
        spark, restore_format(spark, data_dir, "FASTQ"), wrapped=True, volumes=True
    )
    return _reject_malformed_files(spark, records.stored(), root)


def fastq_skip_malformed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load valid reads from all FASTQ files, even corrupt ones, and write malformed records to a quarantine table."""
    reads_df, malformed_df = fastq_files(
        spark, restore_format(spark, data_dir, "FASTQ"), volumes=True
    ).salvage()
    with_file_id(malformed_df).write.parquet(
        root or new_scratch_path(spark, "quarantine")
    )
    return with_file_id(reads_df)


def _load_format(
    reader: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    file_format: str,
    alphabet: str,
    **options,
) -> DataFrame:
    path = restore_alphabet(spark, data_dir, file_format, alphabet)
    return with_file_id(reader(spark, path, alphabet, **_TRUNCATE_OPTIONS, **options))


def fasta_dna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences from the DNA FASTA files, stopping at each file's first malformed record."""
    return _load_format(read_fasta, spark, data_dir, "FASTA", "DNA")


def fasta_rna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences from the RNA FASTA files, stopping at each file's first malformed record."""
    return _load_format(read_fasta, spark, data_dir, "FASTA", "RNA")


def fasta_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences from the protein FASTA files, stopping at each file's first malformed record."""
    return _load_format(read_fasta, spark, data_dir, "FASTA", "PROTEIN")


def rich_fasta_dna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences like `fasta_dna`, parsing database-style headers into name and description."""
    return _load_format(read_fasta, spark, data_dir, "FASTA", "DNA", header="rich")


def rich_fasta_rna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences like `fasta_rna`, parsing database-style headers into name and description."""
    return _load_format(read_fasta, spark, data_dir, "FASTA", "RNA", header="rich")


def rich_fasta_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences like `fasta_protein`, parsing database-style headers into name and description."""
    return _load_format(read_fasta, spark, data_dir, "FASTA", "PROTEIN", header="rich")


def genbank_dna(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequences of the DNA GenBank files, up to each file's first malformed record."""
    return _load_format(read_genbank, spark, data_dir, "GENBANK", "DNA")


def genbank_rna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences from the RNA GenBank files, stopping at each file's first malformed record."""
    return _load_format(read_genbank, spark, data_dir, "GENBANK", "RNA")


def genbank_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences from the protein GenBank files, stopping at each file's first malformed record."""
    return _load_format(read_genbank, spark, data_dir, "GENBANK", "PROTEIN")


def embl_dna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences from the DNA EMBL files, stopping at each file's first malformed record."""
    return _load_format(read_embl, spark, data_dir, "EMBL", "DNA")


def embl_rna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences from the RNA EMBL files, stopping at each file's first malformed record."""
    return _load_format(read_embl, spark, data_dir, "EMBL", "RNA")


def embl_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequences from the protein EMBL files, stopping at each file's first malformed record."""
    return _load_format(read_embl, spark, data_dir, "EMBL", "PROTEIN")


def genbank_dna_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of the `genbank_dna` records. Multi-segment features use their bounding span."""
    return _load_format(
        read_genbank_features,
        spark,
        data_dir,
        "GENBANK",
        "DNA",
        stringency=Stringency.LENIENT,
    )


def genbank_rna_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of the `genbank_rna` records. Multi-segment features use their bounding span."""
    return _load_format(
        read_genbank_features,
        spark,
        data_dir,
        "GENBANK",
        "RNA",
        stringency=Stringency.LENIENT,
    )


def genbank_protein_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of the `genbank_protein` records. Multi-segment features use their bounding span."""
    return _load_format(
        read_genbank_features,
        spark,
        data_dir,
        "GENBANK",
        "PROTEIN",
        stringency=Stringency.LENIENT,
    )


def embl_dna_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of the `embl_dna` records. Multi-segment features use their bounding span."""
    return _load_format(
        read_embl_features,
        spark,
        data_dir,
        "EMBL",
        "DNA",
        stringency=Stringency.LENIENT,
    )


def embl_rna_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of the `embl_rna` records. Multi-segment features use their bounding span."""
    return _load_format(
        read_embl_features,
        spark,
        data_dir,
        "EMBL",
        "RNA",
        stringency=Stringency.LENIENT,
    )


def embl_protein_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of the `embl_protein` records. Multi-segment features use their bounding span."""
    return _load_format(
        read_embl_features,
        spark,
        data_dir,
        "EMBL",
        "PROTEIN",
        stringency=Stringency.LENIENT,
    )


def compressed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the DNA FASTA files with each codec, load all copies in one scan, and checksum their sequences."""
    root = new_scratch_path(spark, "compressed")
    files = list_delivered_files(spark, data_dir, "DNA").select("file_id")
    run_concurrently(
        spark,
        lambda codec: restore_format(
            spark, data_dir, "FASTA", files, f"{root}/codec={codec}", codec
        ),
        CODECS,
    )
    sequences_df = read_fasta(spark, root, "DNA", **_TRUNCATE_OPTIONS).withColumn(
        "codec", partition_value("codec")
    )
    return with_file_id(sequences_df).select(
        "codec",
        "file_id",
        "record_index",
        "name",
        "length",
        md5("sequence").alias("sequence_md5"),
    )


def filesystem_uri_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the DNA EMBL files by month, load them by directory, glob and URI list, and compute monthly totals."""
    root = qualify_uri(spark, new_scratch_path(spark, "monthly deliveries"))
    files = list_delivered_files(spark, data_dir, "DNA").select(
        "file_id", arrival_month().alias("month")
    )
    restore_format(spark, data_dir, "EMBL", files, root)
    month_paths = glob(spark, root, "month=*")
    # Spark rejects a glob that matches nothing.
    paths_by_kind = {
        "folder": root,
        "glob": f"{root}/month=*/file_id=*" if month_paths else [],
        "list": month_paths,
    }

    def load_by_path_kind(path_kind: str) -> DataFrame:
        return read_embl(
            spark, paths_by_kind[path_kind], "DNA", **_TRUNCATE_OPTIONS
        ).withColumn("path_kind", lit(path_kind))

    return (
        reduce(
            DataFrame.unionByName,
            run_concurrently(spark, load_by_path_kind, paths_by_kind),
        )
        .groupBy("path_kind", partition_value("month").alias("arrival_month"))
        .agg(
            count_distinct("source_file").alias("n_files"),
            count("*").alias("n_sequences"),
            F.sum("length").alias("total_length"),
        )
    )
