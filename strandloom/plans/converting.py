"""Jobs that convert one table into another. All are LENIENT: they log their number of violations once they have run."""

from itertools import product

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_element_at

from strandloom.operators import conversions
from strandloom.plans.warehouse import load
from strandloom.session import run_concurrently
from strandloom.validation import Report, Stringency

LENIENT = Stringency.LENIENT


def fastq_to_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed of FASTQ records as reads."""
    return conversions.fastq_to_reads(
        load(spark, data_dir, "fastq_records").drop("instrument", "called_at"), LENIENT
    )


def reads_to_fastq(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reads as Sanger FASTQ records."""
    return conversions.reads_to_fastq(
        load(spark, data_dir, "stored_reads").drop("sample_id"), LENIENT
    )


def plain_to_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain records as sequences."""
    return conversions.plain_to_sequences(
        load(spark, data_dir, "plain_records"), LENIENT
    )


def rich_to_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annotated records as sequences."""
    return conversions.rich_to_sequences(
        load(spark, data_dir, "rich_records").drop("revised_at"), LENIENT
    )


def sequences_to_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sequences as plain records, with their one annotation shown as a column."""
    records = conversions.sequences_to_plain(
        load(spark, data_dir, "stored_sequences").drop("taxon"), LENIENT
    )
    key = conversions.DESCRIPTION_KEY
    return records.withColumn(key, try_element_at("annotations", lit(key))).drop(
        "annotations"
    )


def rich_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of the annotated records."""
    return conversions.rich_to_features(
        load(spark, data_dir, "rich_records").drop("revised_at"), LENIENT
    )


def normalize_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alphabet label of each plain record."""
    names = load(spark, data_dir, "plain_records").select("record_id", "alphabet_name")
    return conversions.normalize_alphabet(names, LENIENT)


def resolve_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alphabet name of each stored sequence."""
    labels = load(spark, data_dir, "stored_sequences").select("sequence_id", "alphabet")
    return conversions.resolve_alphabet(labels, LENIENT)


def stringency_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three conversions under each stringency: which fail, and how many rows and warnings the others give."""
    inputs = {
        conversions.reads_to_fastq: "stored_reads",
        conversions.plain_to_sequences: "plain_records",
        conversions.sequences_to_plain: "stored_sequences",
    }

    def outcome(trial: tuple) -> tuple:
        convert, stringency = trial
        report = Report()
        try:
            n_rows = convert(
                load(spark, data_dir, inputs[convert]), stringency, report
            ).count()
        except PySparkException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            return convert.__name__, stringency.value, True, None, None
        return (
            convert.__name__,
            stringency.value,
            False,
            n_rows,
            sum(report.counts().values()),
        )

    return spark.createDataFrame(
        run_concurrently(spark, outcome, list(product(inputs, Stringency))),
        "conversion string, stringency string, failed boolean, n_rows long, n_warnings long",
    )
