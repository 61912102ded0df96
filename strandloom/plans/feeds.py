"""Jobs that replay a recorded feed through a streaming job and return its output table.

The feed is written to an input directory in batches. After each batch, the streaming job is rebuilt, resumes from
its checkpoint, processes the available data and stops, as it would under a scheduler.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from strandloom.operators.feature_stats import total_length
from strandloom.plans.warehouse import list_delivered_files, load, restore_format
from strandloom.schemas import READS_SCHEMA
from strandloom.sources.archive import with_file_id
from strandloom.sources.flatfile import GENBANK
from strandloom.storage.scratch import new_scratch_path
from strandloom.streaming import annotations, reads
from strandloom.streaming.triggers import run_available_now


def _split_into_batches(rows: DataFrame, key: str, n: int) -> list[DataFrame]:
    """Split the rows into `n` batches by the hash of `key`, ignoring event time."""
    return [
        rows.where(pmod(xxhash64(key), lit(n)) == batch_index)
        for batch_index in range(n)
    ]


def _replay_feed(
    feed: DataFrame,
    job: Callable[[DataFrame, str], DataStreamWriter | Sequence[DataStreamWriter]],
) -> str:
    """Run a streaming job over a recorded feed and return the root directory of its output tables."""
    spark = feed.sparkSession
    root = new_scratch_path(spark, job.__name__)
    for batch_df in _split_into_batches(feed, "record_id", 2):
        batch_df.write.mode("append").parquet(f"{root}/inbox")
        writers = job(
            spark.readStream.schema(feed.schema).parquet(f"{root}/inbox"), root
        )
        run_available_now(
            spark, *(writers if isinstance(writers, Sequence) else [writers])
        )
    return root


def stream_fastq_to_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid FASTQ record in the feed to a reads table exactly once, and quarantine invalid records."""
    root = _replay_feed(load(spark, data_dir, "fastq_records"), reads.append_reads)
    return spark.read.parquet(f"{root}/reads").select("record_id", *READS_SCHEMA.names)


def stream_hourly_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly yield and base quality per instrument, updating earlier hours when late records arrive."""
    root = _replay_feed(
        load(spark, data_dir, "fastq_records"), reads.track_hourly_yield
    )
    return reads.hourly_yield_table(spark, root).read()


def stream_mate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join first and second mates in the feed that were base-called within ten minutes of each other."""
    feed = load(spark, data_dir, "fastq_records").select(
        "record_id", "called_at", "description"
    )
    return spark.read.parquet(
        f"{_replay_feed(feed, reads.append_mate_pairs)}/mate_pairs"
    )


def stream_latest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision per name into a sequences table from annotated records that arrive out of order."""
    root = _replay_feed(
        load(spark, data_dir, "rich_records"), annotations.track_latest_sequences
    )
    return annotations.latest_sequences_table(spark, root).read()


def stream_genbank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder while the DNA GenBank files arrive, append their features, and count them by file and type."""
    root = new_scratch_path(spark, "watched-genbank")
    file_ids_df = list_delivered_files(spark, data_dir, "DNA").select("file_id")
    for batch_index, batch_df in enumerate(
        _split_into_batches(file_ids_df, "file_id", 3)
    ):
        restore_format(
            spark, data_dir, "GENBANK", batch_df, f"{root}/inbox/delivery={batch_index}"
        )
        run_available_now(
            spark,
            annotations.watch_flat_files(
                spark, f"{root}/inbox", root, GENBANK, "DNA", volumes=True
            ),
        )
    return (
        with_file_id(annotations.features_store(spark, root).read("features"))
        .groupBy("file_id", "feature_type")
        .agg(
            count("*").alias("n_features"),
            count_distinct("reference_name").alias("n_references"),
            total_length(),
        )
    )
