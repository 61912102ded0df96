"""Streaming jobs that keep the sequence and feature tables up to date as annotated records arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampType

from strandloom.operators.conversions import rich_to_sequences
from strandloom.schemas import FEATURES, LONG, POSITION_SCHEMA, SEQUENCES_SCHEMA, table
from strandloom.sources.flatfile import Dialect, extract_features, flat_files
from strandloom.sources.records import OnMalformed
from strandloom.sources.scan import scan_batch, stream_text
from strandloom.storage.store import Store
from strandloom.streaming.upsert import UpsertTable
from strandloom.validation import Stringency

REVISED_SEQUENCES = table(SEQUENCES_SCHEMA, record_id=LONG, revised_at=TimestampType())
ARRIVED_FEATURES = table(POSITION_SCHEMA, table(feature_index=LONG), FEATURES)


def latest_sequences_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the sequences table maintained by `track_latest_sequences`."""
    return UpsertTable(
        spark,
        f"{root}/sequences",
        REVISED_SEQUENCES,
        ["name"],
        ["revised_at", "record_id"],
    )


def track_latest_sequences(feed: DataFrame, root: str) -> DataStreamWriter:
    """Return a writer that upserts the latest revision for each name, ordered by `revised_at`, then `record_id`.

    `feed` is a stream of annotated records. The table is the only state, so late data is never dropped by a watermark.
    """
    sequences_df = rich_to_sequences(
        feed.where(col("name").isNotNull()), Stringency.LENIENT
    )
    writer = sequences_df.writeStream.option(
        "checkpointLocation", f"{root}/checkpoints/sequences"
    )
    target_table = latest_sequences_table(feed.sparkSession, root)
    return writer.foreachBatch(lambda batch_df, _: target_table.upsert(batch_df))


def features_store(spark: SparkSession, root: str) -> Store:
    """Return the store containing the `features` table written by `watch_flat_files`."""
    return Store(spark, f"{root}/features", features=ARRIVED_FEATURES)


def watch_flat_files(
    spark: SparkSession,
    folder: str,
    root: str,
    dialect: Dialect,
    alphabet: str | Column,
    *,
    stringency: str = Stringency.LENIENT,
    on_malformed: str = OnMalformed.TRUNCATE,
    volumes: bool = False,
) -> DataStreamWriter:
    """Return a writer that appends the features of each GenBank or EMBL file that arrives in `folder`.

    Files must be added atomically, for example by a rename. Each micro-batch is split and parsed as in the loaders.
    """
    store = features_store(spark, root)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = flat_files(
            scan_batch(batch_df, dialect.marker, volumes), dialect, alphabet
        )
        store.append(
            batch_id,
            features=extract_features(files.keep(on_malformed), dialect, stringency),
        )

    stream_df = stream_text(spark, folder, dialect.marker)
    return stream_df.writeStream.option(
        "checkpointLocation", f"{root}/checkpoints/features"
    ).foreachBatch(append_batch)
