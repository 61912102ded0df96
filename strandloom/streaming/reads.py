"""Jobs on a live feed of FASTQ records that carry `record_id`, `instrument` and the event time `called_at`.

A record may come any number of times and arbitrarily late, and counts once. There is therefore no watermark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampType

from strandloom.functions.headers import (
    parse_mate_number,
    parse_template_name,
    read_name,
)
from strandloom.functions.quality import SANGER_OFFSET, is_sanger
from strandloom.functions.text import char_count
from strandloom.operators.conversions import fastq_to_reads
from strandloom.schemas import LONG, TEXT, table
from strandloom.streaming.upsert import UpsertTable

_MICROS_PER_SECOND = 1_000_000

HOURLY_YIELD = table(
    instrument=TEXT, hour_start=TimestampType(), n_reads=LONG, n_bases=LONG, n_q30=LONG
)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(["record_id"])


def _build_append_writer(rows: DataFrame, root: str, name: str) -> DataStreamWriter:
    """Spark's file sink logs the files of each batch, so a reader of `<root>/<name>` sees every row exactly once."""
    writer = rows.writeStream.format("parquet").option("path", f"{root}/{name}")
    return writer.option("checkpointLocation", f"{root}/checkpoints/{name}")


def _floor_to_interval(micros: Column, seconds: int) -> Column:
    return micros - pmod(micros, lit(seconds * _MICROS_PER_SECOND))


def append_reads(
    feed: DataFrame, root: str
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Writers that append sound records to the table `<root>/reads`, and the others to `<root>/quarantine`."""
    description = col("description")
    sequence = col("sequence")
    quality = col("quality")
    reason = (
        when(description.isNull(), "no description")
        .when(sequence.isNull(), "no sequence")
        .when(quality.isNull(), "no quality")
        .when(
            length(sequence) != length(quality), "sequence and quality differ in length"
        )
        .when(~is_sanger(quality), "quality outside ASCII 33 to 126")
    )
    reads = fastq_to_reads(_deduplicate_records(feed.where(reason.isNull())))
    rejects = _deduplicate_records(feed.where(reason.isNotNull())).withColumn(
        "reason", reason
    )
    return _build_append_writer(reads, root, "reads"), _build_append_writer(
        rejects, root, "quarantine"
    )


def hourly_yield_table(spark: SparkSession, root: str) -> UpsertTable:
    """The totals that `track_hourly_yield` keeps. They only grow, so the one with most reads is the newest."""
    return UpsertTable(
        spark,
        f"{root}/hourly_yield",
        HOURLY_YIELD,
        ["instrument", "hour_start"],
        ["n_reads"],
    )


def track_hourly_yield(feed: DataFrame, root: str) -> DataStreamWriter:
    """A writer that keeps the reads, bases and bases of quality 30 or more per instrument and UTC hour."""
    high_qualities = regexp_replace("quality", f"[^{chr(SANGER_OFFSET + 30)}-~]+", "")
    timed = feed.where(
        col("called_at").isNotNull() & col("sequence").isNotNull()
    ).select(
        "record_id",
        "instrument",
        timestamp_micros(_floor_to_interval(unix_micros("called_at"), 3_600)).alias(
            "hour_start"
        ),
        char_count("sequence").alias("n_bases"),
        coalesce(char_count(high_qualities), lit(0)).alias("n_q30"),
    )
    totals = (
        _deduplicate_records(timed)
        .groupBy("instrument", "hour_start")
        .agg(
            count("*").alias("n_reads"),
            F.sum("n_bases").alias("n_bases"),
            F.sum("n_q30").alias("n_q30"),
        )
    )
    writer = totals.writeStream.outputMode("update").option(
        "checkpointLocation", f"{root}/checkpoints/hourly_yield"
    )
    kept = hourly_yield_table(feed.sparkSession, root)
    return writer.foreachBatch(lambda changed, _: kept.upsert(changed))


def append_mate_pairs(
    feed: DataFrame, root: str, max_lag_seconds: int = 600
) -> DataStreamWriter:
    """A writer that appends to `<root>/mate_pairs` each first and second mate that were called close together.

    The join is keyed by template and time slot, so a template that recurs all day is spread over many tasks, and
    its mates meet only those of neighbouring slots.
    """
    name = read_name("description")
    micros = col("micros")
    max_lag = max_lag_seconds * _MICROS_PER_SECOND
    slot_seconds = max(2 * max_lag_seconds, 1)

    def mates(number: int) -> DataFrame:
        picked = feed.where(
            (parse_mate_number(name) == number) & col("called_at").isNotNull()
        )
        keyed = picked.select(
            "record_id", parse_template_name(name), unix_micros("called_at")
        )
        return _deduplicate_records(keyed.toDF("record_id", "template", "micros"))

    slots_in_reach = array_distinct(
        array(
            *(
                _floor_to_interval(micros + lag, slot_seconds)
                for lag in (-max_lag, max_lag)
            )
        )
    )
    first = (
        mates(1)
        .withColumn("slot", _floor_to_interval(micros, slot_seconds))
        .toDF("first_id", "template", "first_at", "slot")
    )
    second = (
        mates(2)
        .withColumn("slot", explode(slots_in_reach))
        .toDF("second_id", "template", "second_at", "slot")
    )
    lag = col("second_at") - col("first_at")
    pairs = first.join(second, ["template", "slot"]).where(F.abs(lag) <= max_lag)
    return _build_append_writer(
        pairs.select("first_id", "second_id", "template", lag.alias("lag_micros")),
        root,
        "mate_pairs",
    )
