"""Jobs that audit delivered files across formats and load them into stored tables."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from strandloom.distributed.skew import (
    broadcast_if_small,
    get_latest_records,
    salted_join,
)
from strandloom.functions.text import WIDE_HASH_COLUMNS
from strandloom.operators import releases
from strandloom.operators.feature_stats import summarize_annotations
from strandloom.operators.sequence_sets import get_latest_versions
from strandloom.plans.warehouse import (
    DIALECTS,
    RECORD_MARKERS,
    arrival_month,
    scan_delivered_files,
    load,
    restore_format,
)
from strandloom.schemas import FEATURES, LONG, SEQUENCES_SCHEMA, TEXT, table
from strandloom.session import run_concurrently
from strandloom.sources.archive import partition_value, with_file_id
from strandloom.sources.flatfile import EMBL, GENBANK, extract_features
from strandloom.sources.ingest import FastqIngest
from strandloom.sources.records import OnMalformed
from strandloom.sources.scan import compute_file_fingerprints
from strandloom.storage.scratch import materialize, new_scratch_path
from strandloom.storage.store import Store
from strandloom.validation import Stringency

# Composite key that uniquely identifies a record across the delivered files of all formats.
RECORD_KEY_SCHEMA = table(file_format=TEXT, file_id=LONG, record_index=LONG)


def _load_valid_records(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    return scan_delivered_files(spark, data_dir, file_format).keep(OnMalformed.TRUNCATE)


def _union_formats(
    spark: SparkSession, formats: Collection[str], rows_of: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the rows of all formats, prepending a `file_format` column and replacing `source_file` with `file_id`."""

    def load_format(file_format: str) -> DataFrame:
        return with_file_id(rows_of(file_format)).select(
            lit(file_format).alias("file_format"), "*"
        )

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        run_concurrently(spark, load_format, formats),
    )


def _build_release(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    """Materialize the latest record for each name, ordered by file arrival time, then file id, then record index."""
    records = _load_valid_records(spark, data_dir, file_format).withColumn(
        "file_id", partition_value("file_id").cast("long")
    )
    arrivals = load(spark, data_dir, "seq_files").select("file_id", "arrived_at")
    with_arrival = records.join(broadcast_if_small(arrivals), "file_id")
    return materialize(
        get_latest_records(
            with_arrival, ["name"], ["arrived_at", "file_id", "record_index"]
        ),
        "release",
    )


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every delivered file: its malformed records, and what the fail, skip and truncate policies would do."""
    return _union_formats(
        spark,
        RECORD_MARKERS,
        lambda file_format: scan_delivered_files(spark, data_dir, file_format).audit(),
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files with the same lines as a file with a lower id. Loading them would duplicate its records."""

    def compute_fingerprints(file_format: str) -> DataFrame:
        return compute_file_fingerprints(
            spark, restore_format(spark, data_dir, file_format), volumes=True
        )

    files = materialize(
        _union_formats(spark, RECORD_MARKERS, compute_fingerprints), "fingerprints"
    )
    dedup_keys = ["file_format", "n_lines", *WIDE_HASH_COLUMNS]
    originals = files.groupBy(dedup_keys).agg(F.min("file_id").alias("original_id"))
    duplicates = salted_join(files, originals, dedup_keys).where(
        col("file_id") != col("original_id")
    )
    return duplicates.select("file_format", "file_id", "original_id", "n_lines")


def feature_contiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multi-segment features, which fail a STRICT load, with the span that a LENIENT load keeps."""

    def load_features(file_format: str) -> DataFrame:
        return extract_features(
            _load_valid_records(spark, data_dir, file_format),
            DIALECTS[file_format],
            Stringency.LENIENT,
        )

    spliced = _union_formats(spark, DIALECTS, load_features).where(
        col("n_segments") > 1
    )
    output_columns = [
        "feature_index",
        "reference_name",
        "feature_type",
        "n_segments",
        "start",
        "end",
    ]
    return spliced.select(*RECORD_KEY_SCHEMA.names, *output_columns)


def sequence_catalog(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the sequences table at `root` with the FASTA, GenBank and EMBL deliveries, and summarize it."""
    store = Store(
        spark,
        root or new_scratch_path(spark, "catalog"),
        sequences=table(RECORD_KEY_SCHEMA, SEQUENCES_SCHEMA),
    )
    formats = ["FASTA", *DIALECTS]
    store.replace(
        sequences=_union_formats(
            spark, formats, partial(_load_valid_records, spark, data_dir)
        )
    )
    return (
        store.read("sequences")
        .groupBy("file_format", "alphabet")
        .agg(
            count_distinct("file_id").alias("n_files"),
            count("*").alias("n_sequences"),
            count_distinct("name").alias("n_names"),
            F.sum("length").alias("total_length"),
            F.max("length").alias("max_length"),
        )
    )


def annotated_release_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the flat files into linked sequences and features tables, and summarize each record's annotations."""
    store = Store(
        spark,
        root or new_scratch_path(spark, "annotated-release"),
        sequences=table(RECORD_KEY_SCHEMA, SEQUENCES_SCHEMA),
        features=table(RECORD_KEY_SCHEMA, table(feature_index=LONG), FEATURES),
    )

    def materialize_records(file_format: str) -> tuple[str, DataFrame]:
        return file_format, materialize(
            _load_valid_records(spark, data_dir, file_format), "records"
        )

    def load_features(file_format: str) -> DataFrame:
        return extract_features(
            records_by_format[file_format], DIALECTS[file_format], Stringency.LENIENT
        )

    records_by_format = dict(run_concurrently(spark, materialize_records, DIALECTS))
    store.replace(
        sequences=_union_formats(spark, DIALECTS, records_by_format.get),
        features=_union_formats(spark, DIALECTS, load_features),
    )
    sequences = store.read("sequences").select(
        *RECORD_KEY_SCHEMA.names, "name", "length"
    )
    return summarize_annotations(
        sequences, store.read("features"), RECORD_KEY_SCHEMA.names
    )


def genbank_embl_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest GenBank record for each name with its EMBL counterpart."""
    genbank, embl = run_concurrently(
        spark, partial(_build_release, spark, data_dir), ["GENBANK", "EMBL"]
    )
    features = extract_features(genbank, GENBANK, Stringency.SILENT), extract_features(
        embl, EMBL, Stringency.SILENT
    )
    return releases.compare_releases((genbank, embl), features, ("genbank", "embl"))


def sequence_release_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the GenBank release into the sequences table at `root`, and report the action taken for each name.

    A new table is initialized with the latest version of every stored sequence.
    """
    target_table = releases.sequence_table(
        spark, root or new_scratch_path(spark, "sequence-store")
    )
    if not target_table.exists():
        target_table.overwrite(
            releases.with_content_hash(
                get_latest_versions(load(spark, data_dir, "stored_sequences"))
            )
        )
    releases.merge_sequences(target_table, _build_release(spark, data_dir, "GENBANK"))
    return (
        target_table.read()
        .drop("content")
        .join(target_table.last_keys(), "name", "left")
        .fillna({"action": "kept"})
    )


def feature_release_replace(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replace the features of every record in the EMBL release in the table at `root`, and return the table.

    A new table is initialized with the stored features.
    """
    target_table = releases.feature_table(
        spark,
        root or new_scratch_path(spark, "feature-store"),
        table(FEATURES, origin=TEXT),
    )
    if not target_table.exists():
        target_table.overwrite(
            load(spark, data_dir, "stored_features").withColumn("origin", lit("stored"))
        )
    release = _build_release(spark, data_dir, "EMBL")
    release_features = extract_features(release, EMBL, Stringency.LENIENT).withColumn(
        "origin", lit("release")
    )
    releases.replace_features(target_table, release, release_features)
    return target_table.read()


def resumable_fastq_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the FASTQ deliveries to the reads table at `root` in monthly batches, and count reads and bases per file.

    The load is split into two runs. The second resumes using only the state recorded in the table's ledger.
    """
    root = root or new_scratch_path(spark, "reads-store")
    files = load(spark, data_dir, "seq_files").where(col("file_format") == "FASTQ")
    manifest = files.select("file_id", arrival_month().alias("batch"))
    landing_dir = new_scratch_path(spark, "inbox")

    initial_ingest = FastqIngest(spark, landing_dir, root)
    restore_format(
        spark, data_dir, "FASTQ", initial_ingest.unfinished(manifest), landing_dir
    )
    months = initial_ingest.pending_batches(manifest)
    for month in months[: len(months) // 2]:
        initial_ingest.load_batch(manifest, month)
    resumed_ingest = FastqIngest(spark, landing_dir, root)
    resumed_ingest.load_pending(manifest)

    reads = resumed_ingest.store.read("reads")
    totals = reads.groupBy("file_id").agg(
        count("*").alias("n_reads"), F.sum("length").alias("n_bases")
    )
    ledger = resumed_ingest.store.read("ledger").select(
        "file_id", col("batch").alias("arrival_month"), "status"
    )
    return ledger.join(totals, "file_id", "left").fillna(0, ["n_reads", "n_bases"])
