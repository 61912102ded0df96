"""Incrementally ingest FASTQ files into a persistent reads table. An interrupted job never loses or duplicates reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when

from strandloom.distributed.skew import broadcast_if_small
from strandloom.schemas import LONG, READS_SCHEMA, TEXT, table
from strandloom.sources.archive import with_file_id
from strandloom.sources.fastq import fastq_files
from strandloom.sources.records import OnMalformed
from strandloom.storage import files
from strandloom.storage.scratch import materialize_with_count
from strandloom.storage.store import Store

LOADED_READS_SCHEMA = table(table(file_id=LONG, record_index=LONG), READS_SCHEMA)

# `status` is "loaded" or "refused"; `first_malformed` and `problem` record why a file was rejected.
LEDGER_SCHEMA = table(
    file_id=LONG, batch=TEXT, status=TEXT, first_malformed=LONG, problem=TEXT
)


class FastqIngest:
    """Loads the files in `<inbox>/batch=<batch>/file_id=<id>/` into the store at `root`, one batch at a time.

    A batch's reads and its entries in the ledger of processed files are committed atomically. A file with any
    malformed record is rejected entirely. `manifest` is a table of `file_id` and `batch`, a label such as the
    month of arrival.
    """

    def __init__(self, spark: SparkSession, inbox: str, root: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.store = Store(spark, root, reads=LOADED_READS_SCHEMA, ledger=LEDGER_SCHEMA)

    def unfinished(self, manifest: DataFrame) -> DataFrame:
        """Return the files in `manifest` that are not yet in the ledger."""
        return manifest.join(self.store.read("ledger"), "file_id", "left_anti")

    def pending_batches(self, manifest: DataFrame) -> list[str]:
        """Return the sorted labels of the batches that have unprocessed files."""
        return sorted(self.unfinished(manifest).agg(collect_set("batch")).first()[0])

    def load_batch(self, manifest: DataFrame, batch: str) -> None:
        """Load the batch's unprocessed files. A file with no content is marked as loaded and adds no reads."""
        pending_files = self.unfinished(manifest.where(col("batch") == batch))
        batch_dirs = [
            files.escape_glob(directory)
            for directory in files.glob(self.spark, self.inbox, f"batch={batch}")
        ]
        batch_files = fastq_files(self.spark, batch_dirs, volumes=True).indexed()
        is_valid = col("problem").isNull()
        validation_results = pending_files.join(
            with_file_id(batch_files.damaged_files()), "file_id", "left"
        )
        validation_results, n_valid = materialize_with_count(
            validation_results, "verdicts", is_valid
        )
        valid_file_ids = broadcast_if_small(
            validation_results.where(is_valid).select("file_id"), n_valid
        )
        self.store.append(
            reads=with_file_id(batch_files.keep(OnMalformed.REFUSE)).join(
                valid_file_ids, "file_id", "left_semi"
            ),
            ledger=validation_results.withColumn(
                "status", when(is_valid, "loaded").otherwise("refused")
            ),
        )

    def load_pending(self, manifest: DataFrame) -> None:
        """Load every pending batch. Completed batches are not read again."""
        for batch in self.pending_batches(manifest):
            self.load_batch(manifest, batch)
