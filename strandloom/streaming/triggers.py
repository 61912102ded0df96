"""Run streaming jobs with the available-now trigger."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from strandloom.session import LISTING_PARALLELISM_KEY, unless_configured

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# There is no watermark, so state is never evicted. RocksDB keeps it off-heap, and changelog checkpointing writes
# only the changes.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the writers concurrently until they have processed all currently available input, then stop them."""
    queries = []
    listing_config = {
        LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    try:
        with unless_configured(spark, LARGE_STATE_CONFIG | listing_config):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
