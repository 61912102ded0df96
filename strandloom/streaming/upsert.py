"""A keyed table that serves as an upsert sink for streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandloom.distributed.skew import get_latest_records
from strandloom.storage.store import Store


class UpsertTable:
    """A merge-on-read table that keeps one row per `key`: the greatest ever upserted, by the `order_by` columns.

    Each batch appends only its own latest record per key, so write cost does not grow with the table. The table is
    compacted every `compact_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        order_by: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        self.store = Store(spark, root, rows=schema)
        self.key = key
        self.order = order_by
        self.compact_every = compact_every

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch of rows. This is idempotent, so a stream can safely replay a batch after a crash."""
        if len(self.store.commits()) < self.compact_every:
            self.store.append(rows=get_latest_records(batch_df, self.key, self.order))
        else:
            self.store.replace(
                rows=get_latest_records(
                    batch_df.unionByName(self.store.read("rows")), self.key, self.order
                )
            )

    def read(self) -> DataFrame:
        return get_latest_records(self.store.read("rows"), self.key, self.order)
