"""A merge-on-read table that replaces rows by key, with write cost proportional to the update, not the table size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import StructType

from strandloom.distributed.skew import salted_join
from strandloom.schemas import LONG, table
from strandloom.storage.store import Store

# Broadcast threshold for the replaced keys.
MAX_BROADCAST_BYTES = 64 << 20
_KEY_ROW_BYTES = 48


class KeyedTable:
    """A table where each update appends its rows and keys, and reads filter out older versions of those keys.

    The first column of `keys` is the string key; any other columns are stored alongside it. The table is compacted
    into a single commit before an update that would leave more than `compact_every` updates to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rows: StructType,
        keys: StructType,
        compact_every: int = 16,
    ):
        self.store = Store(
            spark, root, rows=table(rows, version=LONG), keys=table(keys, version=LONG)
        )
        self.columns = rows.names
        self.key = keys.names[0]
        self.compact_every = compact_every

    def exists(self) -> bool:
        return bool(self.store.commits())

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from its current contents."""
        self.store.replace(
            **self._versioned(rows=rows, keys=self.store.read("keys", []))
        )

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Atomically replace all rows for `keys` with `rows`. Keys must be non-null and cover every key in `rows`."""
        if len(self.store.commits()) > self.compact_every:
            self.overwrite(self.read())
        self.store.append(**self._versioned(rows=rows, keys=keys))

    def _versioned(self, **tables: DataFrame) -> dict[str, DataFrame]:
        version = lit(self.store.next_number())
        return {name: df.withColumn("version", version) for name, df in tables.items()}

    def last_keys(self) -> DataFrame:
        """Return the keys replaced by the latest commit."""
        return self.store.read("keys", self.store.commits()[-1:]).drop("version")

    def read(self, *columns: str) -> DataFrame:
        """Read the current snapshot, optionally selecting only the key and `columns`."""
        commits = self.store.commits()
        columns = [self.key, *columns] if columns else self.columns
        rows_df = self.store.read("rows", commits).select(*columns, "version")
        keys_df = self.store.read("keys", commits[1:])
        if len(commits) > 1:
            latest_versions_df = keys_df.groupBy(self.key).agg(
                F.max("version").alias("newest")
            )
            estimated_bytes = (
                keys_df.agg(F.sum(octet_length(self.key) + _KEY_ROW_BYTES)).first()[0]
                or 0
            )
            if estimated_bytes <= MAX_BROADCAST_BYTES:
                rows_df = rows_df.join(broadcast(latest_versions_df), self.key, "left")
            else:
                rows_df = salted_join(rows_df, latest_versions_df, [self.key], "left")
            rows_df = rows_df.where(col("version") >= coalesce("newest", lit(0)))
        return rows_df.select(*columns)
