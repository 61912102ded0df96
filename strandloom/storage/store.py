"""Parquet tables with atomic append and replace, so a job can safely restart after failing at any point.

Each commit is written to its own directory and becomes visible only once its marker file exists. Nothing is overwritten
or deleted, so readers of older snapshots are unaffected, and uncommitted directories are never read. A store supports
only one writer at a time.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from strandloom.session import run_concurrently
from strandloom.storage import files

COMMIT_MARKER = "_COMMITTED"


class Commit(NamedTuple):
    number: int
    folder: str


class Store:
    """One or more tables under `root`, declared by name and schema, that are committed together."""

    def __init__(self, spark: SparkSession, root: str, **schemas: StructType) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot: the latest replace and all subsequent appends."""
        active_commits = []
        for marker in files.glob(self.spark, self.root, f"*/{COMMIT_MARKER}"):
            folder = marker.rpartition("/")[0]
            number, operation, _ = folder.rpartition("/")[2].split("-")
            if operation == "replace":
                active_commits.clear()
            active_commits.append(Commit(int(number), folder))
        return active_commits

    def next_number(self) -> int:
        commits = self.commits()
        return commits[-1].number + 1 if commits else 0

    def superseded(self) -> list[str]:
        """List the directories of old snapshots and aborted commits, which can be deleted once no reader uses them."""
        active_folders = [commit.folder for commit in self.commits()]
        folders = files.glob(self.spark, self.root, "[0-9]*-{append,replace}-*")
        return [
            folder
            for folder in folders
            if active_folders
            and folder < active_folders[-1]
            and folder not in active_folders
        ]

    def read(self, name: str, commits: list[Commit] | None = None) -> DataFrame:
        """Read a table's current snapshot, or only the given `commits`. Later commits do not affect the result."""
        schema, commits = self.schemas[name], (
            self.commits() if commits is None else commits
        )
        folders = [files.escape_glob(f"{commit.folder}/{name}") for commit in commits]
        if not folders:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def append(self, number: int | None = None, /, **tables: DataFrame) -> None:
        """Append rows to every table. An already committed `number`, such as a replayed batch ID, is a no-op."""
        self._commit("append", number, tables)

    def replace(self, /, **tables: DataFrame) -> None:
        """Replace every table. The new rows may be derived from the old ones."""
        self._commit("replace", None, tables)

    def _commit(
        self, operation: str, number: int | None, tables: dict[str, DataFrame]
    ) -> None:
        if tables.keys() != self.schemas.keys():
            raise ValueError(
                f"a commit needs exactly the tables {sorted(self.schemas)}, got {sorted(tables)}"
            )
        next_number = self.next_number()
        if number is None:
            number = next_number
        elif number < next_number:
            return
        folder = f"{self.root}/{number:010d}-{operation}-{uuid.uuid4().hex[:12]}"

        def write_table(name: str) -> None:
            columns = [
                col(field.name).cast(field.dataType) for field in self.schemas[name]
            ]
            tables[name].select(*columns).write.parquet(f"{folder}/{name}")

        run_concurrently(self.spark, write_table, tables)
        files.touch(self.spark, f"{folder}/{COMMIT_MARKER}")
