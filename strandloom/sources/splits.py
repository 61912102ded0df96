"""Read files with one partition per split, keeping split boundaries stable across passes.

Spark packs splits into partitions using the configuration of the session that opened the files. Files are therefore
opened in a clone of the caller's session, with the file open cost set to a full partition. The caller's configuration
is never modified, and later changes to it or to the cluster cannot move a split boundary.

The text source copies the entire Hadoop configuration for each file it opens, under a lock shared by an executor's
tasks. That costs more than parsing a small file, so large numbers of small uncompressed files are read with the binary
file source instead.
"""

import re
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from strandloom.session import limit_listing_parallelism

SPLIT_KEY = ["path", "split_start"]

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_MAX_PARTITIONS_CONF = "spark.sql.files.maxPartitionNum"

# Maximum number of small files packed into one task, subject to the task's byte limit.
FILES_PER_TASK = 256

# Maximum size of a file loaded into memory as a single row.
MAX_ROW_BYTES = 4 << 20

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_COUNTER_BITS = 33

# File extensions Spark uses to select a compression codec.
_CODEC_EXTENSIONS = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")
_LONG_CODEC_EXTENSIONS = (".gzip", ".zstd")

Transform = Callable[[DataFrame], DataFrame]


def row_index_in_split() -> Column:
    """Return the zero-based row index within the split. Only valid before a shuffle or coalesce."""
    return monotonically_increasing_id().bitwiseAND((1 << _COUNTER_BITS) - 1)


def get_num_partitions(df: DataFrame) -> int:
    """Return the partition count of a shuffle-free plan without running a job."""
    return df._jdf.queryExecution().toRdd().getNumPartitions()


def list_input_files(source: DataFrame) -> list[str]:
    """Like `inputFiles`, but with one JVM call instead of one per file. The paths are URIs, so contain no spaces."""
    return (
        source.sparkSession._jvm.scala.Predef.genericWrapArray(source._jdf.inputFiles())
        .mkString(" ")
        .split()
    )


def _is_single_split(source: DataFrame, split_bytes: int) -> Column:
    """Check whether a file's size or codec guarantees a single split. Spark evaluates this without opening the file."""
    relation = source._jdf.logicalPlan().relation()
    hadoop_path = source.sparkSession._jvm.org.apache.hadoop.fs.Path

    def is_splittable(extension: str) -> bool:
        return relation.fileFormat().isSplitable(
            relation.sparkSession(), relation.options(), hadoop_path(f"file{extension}")
        )

    unsplittable_conditions = (
        col("_metadata.file_name").endswith(extension)
        for extension in _CODEC_EXTENSIONS
        if not is_splittable(extension)
    )
    return reduce(
        or_, unsplittable_conditions, col("_metadata.file_size") <= split_bytes
    )


def _is_uncompressed(spark: SparkSession) -> Column:
    """Check that a file's extension matches no codec, whether built into Spark or installed on the cluster."""
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    get_codec = codec_factory(hadoop_conf).getCodecByClassName
    installed_extensions = (
        get_codec(codec.getName()).getDefaultExtension()
        for codec in codec_factory.getCodecClasses(hadoop_conf)
    )
    extensions = sorted(
        {*_CODEC_EXTENSIONS, *_LONG_CODEC_EXTENSIONS, *installed_extensions}
    )
    return ~col("_metadata.file_name").rlike(
        f"(?i)({'|'.join(map(re.escape, extensions))})$"
    )


class FileListing(NamedTuple):
    """A planned read: its rows, an upper bound on the split count, the mean path size, and whether any file is split.

    `whole_and_cut` returns the same rows as two DataFrames, for single-split and multi-split files, each scanning only
    its own files. It takes an optional predicate on `_metadata`; matching files are treated as multi-split.
    """

    rows: DataFrame
    most_splits: int
    path_bytes: float
    cuts_a_file: bool
    whole_and_cut: Callable[..., tuple[DataFrame, DataFrame]]


class SplitReader:
    """A reader for one text source. Open it in `session`, then pass it to `plan`, or to `pieces` if it is a stream."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._task_bytes = spark._jconf.filesMaxPartitionBytes()
        self._open_cost = spark._jconf.filesOpenCostInBytes()
        self.session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        self.session.conf.unset(_MAX_PARTITIONS_CONF)
        limit_listing_parallelism(self.session)
        self._cut_every(self._task_bytes)

    def _cut_every(self, split_bytes: int) -> None:
        for key in (_MAX_PARTITION_BYTES_CONF, _OPEN_COST_CONF):
            self.session.conf.set(key, str(split_bytes))

    def _as_bytes(self, source: DataFrame) -> DataFrame:
        """Read each file as one row of binary `content`, reusing the file listing. Files may share a partition."""
        session = SparkSession(
            self._spark.sparkContext, self.session._jsparkSession.cloneSession()
        )
        session.conf.set(_MAX_PARTITION_BYTES_CONF, str(self._task_bytes))
        session.conf.set(_OPEN_COST_CONF, str(self._task_bytes // FILES_PER_TASK))
        text_relation, binary_relation = (
            df._jdf.logicalPlan().relation()
            for df in (source, session.read.load([], "binaryFile"))
        )
        layout = (
            binary_relation.partitionSchema(),
            binary_relation.dataSchema(),
            binary_relation.bucketSpec(),
            binary_relation.fileFormat(),
        )
        relation = binary_relation.copy(
            text_relation.location(),
            *layout,
            binary_relation.options(),
            session._jsparkSession,
        )
        return DataFrame(
            session._jsparkSession.baseRelationToDataFrame(relation), session
        )

    def pieces(self, source: DataFrame, column: str = "value") -> DataFrame:
        """Select `path`, `split_start` and `column` into a DataFrame bound to the caller's session."""
        split_key_cols = [
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
        ]
        plan = source.select(*split_key_cols, column)._jdf.logicalPlan()
        spark = self._spark
        return DataFrame(
            spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
                spark._jsparkSession, plan
            ),
            spark,
        )

    def _count_splits(self, source: DataFrame, split_bytes: int) -> int:
        """Count splits using Spark's planner, since only Spark knows which codecs are splittable."""
        self._cut_every(split_bytes)
        return get_num_partitions(self.pieces(source))

    def plan(
        self, source: DataFrame, split_transform: Transform, file_transform: Transform
    ) -> FileListing:
        """Plan a read that applies `split_transform` to `pieces`, with Spark's split sizing and small files coalesced.

        When there are many files, `file_transform` must produce the same rows from the `content` of the small
        uncompressed ones.
        """
        # Keep the paths in the JVM, which has already listed them; only their count and size are sent to Python.
        input_files = source._jdf.inputFiles()
        n_files = len(input_files)
        total_path_bytes = (
            self._spark._jvm.org.apache.spark.util.SizeEstimator.estimate(input_files)
        )
        total_bytes = source._jdf.logicalPlan().relation().location().sizeInBytes()
        min_tasks = int(
            self._spark.conf.get(_MIN_PARTITIONS_CONF, None)
            or self._spark.sparkContext.defaultParallelism
        )
        split_bytes = min(
            self._task_bytes, max(self._open_cost, total_bytes // min_tasks, 1)
        )
        small_file_bytes = min(self._open_cost, split_bytes)
        large_files_df = (
            source.where(col("_metadata.file_size") > small_file_bytes)
            if total_bytes > small_file_bytes
            else None
        )
        n_splits = (
            0
            if large_files_df is None
            else self._count_splits(large_files_df, split_bytes)
        )
        has_multi_split_file = n_splits > n_files or (
            n_splits > 1 and n_splits > self._count_splits(large_files_df, total_bytes)
        )
        self._cut_every(split_bytes)

        def read_rows(
            file_filter: Column, coalesce_small_files: bool = n_files > min_tasks
        ) -> DataFrame:
            filtered_df = source.where(file_filter)
            file_size = col("_metadata.file_size")
            if coalesce_small_files:
                fits_in_row = (
                    file_size <= min(small_file_bytes, MAX_ROW_BYTES)
                ) & _is_uncompressed(self.session)
                n_full_tasks = (
                    min(total_bytes, n_files * self._open_cost) // self._task_bytes
                )
                n_tasks = max(min_tasks, n_full_tasks, n_files // FILES_PER_TASK)
                contents_df = self.pieces(
                    self._as_bytes(source).where(file_filter & fits_in_row), "content"
                )
                rows_df = file_transform(contents_df).coalesce(n_tasks)
                small_files_df = self.pieces(
                    filtered_df.where((file_size <= self._open_cost) & ~fits_in_row)
                )
                if get_num_partitions(small_files_df):
                    rows_df = (
                        split_transform(small_files_df).coalesce(n_tasks).union(rows_df)
                    )
                if total_bytes > self._open_cost and n_splits:
                    rows_df = split_transform(
                        self.pieces(filtered_df.where(file_size > self._open_cost))
                    ).union(rows_df)
            else:
                rows_df = split_transform(self.pieces(filtered_df))
            max_tasks = self._spark.conf.get(_MAX_PARTITIONS_CONF, None)
            return rows_df.coalesce(int(max_tasks)) if max_tasks else rows_df

        def read_single_and_multi_split(
            force_multi_split: Column | None = None,
        ) -> tuple[DataFrame, DataFrame]:
            is_single_split = _is_single_split(source, split_bytes)
            if force_multi_split is None:
                return read_rows(is_single_split), read_rows(
                    ~is_single_split, coalesce_small_files=False
                )
            return read_rows(is_single_split & ~force_multi_split), read_rows(
                ~is_single_split | force_multi_split
            )

        max_splits = n_files + total_bytes // split_bytes
        mean_path_bytes = total_path_bytes / max(n_files, 1)
        return FileListing(
            read_rows(lit(True)),
            max_splits,
            mean_path_bytes,
            has_multi_split_file,
            read_single_and_multi_split,
        )
