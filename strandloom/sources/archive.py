"""Restore text files from an archive table with the columns `file_id`, `line_no` and `line`.

Each file is written to a `file_id=<id>` directory. Large files are written in parallel as multiple volumes, which
the loaders read as a single file when given `volumes=True`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    shiftright,
    substring_index,
    when,
)

from strandloom.distributed.skew import broadcast_if_small
from strandloom.session import get_shuffle_partitions
from strandloom.sinks.text import write_files
from strandloom.storage.scratch import materialize_with_count

# Large files are split into volumes once any file's line numbers exceed this threshold.
LONG_FILE_LINES = 100_000


def partition_value(name: str) -> Column:
    """Extract the value of the `<name>=<value>` partition directory from the `source_file` path."""
    return substring_index(substring_index("source_file", f"/{name}=", -1), "/", 1)


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace `source_file` with `file_id` in rows loaded from restored files."""
    file_id = partition_value("file_id").cast("long").alias("file_id")
    return df.select(
        *(file_id if name == "source_file" else name for name in df.columns)
    )


def _split_into_volumes(
    lines: DataFrame, marker: str, files: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of split files, with a `volume` column, and the lines of unsplit files.

    If `files` is given, both results are restricted to those files and include its columns.
    A volume holds about a quarter of the lines of one shuffle partition.
    Split points are computed in a plan table with one or two rows per volume, and the lines are joined only to that.
    """
    lines_per_volume = max(
        lines.count() // (4 * get_shuffle_partitions(lines.sparkSession)),
        LONG_FILE_LINES // 4,
    )
    chunk_keys = ["file_id", "stretch"]
    lines = lines.withColumn(
        "stretch", shiftright("line_no", lines_per_volume.bit_length() - 1)
    )
    split_candidate = (
        when(col("line").startswith(marker), col("line_no"))
        if marker
        else col("line_no")
    )
    chunks = lines.groupBy(*chunk_keys).agg(
        count("*").alias("n_lines"), F.min(split_candidate).alias("cut")
    )
    if files is not None:
        chunks = chunks.join(files, "file_id")

    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_volume = when(
        col("cut").isNotNull(),
        floor(F.sum("n_lines").over(preceding_window) / lines_per_volume),
    )
    chunk_volumes = chunks.withColumn("from_cut", next_volume).withColumn(
        "up_to_cut", F.max("from_cut").over(preceding_window)
    )
    is_split = coalesce(
        F.max("from_cut").over(Window.partitionBy("file_id")) > 0, lit(False)
    )
    plan, n_rows = materialize_with_count(
        chunk_volumes.withColumn("is_cut", is_split), "volume-plan"
    )
    split_df, unsplit_df = (
        lines.join(broadcast_if_small(plan.where(condition), n_rows), chunk_keys)
        for condition in ("is_cut", "not is_cut")
    )
    volume = when(col("line_no") >= col("cut"), col("from_cut")).otherwise(
        col("up_to_cut")
    )
    return split_df.withColumn("volume", coalesce(volume, lit(0))), unsplit_df


def restore_files(
    lines: DataFrame,
    path: str,
    marker: str = "",
    files: DataFrame | None = None,
    compression: str = "none",
) -> None:
    """Write archived files under the new directory `path`.

    Args:
        marker: Prefix of the first line of a record. Volumes start only at lines with this prefix.
        files: One row per `file_id` to restore; defaults to all files. Any additional columns become
            `<name>=<value>` partition directories above the file.
    """

    def write_partitioned(
        df: DataFrame, partition_cols: list[str], append: bool = False
    ) -> None:
        partitioned_df = df.repartition(
            get_shuffle_partitions(df.sparkSession), *partition_cols
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *partition_cols, "line_no"
        ).withColumnRenamed("line", "value")
        write_files(sorted_df, path, partition_cols, compression, append)

    partition_cols = [
        *([] if files is None else files.drop("file_id").columns),
        "file_id",
    ]
    if lines.where(
        ~col("line_no").between(-LONG_FILE_LINES, LONG_FILE_LINES)
    ).isEmpty():
        write_partitioned(
            (
                lines
                if files is None
                else lines.join(broadcast_if_small(files), "file_id")
            ),
            partition_cols,
        )
    else:
        # A directory costs as much to create and list as a small file, so only split files are partitioned by volume.
        split_df, unsplit_df = _split_into_volumes(lines, marker, files)
        write_partitioned(split_df, [*partition_cols, "volume"])
        write_partitioned(unsplit_df, partition_cols, append=True)
