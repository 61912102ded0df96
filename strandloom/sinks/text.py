"""Write plain or compressed text to any filesystem using Spark's built-in writer and commit protocol.

See `write_files` for a faster way to write many small files to a locally mounted filesystem.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    url_encode,
)
from pyspark.sql.types import IntegralType

from strandloom.storage import files

# Hadoop's own zstd codec needs a native library. This one is written in Java and ships with Spark.
_CODEC_CLASSES = {"zstd": "io.airlift.compress.zstd.ZstdCodec"}

# Hadoop's default local filesystem writes a hidden checksum file next to every file; RawLocalFileSystem does not.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# The name Spark uses in partition directories for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def resolve_codec(compression: str) -> str:
    """Map a compression name (none, gzip, bzip2, zstd, etc.) to the codec name that Spark's text writers expect."""
    return _CODEC_CLASSES.get(compression, compression)


def write_lines(
    lines_df: DataFrame,
    path: str,
    compression: str = "none",
    partition_cols: Sequence[str] = (),
    checksum_files: bool = True,
    append: bool = False,
) -> None:
    """Write the `value` column as newline-terminated text, partitioned by `partition_cols`.

    Row order within a Spark partition is preserved if it is already sorted by `partition_cols` first. Disabling
    `checksum_files` halves the file count on a `file:` path; HDFS and object stores keep their own checksums either
    way. `path` must not exist unless `append` is set.
    """
    writer = lines_df.select(*partition_cols, "value").write.options(
        **({} if checksum_files else _NO_CHECKSUM_OPTIONS)
    )
    writer.mode("append" if append else "error").partitionBy(*partition_cols).text(
        path, compression=resolve_codec(compression)
    )


def _group_lines_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield (folder, bytes) for each run of consecutive lines with the same `folder` within a batch."""
    for batch in filter(len, batches):
        folders, lines = batch["folder"], batch["line"]
        run_starts = [
            0,
            *(np.flatnonzero(pc.not_equal(folders[1:], folders[:-1])) + 1).tolist(),
        ]
        byte_offsets = np.cumsum(np.append(0, pc.binary_length(lines)))
        line_list = pa.ListArray.from_arrays([0, len(lines)], lines)
        buffer = pc.binary_join(line_list, pa.scalar(b"", lines.type))[0].as_buffer()
        for folder, (start, end) in zip(
            folders.take(run_starts).to_pylist(),
            pairwise([*run_starts, len(lines)]),
            strict=True,
        ):
            yield folder, buffer[byte_offsets[start] : byte_offsets[end]]


def _write_partition_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write each file under a hidden temp name, then atomically rename it to a fixed name so retries are idempotent."""
    temp_name, n_files = f".{uuid.uuid4().hex}", 0
    for folder, chunks in groupby(_group_lines_by_folder(batches), itemgetter(0)):
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        with open(f"{root}/{folder}/{temp_name}", "wb") as file:
            file.writelines(buffer for _, buffer in chunks)
        os.replace(file.name, f"{root}/{folder}/part-00000.txt")
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def write_files(
    lines_df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    compression: str = "none",
    append: bool = False,
) -> None:
    """Write text like `write_lines`, without checksum files.

    Each partition directory must be new and have all of its lines in a single Spark partition.

    On a locally mounted filesystem, Hadoop spawns a process for every file and directory it creates, and the driver
    then moves each into place. To avoid this, tasks write uncompressed files there directly, so a failed job leaves
    its partial output behind.
    """
    spark = lines_df.sparkSession
    root = files.to_local_path(spark, path)
    if root is None or compression != "none":
        write_lines(
            lines_df,
            path,
            compression,
            partition_cols,
            checksum_files=False,
            append=append,
        )
        return

    def format_partition_dir(name: str) -> Column:
        # Matches Spark's partition directory naming when the value is missing or has no special characters.
        escaped = replace(url_encode(col(name).cast("string")), lit("+"), lit(" "))
        value = (
            col(name).cast("string")
            if isinstance(lines_df.schema[name].dataType, IntegralType)
            else escaped
        )
        return concat(
            lit(f"{name}="),
            coalesce(nullif(value, lit("")), lit(_HIVE_DEFAULT_PARTITION)),
        )

    os.makedirs(root, exist_ok=append)
    line = concat(coalesce("value", lit("")), lit("\n")).cast("binary").alias("line")
    output_df = lines_df.select(
        concat_ws("/", *map(format_partition_dir, partition_cols)).alias("folder"), line
    )
    output_df.mapInArrow(
        partial(_write_partition_files, root=root), "n_files long"
    ).collect()
