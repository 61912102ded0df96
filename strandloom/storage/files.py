"""File operations that Spark's readers and writers lack, for any Hadoop filesystem available on the cluster."""

import re

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, using the cluster's default filesystem if `uri` has no scheme."""
    filesystem, path = _get_fs_and_path(spark, uri)
    return filesystem.makeQualified(path).toString()


def to_local_path(spark: SparkSession, uri: str) -> str | None:
    """Return the local OS path for a `file:` URI, or None for any other filesystem."""
    filesystem, path = _get_fs_and_path(spark, uri)
    qualified_uri = filesystem.makeQualified(path).toUri()
    return qualified_uri.getPath() if qualified_uri.getScheme() == "file" else None


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters in `uri`, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", uri)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted URIs under `folder` that match a glob pattern."""
    filesystem, path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = filesystem.globStatus(path)
    return (
        []
        if matches is None
        else sorted(status.getPath().toString() for status in matches)
    )


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty file, failing if it already exists."""
    filesystem, path = _get_fs_and_path(spark, uri)
    filesystem.create(path, False).close()


def delete(spark: SparkSession, uri: str) -> None:
    filesystem, path = _get_fs_and_path(spark, uri)
    filesystem.delete(path, True)
