"""Materialize intermediate results in the cluster's checkpoint directory, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from strandloom.session import unless_configured
from strandloom.storage import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="strandloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str, free_shuffles: bool = False) -> DataFrame:
    """Compute `rows` once and truncate their lineage. Downstream reads benefit from column pruning.

    With `free_shuffles`, Spark deletes the upstream shuffle files as soon as `rows` are written, instead of waiting
    for garbage collection.
    """
    path = new_scratch_path(rows.sparkSession, label)
    with unless_configured(
        rows.sparkSession, {SHUFFLE_CLEANUP_CONF: "true"} if free_shuffles else {}
    ):
        materialized_df = save(rows, path)
    _materialized_dirs[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete `materialize` outputs from this run that will not be read again. Any other DataFrame raises KeyError."""
    for df in dfs:
        files.delete(df.sparkSession, _materialized_dirs.pop(df))


def materialize_with_metrics(
    rows: DataFrame, label: str, free_shuffles: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    return materialize(observed_df, label, free_shuffles), observation.get


def materialize_with_count(
    rows: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count, restricted to rows matching `condition` if given."""
    materialized_df, metrics = materialize_with_metrics(
        rows, label, n=count_if(lit(True) if condition is None else condition)
    )
    return materialized_df, metrics["n"]
