"""Build a Spark session tuned for sequence data. The library also works with any other session."""

import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Residues are ASCII, and loading the Unicode case tables takes several seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job's loaders generate more classes than the default codegen cache holds, and evicted classes are recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The library adds no classes to a session, and a per-session class loader slows down codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Unless this is set, Spark launches one task per directory when listing many directories.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Number of active `unless_configured` blocks that depend on each (session, config key) pair.
_conf_ref_counts: Counter[tuple[int, str]] = Counter()
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("strandloom").config(
        map={**DEFAULT_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    limit_listing_parallelism(spark)
    return spark


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit directory listing to one task per core, unless the user has configured another value."""
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages whose per-row cost is too high to size partitions by bytes."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that the user has not set. Safe to use from concurrent threads."""
    with _conf_lock:
        managed_keys = [
            key
            for key in settings
            if _conf_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _conf_ref_counts[id(spark), key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _conf_lock:
            for key in managed_keys:
                _conf_ref_counts[id(spark), key] -= 1
                if not _conf_ref_counts[id(spark), key]:
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run `action` concurrently on a small collection of items, so straggler tasks do not leave the cluster idle.

    The Spark jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
