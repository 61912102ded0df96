"""Look up the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strandloom.plans import (
    converting,
    deliveries,
    exporting,
    features,
    feeds,
    loading,
    reads,
    sequences,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every public function of `(spark, data_dir)` defined in the job modules, keyed by name."""
    return {
        name: member
        for module in (
            loading,
            converting,
            exporting,
            deliveries,
            reads,
            sequences,
            features,
            feeds,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
