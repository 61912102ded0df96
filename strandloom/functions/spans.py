"""Column expressions for the 0-based, half-open spans of a features table."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def has_valid_span() -> Column:
    """Return whether a feature has a reference name and a non-empty, non-negative span. Never returns null."""
    start, end = col("start"), col("end")
    return (
        col("reference_name").isNotNull()
        & start.isNotNull()
        & end.isNotNull()
        & (start >= 0)
        & (start < end)
    )


def span_length() -> Column:
    return col("end") - col("start")
