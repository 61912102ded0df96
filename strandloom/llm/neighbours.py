"""Pair each document with the next one, using a single shuffle and no global window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    struct,
    when,
)

from strandloom.llm.columns import content_hash
from strandloom.session import get_shuffle_partitions

_MIN_ID = -(1 << 63)


def _bisect_left(bounds: list[int], value: Column) -> Column:
    """Count the sorted `bounds` that are less than `value`, using binary search."""
    bounds_array = lit(bounds)
    strides = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def with_next_document(documents: DataFrame, **values: Column) -> DataFrame:
    """Add the `values` columns and a `next` struct with the next document's `text` and values, by descending `doc_id`.

    The order wraps around, so a single document is paired with itself. Null ids sort last, ties are broken by content
    hash, and duplicate rows are adjacent. Each value is computed once per row.
    """
    key = coalesce("doc_id", lit(_MIN_ID))
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    probabilities = [(n + 1) / n_partitions for n in range(n_partitions)]
    quantiles, max_id = documents.agg(
        percentile_approx(key, probabilities, 20 * n_partitions), F.max(key)
    ).first()
    upper_bounds = sorted({*(quantiles or []), max_id or 0})

    # Replicate the rows at each range's upper bound into the range above, so that range's last row has a successor.
    replica_col, partition_col = (
        prefix + "_" * max(map(len, [*documents.columns, *values]))
        for prefix in ("guest", "home")
    )
    replica_flags = when(key.isin(upper_bounds), lit([False, True])).otherwise(
        lit([False])
    )
    rows = documents.withColumn(replica_col, explode(replica_flags))
    rows = rows.withColumn(
        partition_col,
        (_bisect_left(upper_bounds, key) + col(replica_col).cast("int"))
        % len(upper_bounds),
    )
    window = Window.partitionBy(partition_col).orderBy(
        replica_col, desc_nulls_last("doc_id"), content_hash("text")
    )
    rows = rows.repartitionById(n_partitions, partition_col).withColumns(values)
    paired = rows.withColumn("next", lead(struct("text", *values)).over(window))
    return paired.where(~col(replica_col)).drop(replica_col, partition_col)
