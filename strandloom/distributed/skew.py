"""Joins and aggregations for skewed tables with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from strandloom.session import get_shuffle_partitions

# Keys with more rows than this are salted.
ROWS_PER_SALT = 2_000

# Only the most frequent keys are salted, up to this many per shuffle partition, which bounds the broadcast table.
# Any other key has less than 1/16 of the average number of rows per task, regardless of table size.
HOT_KEYS_PER_PARTITION = 16

# Row limit for broadcasting a narrow table of a few numeric columns.
MAX_BROADCAST_ROWS = 3_000_000


def is_broadcastable(n_rows: int) -> bool:
    """Return whether a narrow table with `n_rows` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(table: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough, or a sort-merge join hint otherwise.

    Triggers a count unless `max_rows` gives an upper bound. Spark's own size estimate is unreliable: it assumes that
    an exploded table is as small as its input, and greatly overestimates join results.
    """
    n_rows = table.count() if max_rows is None else max_rows
    return broadcast(table) if n_rows <= MAX_BROADCAST_ROWS else table.hint("merge")


def _key_hash(skewed_df: DataFrame, on: Sequence[str]) -> Column:
    # Cast the join keys, because equal values only hash equally if they have the same type on both sides.
    return xxhash64(
        *(col(name).try_cast(skewed_df.schema[name].dataType) for name in on)
    )


def _add_salts(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key_hash: Column,
    key_counts_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Assign a `_salt` to each row of `skewed_df`, and replicate each row of `lookup_df` for every salt of its key.

    The number of salts per key is derived from the `count` per `_hot_key` in `key_counts_df`.
    """
    n_partitions = get_shuffle_partitions(skewed_df.sparkSession)
    n_hot_key_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(4 * n_partitions))
    hot_keys_df = broadcast(
        key_counts_df.where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_hot_key")
        .limit(HOT_KEYS_PER_PARTITION * n_partitions)
        .select("_hot_key", n_hot_key_salts.alias("_salts"))
    )
    is_hot = key_hash == col("_hot_key")
    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*skewed_df.columns), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_df = skewed_df.join(hot_keys_df, is_hot, "left").select(
        *skewed_df.columns, row_salt.alias("_salt")
    )
    return salted_df, lookup_df.join(hot_keys_df, is_hot, "left").select(
        *lookup_df.columns, all_salts.alias("_salt")
    )


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute `skewed_df.join(lookup_df, on, how)`, salting the hot keys of `skewed_df` across several tasks.

    Rows of `lookup_df` are replicated only for hot keys. Detecting these takes an extra pass over the join keys of
    `skewed_df`, whose rows should be distinct because the salt is a hash of the row. Spark's built-in skew join
    handling is not enough, because it skips joins whose input is an aggregation. `how` must be inner, left,
    left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be {how!r}")
    key_hash = _key_hash(skewed_df, on)
    salted_df, replicated_df = _add_salts(
        skewed_df,
        lookup_df,
        key_hash,
        skewed_df.groupBy(key_hash.alias("_hot_key")).count(),
    )
    if how == "inner":
        # Without the hint, Spark may broadcast `skewed_df` and run the whole join in the few partitions of `lookup_df`.
        replicated_df = replicated_df.hint("merge")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def join_key_summary(
    skewed_df: DataFrame, summary: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a salted inner join with `summary`, a materialized table with one row per key.

    Its `count` column holds each key's row count in `skewed_df`. Hot keys are detected from these counts, so
    `skewed_df` is computed only once.
    """
    key_hash = _key_hash(skewed_df, on)
    key_counts_df = summary.select(key_hash.alias("_hot_key"), "count")
    salted_df, replicated_df = _add_salts(skewed_df, summary, key_hash, key_counts_df)
    return salted_df.join(replicated_df, [*on, "_salt"]).drop("_salt")


def broadcast_or_salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], max_rows: int
) -> DataFrame:
    """Inner join with a narrow table of at most `max_rows` rows, using a broadcast if it fits and salting otherwise."""
    return (
        skewed_df.join(broadcast(lookup_df), list(on))
        if max_rows <= MAX_BROADCAST_ROWS
        else salted_join(skewed_df, lookup_df, on)
    )


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort first.

    Uses an aggregation instead of a window, so each task shuffles only one row per key, even for hot keys.
    """
    value_columns = [name for name in rows.columns if name not in key]
    latest_df = rows.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return latest_df.select(*key, "_row.*").select(*rows.columns)
