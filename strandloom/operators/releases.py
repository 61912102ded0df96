"""Apply database releases to stored tables, and compare two releases.

A release may contain several versions of a name. These operators expect one row per name, so deduplicate first, for
example with `strandloom.distributed.skew.get_latest_records`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit, sha2, struct, to_json, when
from pyspark.sql.types import BinaryType, StructType

from strandloom.functions.text import ascii_upper, digest
from strandloom.schemas import FEATURES, SEQUENCES_SCHEMA, TEXT, table
from strandloom.storage.keyed import KeyedTable


def sequence_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the sequence table keyed by `name`, including the hash column added by `with_content_hash`.

    Its `last_keys` record the merge `action` for each name.
    """
    return KeyedTable(
        spark,
        root,
        table(SEQUENCES_SCHEMA, content=BinaryType()),
        table(name=TEXT, action=TEXT),
    )


def feature_table(
    spark: SparkSession, root: str, schema: StructType = FEATURES
) -> KeyedTable:
    """Return the feature table keyed by `reference_name`."""
    return KeyedTable(spark, root, schema, table(reference_name=TEXT))


def with_content_hash(sequences: DataFrame) -> DataFrame:
    """Add `content`, a hash of the description, alphabet and case-normalized residues."""
    residues_hash = sha2(ascii_upper("sequence"), 256).alias("residues")
    return sequences.withColumn(
        "content", digest(to_json(struct("description", "alphabet", residues_hash)))
    )


def merge_sequences(target: KeyedTable, release: DataFrame) -> None:
    """Upsert a release by name into a `sequence_table`, marking each name as inserted, updated or unchanged.

    Only the release is written, and only names and hashes are read from the table. Merging the same release again
    leaves the sequences unchanged.
    """
    release = with_content_hash(release)
    stored_hashes = target.read("content").withColumnRenamed("content", "old")
    old_hash = col("old")
    new_hash = col("content")
    action = (
        when(old_hash.isNull(), "inserted")
        .when(old_hash == new_hash, "unchanged")
        .otherwise("updated")
    )
    joined = release.select("name", new_hash).join(stored_hashes, "name", "left")
    target.replace_keys(joined.withColumn("action", action), release)


def replace_features(
    target: KeyedTable, released_names: DataFrame, released_features: DataFrame
) -> None:
    """Replace all features of the sequences in the `name` column of `released_names` with `released_features`.

    Only the new features are written, and the table is not read. If a released sequence has no features, its existing
    ones are deleted. The operation is idempotent.
    """
    target.replace_keys(
        released_names.select(col("name").alias("reference_name")), released_features
    )


def compare_releases(
    sequences: tuple[DataFrame, DataFrame],
    features: tuple[DataFrame, DataFrame],
    labels: tuple[str, str],
) -> DataFrame:
    """Return one row per name in either release, flagging whether its sequence, description and features match.

    `status` is same, differs, or `<label>_only`, in which case the three flags are null. Features are compared as
    multisets of type, span and strand: rows are weighted +1 in one release and -1 in the other, then summed.
    """

    def select_content(side: int) -> DataFrame:
        content = struct(
            struct("alphabet", digest("sequence")).alias("residues"), "description"
        )
        return sequences[side].select("name", content.alias(f"side_{side}"))

    def select_weighted_features(side: int) -> DataFrame:
        return features[side].select(*feature_keys, lit(1 - 2 * side).alias("vote"))

    def when_in_both(flag: Column) -> Column:
        return when(left.isNotNull() & right.isNotNull(), flag)

    feature_keys = [name for name in FEATURES.names if name not in ("source", "name")]
    left, right = col("side_0"), col("side_1")
    feature_diffs = (
        select_weighted_features(0)
        .union(select_weighted_features(1))
        .groupBy(feature_keys)
        .agg(F.sum("vote").alias("balance"))
        .groupBy(col("reference_name").alias("name"))
        .agg(bool_or(col("balance") != 0).alias("unbalanced"))
    )
    match_flags = {
        "same_sequence": when_in_both(left["residues"] == right["residues"]),
        "same_description": when_in_both(
            left["description"].eqNullSafe(right["description"])
        ),
        "same_features": when_in_both(~col("unbalanced").eqNullSafe(True)),
    }
    status = (
        when(right.isNull(), f"{labels[0]}_only")
        .when(left.isNull(), f"{labels[1]}_only")
        .when(least(*match_flags), "same")
        .otherwise("differs")
    )
    joined = (
        select_content(0)
        .join(select_content(1), "name", "full")
        .join(feature_diffs, "name", "left")
    )
    return joined.withColumns(match_flags).select(
        "name", status.alias("status"), *match_flags
    )
