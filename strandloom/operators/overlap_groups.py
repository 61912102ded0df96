"""Group DNA sequences that are linked, directly or transitively, by long exact matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    substr,
)

from strandloom.distributed.components import connected_components
from strandloom.distributed.skew import salted_join
from strandloom.functions.alphabets import reverse_complement
from strandloom.functions.kmers import MAX_K, super_kmers
from strandloom.functions.text import WIDE_HASH_COLUMNS, wide_hash
from strandloom.operators.tiles import LOOKUP_TILE_WIDTH, split_and_repartition
from strandloom.session import get_shuffle_partitions
from strandloom.storage.scratch import materialize


def _find_shared_keys(occurrences: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the keys that occur in more than one sequence, with the lowest `sequence_id` as `a`."""
    id_ranges = occurrences.groupBy(*key_cols).agg(
        F.min("sequence_id").alias("a"), F.max("sequence_id").alias("last")
    )
    return id_ranges.where(col("a") != col("last")).drop("last")


def _build_star_edges(occurrences: DataFrame) -> DataFrame:
    """Link all sequences that share a hash to the lowest id among them. A star avoids quadratic all-pairs edges."""
    # Deduplicate first: a tandem repeat yields the same hash many times, and salting cannot spread identical rows.
    occurrences = occurrences.select(*WIDE_HASH_COLUMNS, "sequence_id").distinct()
    return salted_join(
        occurrences,
        _find_shared_keys(occurrences, WIDE_HASH_COLUMNS),
        WIDE_HASH_COLUMNS,
    ).select("a", col("sequence_id").alias("b"))


def find_overlap_groups(sequences: DataFrame, min_shared: int = 100) -> DataFrame:
    """Return one row per `sequence_id` with `group_id` (the lowest id in its group) and `group_size`.

    Two sequences are linked if they share `min_shared` consecutive bases on either strand. Sequences are split into
    super-k-mers by minimizer, and identical super-k-mers are linked directly. Only distinct super-k-mers whose
    minimizer also occurs in another sequence are exploded into windows, so only a small fraction of all windows is
    shuffled.
    """
    tiles = split_and_repartition(
        sequences.select("sequence_id", "sequence"), min_shared - 1, LOOKUP_TILE_WIDTH
    )
    split_tiles = tiles.select(
        "sequence_id",
        super_kmers("tile", min(MAX_K, min_shared), min_shared).alias("cut"),
    )
    super_kmer = col("stretch")
    hashed = materialize(
        split_tiles.select("sequence_id", inline("cut")).select(
            "*", *wide_hash(super_kmer)
        ),
        "stretches",
    )

    deduplicated = hashed.groupBy("minimizer", super_kmer).agg(
        F.min("sequence_id").alias("sequence_id")
    )
    candidates = salted_join(
        deduplicated,
        _find_shared_keys(deduplicated, ["minimizer"]),
        ["minimizer"],
        "left_semi",
    )
    pos = col("at")
    last_pos = octet_length("mirrored") - min_shared + 1
    canonical_window = least(
        substr(super_kmer, pos, lit(min_shared)),
        substr("mirrored", last_pos - pos + 1, lit(min_shared)),
    )
    windows = (
        candidates.withColumn("mirrored", reverse_complement(super_kmer))
        .repartition(get_shuffle_partitions(sequences.sparkSession), super_kmer)
        .withColumn("at", explode(sequence(lit(1), last_pos)))
        .select("sequence_id", *wide_hash(canonical_window))
    )

    components = connected_components(
        _build_star_edges(hashed).union(
            _build_star_edges(materialize(windows, "shared-windows"))
        )
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    memberships = salted_join(components, groups, ["component"]).withColumnRenamed(
        "node", "sequence_id"
    )
    return (
        sequences.select("sequence_id")
        .join(memberships, "sequence_id", "left")
        .select(
            "sequence_id",
            coalesce("group_id", "sequence_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
