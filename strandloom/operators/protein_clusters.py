"""Exact greedy clustering of proteins at 90 percent identity, longest first (Li and Godzik 2006).

A protein within d edits of another contains at least one of any d + 1 disjoint segments of it, so a join on segments
finds every similar pair, which is then verified by edit distance. Proteins are deduplicated first, and large families
are compared only against their top-ranked member. Greedy selection then runs on the similar pairs among the rest.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    struct,
    substr,
    upper,
    when,
    xxhash64,
)

from strandloom.distributed.skew import broadcast_or_salted_join, salted_join
from strandloom.functions.alphabets import is_valid_sequence
from strandloom.functions.text import digest
from strandloom.session import get_shuffle_partitions
from strandloom.storage.scratch import materialize, materialize_with_count

# Two proteins are similar if they differ by at most one edit per this many residues of the longer one.
RESIDUES_PER_EDIT = 10

# Minimum protein length -> segment size, chosen so that d + 1 disjoint segments fit when d edits are allowed.
_SEGMENT_SIZES = {10: 5, 20: 6, 32: 8}

# A segment shared by more than this many proteins indicates a large family. Affects performance only, not results.
LARGE_FAMILY = 200

# Similar pairs are resolved in parallel passes until at most this many (32 MB) remain for a single task.
PAIRS_PER_TASK = 2_000_000


def _segment_size(length: Column) -> Column:
    return greatest(
        *(
            when(length >= min_length, size)
            for min_length, size in _SEGMENT_SIZES.items()
        )
    )


def _explode_substrings(proteins: DataFrame, starts: Column) -> DataFrame:
    substring_hash = xxhash64(substr("residues", col("at") + 1, "size")).alias("piece")
    return proteins.withColumn("at", explode(starts)).select(
        "id", "length", "at", substring_hash
    )


def _extract_segments(proteins: DataFrame) -> DataFrame:
    """Split each protein into disjoint segments; any similar protein of equal or shorter length must contain one."""
    length, size = col("length"), col("size")
    last_start = floor(length / RESIDUES_PER_EDIT).cast("int") * size
    return _explode_substrings(
        proteins.withColumn("size", _segment_size(length)),
        F.sequence(lit(0), last_start, size),
    )


def _extract_substrings(proteins: DataFrame) -> DataFrame:
    """Extract all substrings of each protein in the segment sizes used by similar proteins at least as long."""
    length = col("length")
    max_similar_length = floor(length * RESIDUES_PER_EDIT / (RESIDUES_PER_EDIT - 1))
    sizes = array_distinct(
        array(_segment_size(length), _segment_size(max_similar_length))
    )
    repartitioned = proteins.repartition(
        get_shuffle_partitions(proteins.sparkSession), "id"
    )
    return _explode_substrings(
        repartitioned.withColumn("size", explode(sizes)),
        F.sequence(lit(0), length - col("size")),
    )


def _add_first_prefix(proteins: DataFrame, *columns: str) -> DataFrame:
    return proteins.withColumnsRenamed({name: f"first_{name}" for name in columns})


def _find_similar_pairs(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Return the similar pairs that satisfy `condition` and whose left protein is at least as long as the right.

    The output has `first_id` and `first_length` from `left`, `id` from `right`, and the edit `distance`.
    """
    n_segments = (
        left.agg(F.sum(floor(col("length") / RESIDUES_PER_EDIT) + 1)).first()[0] or 0
    )
    segments = _add_first_prefix(_extract_segments(left), "id", "length", "at")
    hits = broadcast_or_salted_join(
        _extract_substrings(right), segments, ["piece"], n_segments
    )
    max_edits = floor(col("first_length") / RESIDUES_PER_EDIT).cast("int")
    length_diff = col("first_length") - col("length")
    shift = col("first_at") - col("at")
    hits = hits.where(
        condition
        & (length_diff >= 0)
        & (F.abs(shift) + F.abs(length_diff - shift) <= max_edits)
    )
    pairs = materialize(
        hits.select("first_id", "first_length", "id").distinct(), "candidate-pairs"
    )
    pairs = salted_join(pairs, right.select("id", "residues"), ["id"])
    pairs = salted_join(
        pairs,
        _add_first_prefix(left.select("id", "residues"), "id", "residues"),
        ["first_id"],
    )
    residue_cols = (col(name).cast("string") for name in ("first_residues", "residues"))
    distance = call_function("levenshtein", *residue_cols, max_edits).alias("distance")
    repartitioned = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "first_id", "id"
    )
    return materialize(
        repartitioned.select("first_id", "first_length", "id", distance), "distances"
    ).where("distance >= 0")


def _outranks(other_id_col: str) -> Column:
    return (col("first_length") > col("length")) | (col("first_id") < col(other_id_col))


def _find_covered_ids(pairs: DataFrame, outranked_pairs: DataFrame) -> DataFrame:
    """Return each `id` paired with a confirmed representative: a `first_id` that is no `id` in `outranked_pairs`."""
    confirmed = salted_join(
        pairs,
        _add_first_prefix(outranked_pairs.select("id").distinct(), "id"),
        ["first_id"],
        "left_anti",
    )
    return confirmed.select("id").distinct()


def _prune_large_families(proteins: DataFrame) -> DataFrame:
    """Drop proteins covered by a representative that is the top-ranked protein containing a frequent segment."""
    while True:
        frequent = (
            _extract_segments(proteins)
            .groupBy("piece")
            .count()
            .where(col("count") > LARGE_FAMILY)
        )
        frequent, n_frequent = materialize_with_count(
            frequent.select("piece"), "frequent-segments"
        )
        if not n_frequent:
            return proteins
        hits = broadcast_or_salted_join(
            _extract_substrings(proteins), frequent, ["piece"], n_frequent
        )
        top_ids = hits.groupBy("piece").agg(
            min_by("id", struct(-col("length"), "id")).alias("id")
        )
        candidates = materialize(
            proteins.join(top_ids.select("id").distinct(), "id"), "family-heads"
        )
        member_pairs = _find_similar_pairs(candidates, proteins, _outranks("id"))
        outranked_pairs = _find_similar_pairs(proteins, candidates, _outranks("id"))
        covered, n_covered = materialize_with_count(
            _find_covered_ids(member_pairs, outranked_pairs), "claimed"
        )
        proteins = materialize(proteins.join(covered, "id", "left_anti"), "proteins")
        if n_covered <= LARGE_FAMILY:
            return proteins


def _find_covered_ids_greedily(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    covered = set()
    for batch in batches:
        for first_id, other_id in zip(
            batch["first_id"].to_pylist(), batch["id"].to_pylist(), strict=True
        ):
            if first_id not in covered:
                covered.add(other_id)
    yield pa.record_batch({"id": pa.array(covered, pa.int64())})


def _select_representatives(proteins: DataFrame) -> DataFrame:
    proteins = _prune_large_families(proteins)
    covered = []
    pairs = _find_similar_pairs(proteins, proteins, _outranks("id"))
    while pairs.count() > PAIRS_PER_TASK:
        covered.append(materialize(_find_covered_ids(pairs, pairs), "claimed"))
        for id_col in ("id", "first_id"):
            pairs = salted_join(pairs, covered[-1].toDF(id_col), [id_col], "left_anti")
        pairs = materialize(pairs, "open-pairs")
    sorted_pairs = pairs.repartition(1).sortWithinPartitions(
        desc("first_length"), "first_id"
    )
    covered = reduce(
        DataFrame.union,
        covered,
        sorted_pairs.mapInArrow(_find_covered_ids_greedily, "id long"),
    )
    return materialize(proteins.join(covered, "id", "left_anti"), "representatives")


def cluster_proteins(sequences: DataFrame) -> DataFrame:
    """Return `representative_id`, `distance` and `cluster_size` for the `sequence_id` of each valid, non-empty protein.

    Proteins are ranked by descending length, then by id. A protein is a representative unless it is similar to a
    higher-ranked representative, in which case it is assigned to the nearest of those, with ties broken by rank. No
    two representatives are similar, and similarity is not applied transitively. Comparison is case-insensitive, and
    each residue matches only itself.
    """
    sequence = col("sequence")
    is_protein = (
        (col("alphabet") == "PROTEIN")
        & (sequence != "")
        & is_valid_sequence(sequence, lit("PROTEIN"))
    )
    # Cast to binary for constant-time substring offsets; a string has to be scanned from its start.
    records = sequences.where(is_protein).select(
        "sequence_id", upper(sequence).cast("binary").alias("residues")
    )
    records = records.withColumns(
        {"key": digest("residues"), "length": F.length("residues")}
    )
    min_ids = materialize(
        records.groupBy("key").agg(F.min("sequence_id").alias("id")), "protein-ids"
    )
    proteins = records.select(
        col("sequence_id").alias("id"), "length", "residues"
    ).join(min_ids, "id", "left_semi")
    proteins = materialize(proteins, "proteins")
    representatives = _select_representatives(proteins)

    # A duplicate with a higher id may be outranked by more representatives than the first copy, so check rank per row.
    pairs = _find_similar_pairs(
        representatives, proteins.join(representatives, "id", "left_anti"), lit(True)
    )
    pairs = pairs.union(representatives.select("id", "length", "id", lit(0))).join(
        min_ids, "id"
    )
    candidates = salted_join(records.drop("residues"), pairs, ["key"])
    candidates = candidates.where((col("distance") == 0) | _outranks("sequence_id"))
    best = F.min(struct("distance", -col("first_length"), "first_id"))
    assignment_cols = [
        best["first_id"].alias("representative_id"),
        best["distance"].cast("long").alias("distance"),
    ]
    members = materialize(
        candidates.groupBy("sequence_id").agg(*assignment_cols), "cluster-members"
    )
    sizes = members.groupBy("representative_id").agg(count("*").alias("cluster_size"))
    return salted_join(members, sizes, ["representative_id"]).select(
        *members.columns, "cluster_size"
    )
