"""Find pairs of DNA sequences with similar k-mer sets, using MinHash sketches to avoid an all-pairs comparison."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from strandloom.distributed.skew import salted_join
from strandloom.functions.kmers import kmer_sketch
from strandloom.functions.text import wide_hash
from strandloom.functions.vectorized import find_run_starts
from strandloom.operators.tiles import split_and_repartition
from strandloom.storage.scratch import materialize

# How far below the similarity threshold a pair may score on its tokens, and then its sketch, before it is dropped.
TOKEN_MARGIN = 0.12
SKETCH_MARGIN = 0.05

# Wide tiles limit the partial sketches to merge per chromosome: at most 64 MB for the longest string Spark supports.
SKETCH_TILE_WIDTH = 1 << 18

# Approximate block size when comparing a group of related sequences.
SKETCHES_PER_BLOCK = 500

_PAIR_COLUMNS = ["left", "right"]


def _build_sketches(sequences: DataFrame, k: int, sketch_size: int) -> DataFrame:
    """Return `sequence_id`, `sketch` and its 128-bit `sketch_id` for each sequence with at least one k-mer."""
    tiles = split_and_repartition(
        sequences.select("sequence_id", "sequence"), k - 1, SKETCH_TILE_WIDTH
    )
    parts, sketch = col("parts"), col("sketch")
    merged = F.slice(sort_array(array_distinct(flatten(parts))), 1, sketch_size)
    return (
        tiles.select("sequence_id", kmer_sketch("tile", k, sketch_size).alias("sketch"))
        .where(size(sketch) > 0)
        .groupBy("sequence_id")
        .agg(collect_list(sketch).alias("parts"))
        .select(
            "sequence_id",
            when(size(parts) == 1, parts[0]).otherwise(merged).alias("sketch"),
        )
        .withColumn("sketch_id", struct(*wide_hash(sketch)))
    )


def _extract_tokens(sketches: DataFrame, sketch_size: int, n_tokens: int) -> DataFrame:
    """Return one row per sequence, `level` and `token`. A level samples the lowest 1 / 2 ** level of the hash range.

    Each sequence is emitted at the level for its size and at the next, so it can match sequences twice as large.
    """

    def quantile(hash_value: Column) -> Column:
        return hash_value / 2.0**64 + 0.5

    n_kmers = coalesce(
        sketch_size / quantile(get("sketch", sketch_size - 1)), size("sketch")
    )
    base_level = greatest(floor(log2(n_kmers / n_tokens)), lit(0))
    return (
        sketches.select(
            "sequence_id",
            "sketch",
            explode(array(base_level, base_level + 1)).alias("level"),
        )
        .select("sequence_id", "level", explode("sketch").alias("token"))
        .where(quantile(col("token")) <= F.pow(0.5, "level"))
    )


def _group_shared_tokens(tokens: DataFrame) -> DataFrame:
    """Collapse each sequence's shared tokens to one row per level and posting list, identified by its hash `holders`.

    A sequence's `n_tokens` tokens are ordered by ascending frequency. `rest` counts the tokens in this group and all
    later ones: an upper bound on the overlap with a sequence that has none of the earlier tokens.
    """
    tokens = materialize(tokens, "tokens")
    token_stats = tokens.groupBy("token", "level").agg(
        count("*").alias("n_holders"),
        bit_xor(xxhash64("level", "sequence_id")).alias("holders"),
    )
    sequence_window = Window.partitionBy("sequence_id", "level")
    frequency_window = sequence_window.orderBy(desc("n_holders"), "holders")
    return (
        salted_join(
            tokens, token_stats.where(col("n_holders") > 1), ["token", "level"], "left"
        )
        .groupBy("sequence_id", "level", "n_holders", "holders")
        .count()
        .withColumns(
            {
                "n_tokens": F.sum("count").over(sequence_window),
                "rest": F.sum("count").over(frequency_window),
            }
        )
        .where(col("holders").isNotNull())
        .select("holders", "sequence_id", "n_tokens", "rest")
    )


def _find_candidate_pairs(tokens: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs (`left`, `right`): a superset of those whose token similarity reaches `threshold`.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu 2008). A contaminant's tokens are frequent and sort
    last, so they only generate candidates among sequences that consist mostly of that contaminant.
    """
    remaining_fraction = col("rest") / col("n_tokens")
    prefixes = materialize(
        _group_shared_tokens(tokens).where(remaining_fraction >= threshold),
        "rare-tokens",
    )

    def join_side(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            "holders", struct("n_tokens", "sequence_id", "rest").alias(name)
        )

    smaller = col("smaller")
    larger = col("larger")
    ids = smaller["sequence_id"], larger["sequence_id"]
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = overlap_ratio * (smaller["n_tokens"] + larger["n_tokens"])
    return (
        salted_join(
            join_side("larger", prefixes),
            join_side(
                "smaller", prefixes.where(remaining_fraction >= 2 * overlap_ratio)
            ),
            ["holders"],
        )
        .where(
            (smaller < larger) & (least(smaller["rest"], larger["rest"]) >= min_overlap)
        )
        .select(least(*ids).alias("left"), greatest(*ids).alias("right"))
        .distinct()
    )


def _estimate_jaccard(
    pairs: pa.Table, sketches: pa.Table, sketch_size: int
) -> pa.Table:
    """Estimate each pair's Jaccard similarity over the hash range in which both sketches are complete."""
    pairs, sketches = pairs.sort_by("left"), sketches.sort_by("sequence_id")
    hash_lists = sketches["sketch"].combine_chunks()
    sizes = hash_lists.value_lengths().to_numpy()
    # Replace hashes with their ranks, and pad short sketches with a sentinel rank above every limit.
    unique_hashes, ranks = np.unique(
        hash_lists.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.full((len(sizes), sketch_size), len(unique_hashes), np.int32)
    matrix[np.arange(sketch_size) < sizes[:, None]] = ranks
    limits = np.minimum(matrix[:, -1], len(unique_hashes) - 1)
    left_idx, right_idx = (
        np.searchsorted(sketches["sequence_id"].to_numpy(), pairs[side].to_numpy())
        for side in _PAIR_COLUMNS
    )
    similarities = np.empty(len(pairs))
    in_left = np.zeros(len(unique_hashes) + 1, bool)
    for start, end in pairwise([*find_run_starts(left_idx).tolist(), len(pairs)]):
        left_ranks = matrix[left_idx[start], : sizes[left_idx[start]]]
        right_ranks = matrix[right_idx[start:end]]
        limit = np.minimum(limits[left_idx[start]], limits[right_idx[start:end]])
        in_left[left_ranks] = True
        n_shared = in_left.take(right_ranks).sum(axis=1)
        in_left[left_ranks] = False
        n_total = np.searchsorted(left_ranks, limit, "right") + (
            right_ranks <= limit[:, None]
        ).sum(axis=1)
        similarities[start:end] = n_shared / (n_total - n_shared)
    return pairs.select(_PAIR_COLUMNS).append_column(
        "similarity", pa.array(similarities)
    )


def _assign_pairs_to_tiles(
    pairs: DataFrame, sketches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs with the `tile` in which they are compared, and the `sequence_id` values each tile needs.

    A tile is a pair of blocks. Related sequences tend to share their minimum hash, so it is used as the blocking key.
    A sketch is then shuffled once per block of related sequences rather than once per related sequence.
    """
    min_hashes = sketches.select("sequence_id", col("sketch")[0].alias("least"))
    with_group_size = salted_join(
        min_hashes, min_hashes.groupBy("least").count(), ["least"]
    )
    block = xxhash64(
        "least", pmod(xxhash64("sequence_id"), ceil(col("count") / SKETCHES_PER_BLOCK))
    )
    blocks = materialize(
        with_group_size.select("sequence_id", block.alias("block")), "sketch-blocks"
    )
    for side in _PAIR_COLUMNS:
        pairs = pairs.join(blocks.toDF(side, f"{side}_block"), side)
    tile = xxhash64(
        least("left_block", "right_block"), greatest("left_block", "right_block")
    )
    pairs = materialize(
        pairs.select(tile.alias("tile"), *_PAIR_COLUMNS), "candidate-pairs"
    )
    return (
        pairs,
        pairs.select(
            "tile", explode(array(*_PAIR_COLUMNS)).alias("sequence_id")
        ).distinct(),
    )


def _with_similarity(
    pairs: DataFrame, distinct_sketches: DataFrame, sketch_size: int
) -> DataFrame:
    def score_batch(batch_pairs: pa.Table, batch_sketches: pa.Table) -> pa.Table:
        return _estimate_jaccard(batch_pairs, batch_sketches, sketch_size)

    pairs, required_ids = _assign_pairs_to_tiles(pairs, distinct_sketches)
    # Most tiles are tiny, so they are compared in batches of about two blocks' worth of sketches.
    batch = pmod(
        "tile", lit(required_ids.count() // (2 * SKETCHES_PER_BLOCK) + 1)
    ).alias("batch")
    required_ids = required_ids.select(batch, "sequence_id").distinct()
    sketches = required_ids.join(
        distinct_sketches.select("sequence_id", "sketch"), "sequence_id"
    )
    batches = (
        pairs.select(batch, *_PAIR_COLUMNS)
        .groupBy("batch")
        .cogroup(sketches.groupBy("batch"))
    )
    return batches.applyInArrow(score_batch, "left long, right long, similarity double")


def find_similar_pairs(
    sequences: DataFrame,
    min_similarity: float = 0.5,
    k: int = 21,
    sketch_size: int = 1_024,
    n_tokens: int = 128,
) -> DataFrame:
    """Return pairs `left_id` < `right_id` with the estimated Jaccard `similarity` of their canonical k-mers.

    Sequences with identical k-mer sets are always paired, and about 1% of the pairs right at `min_similarity` are
    missed. Pairs up to `SKETCH_MARGIN` below it may also be returned. Identical sketches are deduplicated before
    comparison, with the lowest `sequence_id` as their representative.

    `sketch_size` hashes are kept per sequence: similarities are exact up to that many k-mers, and above that have a
    standard deviation of at most 0.5 / sqrt(sketch_size). Candidate generation uses all hashes below a cutoff that
    keeps between one and two times `n_tokens` per sequence; more tokens improve recall.
    """
    if not 0.5 <= min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be between 0.5 and 1, got {min_similarity}"
        )
    if not 0 < 4 * n_tokens <= sketch_size:
        raise ValueError(
            f"n_tokens must be positive and at most a quarter of sketch_size, got {n_tokens}"
        )
    sketches = materialize(_build_sketches(sequences, k, sketch_size), "sketches")
    representatives = sketches.groupBy("sketch_id").agg(
        F.min("sequence_id").alias("first"), count("*").alias("n_copies")
    )
    distinct_sketches = sketches.join(
        representatives.select(col("first").alias("sequence_id")),
        "sequence_id",
        "left_semi",
    )
    distinct_sketches = materialize(distinct_sketches, "distinct-sketches")
    candidates = _find_candidate_pairs(
        _extract_tokens(distinct_sketches, sketch_size, n_tokens),
        min_similarity - TOKEN_MARGIN,
    )
    scored_pairs = _with_similarity(candidates, distinct_sketches, sketch_size)
    self_pairs = representatives.where(col("n_copies") > 1).select(
        "first", "first", lit(1.0)
    )
    pairs = materialize(scored_pairs, "compared-pairs").where(
        col("similarity") >= min_similarity - SKETCH_MARGIN
    )
    pairs = pairs.union(self_pairs)

    members = salted_join(
        sketches.select("sketch_id", "sequence_id"), representatives, ["sketch_id"]
    )
    members = materialize(members.select("first", "sequence_id"), "sketch-members")
    for side in ("left", "right"):
        pairs = salted_join(members.toDF(side, f"{side}_id"), pairs, [side])
    ids = col("left_id"), col("right_id")
    return pairs.where((col("left") != col("right")) | (ids[0] < ids[1])).select(
        least(*ids).alias("left_id"), greatest(*ids).alias("right_id"), "similarity"
    )
