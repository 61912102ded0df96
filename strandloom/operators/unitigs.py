"""Assemble reads into unitigs, the non-branching paths of their de Bruijn graph.

Every node starts as a fragment. A fragment end is *open*, and stores its (k-1)-mer, if exactly one node ends and
exactly one begins with that (k-1)-mer. Fragments are repeatedly partitioned into buckets and merged within each
bucket until no end is open. The first iteration partitions by minimizer, which colocates adjacent nodes (Chikhi,
Limasset and Medvedev 2016); later iterations partition each fragment by one of its open ends, chosen at random.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from strandloom.functions.alphabets import reverse_complement
from strandloom.functions.kmers import decode_kmer, pack_kmers, reverse_complement_kmers
from strandloom.functions.text import char_count
from strandloom.functions.vectorized import Texts
from strandloom.operators.kmer_counting import count_kmers
from strandloom.storage.scratch import materialize_with_count

FRAGMENTS_PER_TASK = 500_000

# A minimizer is this much shorter than a node, so at most 9 * 4 ** 8 nodes, about 600,000, can share one.
_MINIMIZER_SLACK = 8


def _build_nodes(solid_kmers: DataFrame, k: int) -> DataFrame:
    """Return both orientations of each solid k-mer as fragments: `kmer`, `count_sum`, and open `left`/`right` ends.

    The graph is symmetric under reverse complement, so ends are evaluated only for canonical k-mers, at canonical
    junctions.
    """

    @arrow_udf("long")
    def reverse_complement_udf(kmers: pa.Array) -> pa.Array:
        return pa.array(reverse_complement_kmers(kmers.to_numpy(), k))

    def prefix(node: str) -> Column:
        return shiftright(node, 2)

    def suffix(node: str) -> Column:
        return col(node).bitwiseAND(4 ** (k - 1) - 1)

    def build_fragment(node: str, left_open: str, right_open: str) -> Column:
        left = when(col(left_open), prefix(node))
        right = when(col(right_open), suffix(node))
        return struct(col(node).alias("kmer"), left.alias("left"), right.alias("right"))

    # At each end, one orientation of the node enters a junction and the other exits that junction's reverse complement.
    is_right = col("is_right")
    is_open = col("is_open")
    entry_junction = when(is_right, suffix("kmer")).otherwise(suffix("mirror"))
    exit_junction = when(is_right, prefix("mirror")).otherwise(prefix("kmer"))
    junction_window = Window.partitionBy("junction")
    in_degree = count_if(entry_junction <= exit_junction).over(junction_window)
    out_degree = count_if(exit_junction <= entry_junction).over(junction_window)
    return (
        solid_kmers.withColumn("mirror", reverse_complement_udf("kmer"))
        .withColumn("is_right", explode(lit([False, True])))
        .withColumn("junction", least(entry_junction, exit_junction))
        .withColumn("is_open", (in_degree == 1) & (out_degree == 1))
        .groupBy("kmer", "mirror", col("multiplicity").alias("count_sum"))
        .agg(
            bool_or(is_open & ~is_right).alias("head"),
            bool_or(is_open & is_right).alias("tail"),
        )
        .select(
            "count_sum",
            inline(
                array(
                    build_fragment("kmer", "head", "tail"),
                    build_fragment("mirror", "tail", "head"),
                )
            ),
        )
    )


def _rank_linked_lists(predecessors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's list head and distance from it, by pointer jumping. A head is its own predecessor."""
    indices = np.arange(len(predecessors))
    head = predecessors
    rank = (predecessors != indices).astype(np.int64)
    min_index = indices
    for _ in range(len(indices).bit_length()):
        if (predecessors[head] == head).all():
            return head, rank
        head, rank, min_index = (
            head[head],
            rank + rank[head],
            np.minimum(min_index, min_index[head]),
        )
    # Items that have not reached a head are on a cycle. Break each cycle just before its smallest index.
    is_cycle_start = (predecessors[head] != head) & (min_index == indices)
    return (
        _rank_linked_lists(np.where(is_cycle_start, indices, predecessors))
        if is_cycle_start.any()
        else (head, rank)
    )


def _canonicalize_cycle(cycle: str, k: int) -> tuple[str, bool]:
    """Return the cycle rotated to start at its smallest node, and whether it is in canonical orientation.

    It is canonical if that node is no greater than the smallest node of its reverse complement.
    """
    n_nodes = len(cycle) - k + 1
    nodes = pack_kmers(Texts.of(pa.array([cycle])), k)[:n_nodes]
    start = int(nodes.argmin())
    return cycle[start:] + cycle[k - 1 : k - 1 + start], bool(
        nodes[start] <= reverse_complement_kmers(nodes, k).min()
    )


def _merge_fragments(k: int, fragments: pa.Table) -> pa.Table:
    """Merge the adjacent fragments in one bucket. Cycles are kept only in their canonical orientation."""
    predecessors = pc.index_in(
        fragments["left"], fragments["right"].combine_chunks(), skip_nulls=True
    )
    head, rank = _rank_linked_lists(
        pc.coalesce(
            predecessors, pa.array(np.arange(len(fragments), dtype=np.int32))
        ).to_numpy()
    )
    order = np.argsort(head.astype(np.int64) << 32 | rank)
    fragments = fragments.take(order).combine_chunks()
    is_first = rank[order] == 0
    offsets = np.append(np.flatnonzero(is_first), len(order))
    sequences = fragments["sequence"].chunk(0).cast(pa.string())
    trimmed = pc.if_else(
        is_first,
        sequences,
        pc.binary_slice(sequences.cast(pa.binary()), k - 1, 1 << 31).cast(
            sequences.type
        ),
    )
    merged = {
        "sequence": pc.binary_join(pa.ListArray.from_arrays(offsets, trimmed), ""),
        "count_sum": np.add.reduceat(fragments["count_sum"].to_numpy(), offsets[:-1]),
        "left": fragments["left"].take(offsets[:-1]),
        "right": fragments["right"].take(offsets[1:] - 1),
    }
    is_cycle = (
        pc.equal(merged["left"], merged["right"]).fill_null(False).combine_chunks()
    )
    cycles = [
        _canonicalize_cycle(cycle, k)
        for cycle in merged["sequence"].filter(is_cycle).to_pylist()
    ]
    canonical_cycles = pa.array(
        [cycle if is_canonical else None for cycle, is_canonical in cycles],
        sequences.type,
    )
    merged["sequence"] = pc.replace_with_mask(
        merged["sequence"], is_cycle, canonical_cycles
    )
    return pa.table(merged).filter(merged["sequence"].is_valid())


def _minimizer(k: int) -> Column:
    slack = min(_MINIMIZER_SLACK, k - 1)
    mask = 4 ** (k - slack) - 1
    return least(
        *(
            xxhash64(shiftright("kmer", 2 * shift).bitwiseAND(mask))
            for shift in range(slack + 1)
        )
    )


def _random_open_end_key(seed: int) -> Column:
    return least(
        *(
            when(col(end).isNotNull(), xxhash64(end, lit(seed)))
            for end in ("left", "right")
        )
    )


def assemble_unitigs(reads: DataFrame, k: int = 31, min_count: int = 3) -> DataFrame:
    """Assemble the k-mers seen at least `min_count` times on either strand into unitigs.

    Returns `sequence`, `length` and `mean_count`. Of a unitig and its reverse complement, the lexicographically
    smaller is returned. A cycle starts at its smallest node. `k` must be odd, so that no node is its own reverse
    complement.
    """
    if k % 2 == 0 or k < 3:
        raise ValueError(f"k must be odd and at least 3, got {k}")

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return _merge_fragments(k, bucket)

    solid_kmers, n_solid = materialize_with_count(
        count_kmers(reads, k, min_count), "solid-kmers"
    )
    fragments = _build_nodes(solid_kmers, k).withColumns(
        {"sequence": decode_kmer("kmer", k), "meeting_point": _minimizer(k)}
    )
    is_open = ~col("left").eqNullSafe(col("right"))
    n_open, finished = 2 * n_solid, []
    while n_open or not finished:
        n_buckets = max(math.ceil(n_open / FRAGMENTS_PER_TASK), 1)
        buckets = fragments.withColumn(
            "bucket", pmod("meeting_point", lit(n_buckets)).cast("int")
        )
        buckets = (
            buckets.drop("kmer", "meeting_point")
            .repartitionById(n_buckets, "bucket")
            .groupBy("bucket")
        )
        merged = buckets.applyInArrow(
            merge_bucket, "sequence string, count_sum long, left long, right long"
        )
        merged, n_open = materialize_with_count(merged, "fragments", is_open)
        finished.append(merged.where(~is_open))
        fragments = merged.where(is_open).withColumn(
            "meeting_point", _random_open_end_key(len(finished))
        )

    sequence = col("sequence")
    is_cycle = col("left").isNotNull()
    return (
        reduce(DataFrame.union, finished)
        .where(is_cycle | (sequence <= reverse_complement(sequence)))
        .select(
            sequence,
            char_count(sequence).alias("length"),
            (col("count_sum") / (length(sequence) - k + 1)).alias("mean_count"),
        )
    )
