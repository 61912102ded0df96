"""Pack documents into as few training sequences as possible, splitting only oversized ones (Ding et al. 2024).

Pieces are hash-partitioned into shards of bounded size, so all shards get a similar length distribution. Each shard is
packed by an island-model genetic algorithm. Between epochs, a shuffle migrates each island's best packing to the next.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
)

from strandloom.functions.vectorized import prefix_sums, concat_ranges
from strandloom.llm.byte_pairs import BytePairModel
from strandloom.llm.columns import quoted_columns
from strandloom.llm.genetic import Island
from strandloom.llm.ragged import Ragged, broadcast_model, apply_arrow_kernel
from strandloom.session import get_shuffle_partitions
from strandloom.storage.scratch import materialize_with_metrics

# Bytes of text per tokenization batch. The distinct words in a batch are encoded together.
BATCH_BYTES = 4 << 20

_PIECES_SCHEMA = "array<struct<piece:int,start:long,length:long,token_ids:binary>>"
_POPULATION_SCHEMA = (
    "island int, lengths array<int>, bins array<int>, n_bins long, looseness long"
)


class EvolutionConfig(NamedTuple):
    """Genetic algorithm settings for each shard of about `shard_pieces` pieces."""

    shard_pieces: int = 16_384
    islands: int = 3
    epochs: int = 2
    population: int = 4
    children_per_epoch: int = 100
    seed: int = 0


def split_into_pieces(
    documents: DataFrame, model: BytePairModel, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents, append `end_id`, and return a row per piece: `doc_id`, `piece`, `start`, `length`, `token_ids`.

    Only documents longer than `capacity` tokens are split, and only the first piece may be shorter than `capacity`. A
    null or empty text yields one piece containing `end_id`. Duplicate rows yield duplicate pieces, a null `doc_id` stays
    null, and other columns are dropped.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    model_broadcast = broadcast_model(documents, model)

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = model_broadcast.value.encode(texts)
        ids = Ragged(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        piece_counts = -(-ids.lengths // capacity)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        starts = np.maximum(
            np.repeat(ids.lengths - piece_counts * capacity, piece_counts)
            + piece_indices * capacity,
            0,
        )
        pieces = Ragged(
            ids.values,
            np.append(
                np.repeat(ids.offsets[:-1], piece_counts) + starts, len(ids.values)
            ),
        )
        fields = [
            piece_indices.astype(np.int32),
            starts,
            pieces.lengths,
            pieces.binary(),
        ]
        structs = pa.StructArray.from_arrays(
            fields, ["piece", "start", "length", "token_ids"]
        )
        return pa.ListArray.from_arrays(
            prefix_sums(piece_counts).astype(np.int32), structs
        )

    pieces = apply_arrow_kernel(
        tokenize_and_split, _PIECES_SCHEMA, "text", slice_bytes=BATCH_BYTES
    )
    return documents.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def _run_epoch(
    individuals: pa.Table, capacity: int, effort: EvolutionConfig, epoch: int
) -> pa.Table:
    """Return an island's next population, plus a copy of its best packing to migrate to the shard's next island."""
    island_id = individuals["island"][0].as_py()
    lengths = individuals["lengths"][0].values.to_numpy()
    island = Island(lengths, capacity, (effort.seed, island_id, epoch))
    genomes = sorted(
        (bins.values.to_numpy() for bins in individuals["bins"].drop_null()),
        key=np.ndarray.tobytes,
    )
    population = list(map(island.packing, genomes)) or island.founders(
        effort.population
    )
    population = island.evolve(population, effort.population, effort.children_per_epoch)
    next_island_id = (
        island_id - island_id % effort.islands + (island_id + 1) % effort.islands
    )
    target_islands = [island_id] * len(population) + [next_island_id]
    packings = [*population, population[0]]
    n_bins, looseness = zip(*(packing.cost() for packing in packings), strict=True)
    columns = [
        np.int32(target_islands),
        [lengths] * len(target_islands),
        [np.int32(packing.bins) for packing in packings],
    ]
    return pa.table(
        [*columns, n_bins, looseness],
        ["island", "lengths", "bins", "n_bins", "looseness"],
    )


def _after_epoch(
    individuals: DataFrame, capacity: int, effort: EvolutionConfig, epoch: int
) -> DataFrame:
    def evolve_island(population: pa.Table) -> pa.Table:
        return _run_epoch(population, capacity, effort, epoch)

    return individuals.groupBy("island").applyInArrow(evolve_island, _POPULATION_SCHEMA)


def _find_best_packings(
    shards: DataFrame, capacity: int, effort: EvolutionConfig, n_shards: int
) -> DataFrame:
    """Return the best bin assignment (`bins`) found for the `members` of each `shard`."""
    first_island = col("shard") * effort.islands
    islands = explode(sequence(first_island, first_island + effort.islands - 1)).alias(
        "island"
    )
    null_bins = lit(None).cast("array<int>").alias("bins")
    individuals = shards.select(
        islands, col("members.length").alias("lengths"), null_bins
    )
    n_partitions = min(
        n_shards * effort.islands, get_shuffle_partitions(shards.sparkSession)
    )
    for epoch in range(effort.epochs):
        individuals = _after_epoch(
            individuals.repartitionById(n_partitions, "island"), capacity, effort, epoch
        )
    shard = floor(col("island") / effort.islands).cast("int").alias("shard")
    return individuals.groupBy(shard).agg(
        F.min(struct("n_bins", "looseness", "bins"))["bins"].alias("bins")
    )


def _compute_placements(
    rows: DataFrame, capacity: int, effort: EvolutionConfig, n_rows: int
) -> DataFrame:
    """Return the `offset` and `sequence_id` of each `row_id`. A sequence's id is the `row_id` of its first piece."""
    n_shards = max(ceil(n_rows / effort.shard_pieces), 1)
    members = sort_array(collect_list(struct("length", "row_id")), asc=False).alias(
        "members"
    )
    shards = rows.groupBy(pmod(F.hash("row_id"), n_shards).alias("shard")).agg(members)
    packed = shards.join(
        _find_best_packings(shards, capacity, effort, n_shards), "shard"
    )
    pieces = packed.select("shard", inline(arrays_zip("members", "bins"))).select(
        "shard", "bins", "members.*"
    )
    bin_window = Window.partitionBy(struct("shard", "bins")).orderBy(
        desc("length"), "row_id"
    )
    offset = F.sum("length").over(bin_window) - col("length")
    return pieces.select(
        "row_id",
        first("row_id").over(bin_window).alias("sequence_id"),
        offset.alias("offset"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, effort: EvolutionConfig | None = None
) -> DataFrame:
    """Add each row's `sequence_id` and its `offset` in that sequence. Pieces are laid out contiguously from offset 0.

    Only `length` is read; a null or a value outside 1 to `capacity` raises `ValueError`. Every row is placed exactly
    once, including each copy of a duplicate row. No shard uses more sequences than best-fit decreasing would.
    """
    effort = effort or EvolutionConfig()
    rows = pieces.select(
        monotonically_increasing_id().alias("row_id"),
        col("length").try_cast("int").alias("length"),
        struct(*quoted_columns(pieces, ("sequence_id", "offset"))).alias("row"),
    )
    n_valid = count_if(col("length").between(1, capacity))
    is_short = col("length") < capacity
    rows, counts = materialize_with_metrics(
        rows, "pieces", all=count("*"), fitting=n_valid, short=count_if(is_short)
    )
    if counts["fitting"] < counts["all"]:
        raise ValueError(
            f"{counts['all'] - counts['fitting']} pieces have no length from 1 to {capacity}"
        )
    placed = rows.join(
        _compute_placements(rows.where(is_short), capacity, effort, counts["short"]),
        "row_id",
        "left",
    )
    sequence_id = coalesce("sequence_id", "row_id")
    offset = coalesce("offset", lit(0))
    return placed.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids`, plus its pieces' `doc_ids` and `offsets` for masking."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    ).alias("token_ids")
    layout_columns = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    ]
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", token_ids, *layout_columns)
    )
