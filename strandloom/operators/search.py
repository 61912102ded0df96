"""Shared steps for searching for reads in target sequences.

Two optimizations keep repeats from multiplying the work. Reads are deduplicated before the search. And seeds only
select target windows rather than pairing reads with target positions, so identical windows can be deduplicated before
they are joined to reads. Windows are grouped into a few *length classes*, each covering reads up to twice as long as
the previous class, so the window count does not grow with the number of distinct read lengths.
"""

from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    floor,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    substr,
    when,
)

from strandloom.distributed.skew import is_broadcastable, salted_join
from strandloom.functions.alphabets import mask_ambiguous_bases, reverse_complement
from strandloom.functions.kmers import (
    MAX_K,
    locate_minimizers,
    minimizers,
    sampled_minimizers,
)
from strandloom.functions.text import digest
from strandloom.operators.kmer_lookup import Buckets, in_blocks, look_up, texts_of
from strandloom.operators.tiles import cut, split_for_scan, split_and_repartition
from strandloom.schemas import LONG, table
from strandloom.session import get_shuffle_partitions, unless_configured
from strandloom.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Maximum window length for the finest tiling; each coarser tiling handles windows 16 times longer.
SHORT_WINDOW = 256

# A megabyte of reads can produce millions of seed hits, so stop AQE from coalescing partitions to its default minimum.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}


class ReadSearch:
    """Search state for reads of at least `min_length` characters and targets with `sequence_id` and `sequence`.

    The constructor materializes the distinct reads, each with a `read_key`, its masked `bases` and its copy count.
    """

    def __init__(self, reads: DataFrame, targets: DataFrame, min_length: int) -> None:
        self.reads = reads.where(F.length("sequence") >= min_length).withColumn(
            "bases", mask_ambiguous_bases("sequence")
        )
        self.targets = targets.select("sequence_id", "sequence")
        self.min_length = min_length
        distinct_reads = self.reads.groupBy("bases").agg(count("*").alias("n_reads"))
        key_columns = {
            "read_key": digest("bases"),
            "read_no": monotonically_increasing_id(),
        }
        with unless_configured(reads.sparkSession, _SMALL_PARTITION_CONF):
            self._distinct, metrics = materialize_with_metrics(
                distinct_reads.withColumns(
                    {**key_columns, "mirror": reverse_complement("bases")}
                ),
                "distinct-reads",
                n=count("bases"),
                n_bases=F.sum(octet_length("bases")),
                longest=F.max(octet_length("bases")),
            )
        self.n_distinct: int = metrics["n"]
        self.n_bases: int = metrics["n_bases"] or 0
        self.longest: int = metrics["longest"] or 0

    def both_strands(self) -> DataFrame:
        """Return each distinct read twice: unchanged with `strand` FORWARD, and reverse-complemented with REVERSE.

        `strand_no` is a compact surrogate key for the (read, strand) pair, for tables with many rows per read.
        """
        strands = posexplode(
            create_map(lit("FORWARD"), "bases", lit("REVERSE"), "mirror")
        )
        exploded = self._distinct.select(
            "read_key", "n_reads", "read_no", strands.alias("side", "strand", "bases")
        )
        return exploded.withColumn("strand_no", 2 * col("read_no") + col("side")).drop(
            "read_no", "side"
        )

    @cached_property
    def _length_classes(self) -> list[tuple[int, int]]:
        """The minimum and maximum read length of each class, in ascending order. There are at most 31 classes."""
        length = octet_length("bases")
        classes = self._distinct.groupBy(floor(log2(length / self.min_length))).agg(
            F.min(length), F.max(length)
        )
        return sorted((shortest, longest) for _, shortest, longest in classes.collect())

    def length_class(self, length: Column) -> Column:
        """Map a read length to a struct of the `shortest` and `longest` read lengths in its class."""
        class_bounds = struct(lit(0).alias("shortest"), lit(0).alias("longest"))
        for shortest, longest in self._length_classes:
            bounds = struct(
                lit(shortest).alias("shortest"), lit(longest).alias("longest")
            )
            class_bounds = when(length >= shortest, bounds).otherwise(class_bounds)
        return class_bounds

    def per_read(self, results: DataFrame, *read_columns: str) -> DataFrame:
        """Join `results` back to every copy of each read on `read_key`, keeping the given `read_columns`."""
        keyed_reads = self.reads.select(
            *read_columns, digest("bases").alias("read_key")
        )
        return salted_join(keyed_reads, results, ["read_key"]).drop("read_key")

    def read_seeds(
        self, k: int, span: int, step: int, max_runs: int | None = None
    ) -> DataFrame:
        """Return `read_key`, `strand`, `read_length`, `seed` and `seed_offset` per run; see `sampled_minimizers`."""
        read_columns = ["read_key", "strand", "read_length"]
        seeded = self.both_strands().withColumns(
            {
                "read_length": octet_length("bases"),
                "seeds": sampled_minimizers("bases", k, span, step, max_runs),
            }
        )
        return seeded.select(
            *read_columns, inline("seeds").alias("seed", "seed_offset")
        )

    def target_seeds(self, k: int, span: int) -> DataFrame:
        """Return `seed`, `sequence_id`, `position` and `total_length` for every target seed that a read could match."""
        tile_columns = ["sequence_id", "total_length", "tile_start"]
        seeded = split_and_repartition(self.targets, overlap=span - 1).select(
            *tile_columns, minimizers("tile", k, span).alias("seeds")
        )
        position = (col("tile_start") + col("offset")).alias("position")
        return seeded.select(*tile_columns, inline("seeds")).select(
            "seed", "sequence_id", position, "total_length"
        )

    def _target_seeds_among(
        self, seeds: DataFrame, n_seeds: int, n_bases: int, k: int, span: int
    ) -> DataFrame:
        """Return the `target_seeds` that occur in `seeds`, without creating rows for the non-matching majority."""

        def extract_seeds(block: pa.Table) -> np.ndarray:
            return locate_minimizers(texts_of(block, "tile"), k, span)[0]

        def build_hits(
            block: pa.Table, is_shared: np.ndarray, _: np.ndarray
        ) -> pa.Table:
            texts = texts_of(block, "tile")
            kmers, offsets = (
                values[is_shared] for values in locate_minimizers(texts, k, span)
            )
            row_indices = texts.owners()[offsets]
            position = (
                block["tile_start"].to_numpy()[row_indices]
                + offsets
                - texts.offsets[row_indices]
            )
            return pa.table(
                {name: block[name].take(row_indices) for name in target_columns}
                | {"seed": kmers, "position": position}
            )

        target_columns = ["sequence_id", "total_length"]
        blocks = in_blocks(
            split_for_scan(self.targets, span - 1), n_bases, "sequence_id", "tile_start"
        )
        buckets = Buckets.holding(
            max(n_bases, n_seeds), k, get_shuffle_partitions(seeds.sparkSession)
        )
        schema = table(blocks.select(*target_columns).schema, seed=LONG, position=LONG)
        return materialize(
            look_up(blocks, seeds, buckets, extract_seeds, build_hits, schema),
            "shared-seeds",
            free_shuffles=True,
        )

    def with_windows(
        self, spans: DataFrame, max_length: int | None = None, piled_up: bool = False
    ) -> DataFrame:
        """Add `window`, the masked bases from `start` to `end` (exclusive) of target `sequence_id`.

        Spans must not exceed `max_length`, which defaults to the longest read length. Tiles overlap by a full window,
        so each span joins to a single tile that is never much longer than the span. Distinct spans per tile are
        bounded, but per-read spans are not (e.g. on an amplicon); set `piled_up` to handle that skew with a salted join.
        """
        overlaps = [SHORT_WINDOW]
        while overlaps[-1] < (max_length or self.longest):
            overlaps.append(16 * overlaps[-1])
        target_length = octet_length("sequence")
        tilings = (
            cut(
                self.targets.where(target_length > prev_overlap), 2 * overlap, overlap
            ).withColumn("reach", lit(overlap))
            for prev_overlap, overlap in zip([0, *overlaps], overlaps, strict=False)
        )
        join_keys = ["sequence_id", "tile_start", "reach"]
        tiles = reduce(DataFrame.union, tilings).select(
            *join_keys, mask_ambiguous_bases("tile").alias("tile")
        )
        start = col("start")
        length = col("end") - col("start")
        keyed_spans = spans.withColumn(
            "reach",
            coalesce(*(when(length <= overlap, overlap) for overlap in overlaps)),
        )
        keyed_spans = keyed_spans.withColumn(
            "tile_start", start - start % (2 * col("reach"))
        )
        window = substr(
            "tile", (start - col("tile_start") + 1).cast("int"), length.cast("int")
        )
        joined = (
            salted_join(keyed_spans, tiles, join_keys)
            if piled_up
            else keyed_spans.join(tiles.hint("merge"), join_keys)
        )
        return joined.select(*spans.columns, window.alias("window"))

    def seeded_windows(self, n_runs: int) -> DataFrame:
        """Return candidate windows that may match a read in one of `n_runs` disjoint runs of its first `min_length` bases.

        Each window appears once per length class. It has the maximum length of its class unless the target ends first,
        and is never shorter than `shortest`. Seeds are just long enough to make random hits rare, because shorter
        seeds mean that fewer target k-mers can be a run's minimizer.
        """
        span = self.min_length // n_runs
        n_bases = self.targets.agg(F.sum(octet_length("sequence"))).first()[0] or 0
        k = min(max(n_bases.bit_length() // 2 + 3, span // 2), span, MAX_K)
        seeds = self.read_seeds(k, span, span, n_runs).withColumn(
            "class", self.length_class(col("read_length"))
        )
        distinct_seeds = seeds.select("seed", "seed_offset", "class.*").distinct()
        if is_broadcastable(2 * n_runs * self.n_distinct):
            hits = self.target_seeds(k, span).join(broadcast(distinct_seeds), "seed")
        else:
            distinct_seeds, n_seeds = materialize_with_count(
                distinct_seeds, "read-seeds"
            )
            shared_seeds = self._target_seeds_among(
                distinct_seeds.select("seed"), n_seeds, n_bases, k, span
            )
            hits = salted_join(shared_seeds, distinct_seeds, ["seed"])
        start = (col("position") - col("seed_offset")).alias("start")
        end = least(start + col("longest"), "total_length").alias("end")
        in_bounds_hits = hits.where(
            (start >= 0) & (start + col("shortest") <= col("total_length"))
        )
        return self.with_windows(
            in_bounds_hits.select("sequence_id", start, end, "shortest").distinct()
        )
