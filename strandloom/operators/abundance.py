"""Estimate read counts per target sequence, allocating multi-mapping reads by expectation maximization (EM)."""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from strandloom.distributed.components import connected_components
from strandloom.distributed.skew import broadcast_or_salted_join, salted_join
from strandloom.functions.text import WIDE_HASH_COLUMNS, char_count, set_hash, wide_hash
from strandloom.operators.search import ReadSearch
from strandloom.storage.scratch import materialize, materialize_with_count

# A connected component of targets that share reads is estimated in a single task if it has at most this many links.
LINKS_PER_TASK = 1_000_000


def _build_class_target_links(
    reads: DataFrame, targets: DataFrame, min_length: int
) -> DataFrame:
    """Return one row per read equivalence class and matching target.

    Reads that match the same set of targets form an equivalence class. The counts are per class.
    """
    search = ReadSearch(
        reads.where(col("sequence").rlike(r"\A[ACGTacgt]*\z")), targets, min_length
    )
    length = octet_length("bases")
    prefix_hash = xxhash64(
        left("bases", search.length_class(length)["shortest"])
    ).alias("opening")
    full_match_cols = [
        length.alias("length"),
        struct(*wide_hash("bases")).alias("whole"),
    ]
    read_hashes = search.both_strands().select(
        prefix_hash, *full_match_cols, "read_key", "n_reads"
    )
    windows = search.seeded_windows(n_runs=1).withColumn(
        "opening", xxhash64(left("window", "shortest"))
    )
    matches = broadcast_or_salted_join(
        windows, read_hashes, ["opening"], 2 * search.n_distinct
    )
    matches = matches.where(
        struct(*wide_hash(left("window", "length"))) == col("whole")
    )
    matches = materialize(
        matches.select("sequence_id", "read_key", "n_reads").distinct(), "matches"
    )
    read_classes = matches.groupBy("read_key").agg(
        *set_hash("sequence_id"),
        count("*").alias("n_targets"),
        F.min("sequence_id").alias("first_target"),
    )
    return (
        salted_join(matches, read_classes, ["read_key"])
        .groupBy(*WIDE_HASH_COLUMNS, "n_targets", "first_target", "sequence_id")
        .agg(F.sum("n_reads").alias("n_reads"))
    )


def _estimate_with_pandas(links: DataFrame, n_tasks: int, iterations: int) -> DataFrame:
    def run_em(pdf: pd.DataFrame) -> pd.DataFrame:
        read_class = pdf.groupby(WIDE_HASH_COLUMNS).ngroup()
        estimates = 1.0
        for _ in range(iterations):
            weights = estimates / pdf["length"]
            allocated_reads = (
                pdf["n_reads"] * weights / weights.groupby(read_class).transform("sum")
            )
            estimates = allocated_reads.groupby(pdf["sequence_id"]).transform("sum")
        return (
            pdf[["sequence_id"]]
            .assign(estimated_reads=estimates)
            .drop_duplicates("sequence_id")
        )

    links_with_task = links.withColumn(
        "task", pmod(xxhash64("component"), lit(n_tasks)).cast("int")
    )
    by_task = links_with_task.repartitionById(n_tasks, "task").groupBy("task")
    return by_task.applyInPandas(run_em, "sequence_id long, estimated_reads double")


def _estimate_with_joins(links: DataFrame, iterations: int) -> DataFrame:
    estimates = links.select(
        "sequence_id", lit(1.0).alias("estimated_reads")
    ).distinct()
    for _ in range(iterations):
        weighted = salted_join(links, estimates, ["sequence_id"])
        weighted = materialize(
            weighted.withColumn("weight", col("estimated_reads") / col("length")),
            "weights",
        )
        class_totals = weighted.groupBy(*WIDE_HASH_COLUMNS).agg(
            F.sum("weight").alias("total")
        )
        allocated_reads = col("n_reads") * col("weight") / col("total")
        with_totals = salted_join(weighted, class_totals, WIDE_HASH_COLUMNS)
        estimates = with_totals.groupBy("sequence_id").agg(
            F.sum(allocated_reads).alias("estimated_reads")
        )
    return estimates


def estimate_abundance(
    reads: DataFrame, targets: DataFrame, iterations: int = 20, min_length: int = 60
) -> DataFrame:
    """Return `n_matching`, `n_unique` and `estimated_reads` for each target with an exact read match on either strand.

    Estimates start at 1. Each iteration allocates every read to its matching targets in proportion to their
    length-normalized estimates. Targets interact only through shared reads, so each connected component is solved
    independently within a task. Components too large for one task fall back to iterative joins.
    """
    lengths = targets.select("sequence_id", char_count("sequence").alias("length"))
    links, n_links = materialize_with_count(
        _build_class_target_links(reads, targets, min_length), "class-links"
    )
    components = connected_components(
        links.select(col("first_target").alias("a"), col("sequence_id").alias("b"))
    )
    matched = materialize(
        links.groupBy("sequence_id")
        .agg(
            F.sum("n_reads").alias("n_matching"),
            F.sum(when(col("n_targets") == 1, col("n_reads")).otherwise(0)).alias(
                "n_unique"
            ),
            count("*").alias("n_links"),
        )
        .join(lengths, "sequence_id")
        .join(
            components.withColumnRenamed("node", "sequence_id"), "sequence_id", "left"
        )
        .withColumn("component", coalesce("component", "sequence_id")),
        "matched-targets",
    )

    def get_links(target_subset: DataFrame) -> DataFrame:
        return salted_join(
            links,
            target_subset.select("sequence_id", "length", "component"),
            ["sequence_id"],
        )

    n_tasks = max(
        math.ceil(n_links / LINKS_PER_TASK),
        reads.sparkSession.sparkContext.defaultParallelism,
    )
    oversized = (
        matched.groupBy("component")
        .agg(F.sum("n_links").alias("size"))
        .where(col("size") > LINKS_PER_TASK)
    )
    if n_links <= LINKS_PER_TASK or oversized.isEmpty():
        estimates = _estimate_with_pandas(get_links(matched), n_tasks, iterations)
    else:
        small_df, large_df = (
            salted_join(matched, oversized, ["component"], how)
            for how in ("left_anti", "left_semi")
        )
        estimates = _estimate_with_pandas(
            get_links(small_df), n_tasks, iterations
        ).unionByName(
            _estimate_with_joins(
                materialize(get_links(large_df), "large-groups"), iterations
            )
        )
    return matched.select("sequence_id", "n_matching", "n_unique").join(
        estimates, "sequence_id"
    )
