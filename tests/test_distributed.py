"""Tests that the skew-handling utilities return correct results and spread hot keys across partitions."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    spark_partition_id,
)

from strandloom.distributed import components
from strandloom.distributed.skew import join_key_summary, salted_join
from strandloom.operators.search import ReadSearch
from strandloom.storage.scratch import materialize
from tests.support.compare import assert_rows_equal, physical_plan, collect_rows


def test_salted_join_spreads_hot_key(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(100_000).withColumn("key", greatest(col("id"), lit(90_000)))
    joined_df = salted_join(skewed_df, spark.range(100_000).toDF("key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 30_000


def test_join_key_summary_spreads_hot_key_and_scans_input_once(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(100_000).withColumn("key", greatest(col("id"), lit(90_000)))
    summary_df = materialize(
        skewed_df.where("key < 95000").groupBy("key").count(), "summary"
    )
    joined_df = join_key_summary(skewed_df, summary_df, ["key"])
    assert physical_plan(joined_df).count("Range") == 1
    assert_rows_equal(joined_df, collect_rows(skewed_df.join(summary_df, "key")))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 30_000
    )


def test_with_windows_spreads_amplicon_pileup_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    target = "".join(random.Random(0).choices("ACGT", k=2_000))
    targets_df = spark.createDataFrame(
        [(1, target)], "sequence_id long, sequence string"
    )
    spans_df = spark.range(60_000).selectExpr(
        "id", "1L sequence_id", "700 + id % 3 start", "800 + id % 3 end"
    )
    windows_df = ReadSearch(targets_df, targets_df, 30).with_windows(
        spans_df, 100, piled_up=True
    )
    assert_rows_equal(
        windows_df.groupBy("start", "window").count(),
        [(n, target[n : n + 100], 20_000) for n in range(700, 703)],
    )
    assert (
        windows_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 20_000
    )


@pytest.mark.parametrize("edges_per_task", [components.EDGES_PER_TASK, 100])
def test_connected_components_of_chain_star_and_ring(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    chain = random.Random(0).sample(range(-300, 300), 600)
    star = range(1_000, 1_200)
    ring = [2_000, 2_001, 2_002]
    edges = [
        *pairwise(chain),
        *((star[-1], node) for node in star),
        *pairwise(ring * 2),
        (5_000, 5_000),
    ]
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    members_df = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(members_df, [(sorted(chain),), (list(star),), (ring,)])
