"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from strandloom.distributed.skew import salted_join
from strandloom.storage.scratch import materialize, materialize_with_count

# The graph is contracted until it has at most this many edges (32 MB), then labelled in a single task.
EDGES_PER_TASK = 2_000_000


def _label_components_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    yield pa.record_batch([nodes, nodes[parent]], ["node", "component"])


def connected_components(edges_df: DataFrame, depth: int = 0) -> DataFrame:
    """Return the `component` of each `node` in the edge list `a`, `b`. A component's id is one of its node ids.

    Node ids are longs, and nodes with only self-loops are omitted. Each iteration contracts every node into the
    neighbour with the smallest hash, which shrinks even a path graph by a constant factor (Bögeholz, Brand and
    Todor 2020).
    """
    normalized_df = edges_df.where(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges_df, n_edges = materialize_with_count(normalized_df.distinct(), "edges")
    if n_edges <= EDGES_PER_TASK:
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _label_components_in_memory, "node long, component long"
            ),
            "components",
        )

    min_endpoint = least(
        *(
            struct(
                xxhash64(endpoint, lit(depth)).alias("rank"), col(endpoint).alias("id")
            )
            for endpoint in "ab"
        )
    )
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("choice")
    )
    leaders_df = materialize(
        candidates_df.groupBy("node").agg(
            min_by("choice.id", "choice.rank").alias("leader")
        ),
        "leaders",
    )
    for endpoint in "ab":
        edges_df = salted_join(
            edges_df, leaders_df.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    components_df = connected_components(
        edges_df.select("leader_a", "leader_b").toDF("a", "b"), depth + 1
    )
    labelled_df = salted_join(
        leaders_df,
        components_df.withColumnRenamed("node", "leader"),
        ["leader"],
        "left",
    )
    return materialize(
        labelled_df.select("node", coalesce("component", "leader").alias("component")),
        "components",
    )
