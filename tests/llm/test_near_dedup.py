import random

import numpy as np
import pyarrow as pa
import pytest

from strandloom.llm import near_dedup, sql
from strandloom.llm.minhash import SimilarityConfig
from tests.llm.support import generate_prose, table, split_words


def apply_random_edits(text, n_edits, seed):
    words = split_words(text)
    rng = random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_minhash_collisions_follow_binomial_distribution():
    config = SimilarityConfig(shingle_words=1)
    collision_counts = []
    for pair_id in range(300):
        words = [f"w{pair_id}-{n}" for n in range(100)]
        sketches = config.sketch(pa.array([" ".join(words[:90]), " ".join(words[10:])]))
        collision_counts.append(
            np.equal(*sketches.field("signature").to_pylist()).sum()
        )
    assert (
        abs(np.mean(collision_counts) - 0.8 * 128) < 1
        and abs(np.std(collision_counts) - (128 * 0.8 * 0.2) ** 0.5) < 0.7
    )
    assert config.min_collisions() == 79 < min(collision_counts)


def test_large_near_duplicate_cluster_needs_one_edge_per_member(spark):
    documents_df = table(
        spark,
        [apply_random_edits(generate_prose("base", 300), 1, n) for n in range(400)],
    )
    config = SimilarityConfig()
    nodes_df = near_dedup._build_nodes(
        near_dedup._compute_sketches(documents_df, config)
    )
    candidates_df = near_dedup._build_candidates(
        documents_df, nodes_df, near_dedup._compute_prefixes(nodes_df, config)
    )
    assert near_dedup._find_hub_edges(candidates_df, config).count() == 399


def test_templated_pages_are_pruned_before_pairwise_comparison(spark):
    # Any two pages have a similarity of 0.71. Only the last page has a near duplicate.
    pages = [
        " ".join(
            [*map(str, range(204)), *(f"w{n}-{word_index}" for word_index in range(41))]
        )
        for n in range(4_000)
    ]
    documents_df = table(spark, [*pages, pages[-1] + " more"])
    config = SimilarityConfig()
    nodes_df = near_dedup._build_nodes(
        near_dedup._compute_sketches(documents_df, config)
    )
    candidates_df = near_dedup._build_candidates(
        documents_df, nodes_df, near_dedup._compute_prefixes(nodes_df, config)
    )
    tiles_df = near_dedup._build_cross_component_tiles(
        spark.createDataFrame([], "node long, component long"), candidates_df, config
    )
    # Each page appears in about 30 candidate lists. Only the few lists too short to count as oversized survive pruning.
    tiled_doc_ids = [
        row.doc_id for row in tiles_df.join(nodes_df, "node").select("doc_id").collect()
    ]
    assert len(tiled_doc_ids) < candidates_df.count() / 2 and {3_999, 4_000} <= set(
        tiled_doc_ids
    )
