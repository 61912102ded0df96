from hashlib import sha256
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandloom.llm import parcels, sql, substring_dedup, suffix_dedup, suffix_sorting
from strandloom.llm.parcels import Routes
from strandloom.llm.spans import select_keyed_texts
from strandloom.llm.substring_dedup import remove_repeated_windows
from strandloom.llm.suffix_dedup import remove_earlier_passages
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_doc_id,
    generate_prose,
    positions_to_spans,
    table,
    split_words,
)

PASSAGE = generate_prose("passage", 60)
BANNER = generate_prose("banner", 12)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"{BANNER} {generate_prose(n, 40)}" for n in range(60)),
    *(
        f"{generate_prose(100 + n, n)} {PASSAGE[3 * n :]} {generate_prose(200 + n, 20)}"
        for n in range(30)
    ),
    f"{generate_prose('own', 50)} " * 2,
    "é" + "ß" * 30 + "ä",
    "©" + "ß" * 30 + "ö",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture
def small_batches(monkeypatch):
    for name, value in {
        "STEP_BYTES": 700,
        "BATCH_BYTES": 5000,
        "SHARD_BYTES": 3000,
        "PART_BYTES": 1000,
    }.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    monkeypatch.setattr(suffix_sorting, "BUCKET_SUFFIXES", 128)
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", 900)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 3000)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(parcels, "RELAY_RECORDS", 200)


def test_difference_cover_generates_all_residues():
    cover = suffix_sorting.DIFFERENCE_COVER
    period = suffix_sorting.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None, max_examples=60, derandomize=True)
@given(
    st.lists(st.tuples(st.text("\0ab", max_size=40), st.integers(1, 12)), max_size=4)
)
def test_concatenated_buckets_equal_suffix_array(repeats):
    text = "".join(unit * count for unit, count in repeats).encode()
    with mock.patch.object(suffix_sorting, "BUCKET_SUFFIXES", 64):
        buckets = list(
            suffix_sorting.SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
                np.arange(len(text))
            )
        )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    ("min_bytes", "max_hot_anchors"), [(5, 1_000), (50, 1_000), (50, 1)]
)
def test_earlier_passages_match_brute_force(
    spark, small_batches, monkeypatch, min_bytes, max_hot_anchors
):
    monkeypatch.setattr(suffix_dedup, "MAX_HOT_ANCHORS", max_hot_anchors)
    result = collect_by_doc_id(remove_earlier_passages(table(spark, TEXTS), min_bytes))
    for doc_id, removed in enumerate(
        support.find_duplicate_passage_positions(TEXTS, min_bytes)
    ):
        text, row = TEXTS[doc_id] or "", result[doc_id]
        assert row["removed_spans"] == positions_to_spans(removed)
        assert row["kept_bytes"] == bytes(
            byte
            for position, byte in enumerate(text.encode())
            if position not in removed
        )
        byte_to_char_index = [
            char_index
            for char_index, character in enumerate(text)
            for _ in character.encode()
        ]
        kept_char_indices = sorted(
            {
                char_index
                for position, char_index in enumerate(byte_to_char_index)
                if position not in removed
            }
        )
        assert row["kept_text"] == "".join(
            text[char_index] for char_index in kept_char_indices
        )


def test_boilerplate_produces_hot_anchors_up_to_limit(spark, monkeypatch):
    texts_df = select_keyed_texts(table(spark, TEXTS))
    assert len(suffix_dedup._find_hot_anchors(texts_df, 50, 1500)) > 1
    monkeypatch.setattr(suffix_dedup, "MAX_HOT_ANCHORS", 1)
    assert len(suffix_dedup._find_hot_anchors(texts_df, 50, 1500)) == 1


def test_shuffle_bytes_per_input_byte_do_not_grow_with_corpus_size(sample_texts):
    ids = np.array(list(sample_texts))
    empty_anchors = mock.Mock(value=np.zeros(0, np.uint64))
    batch = pa.record_batch(
        {
            "doc_id": ids,
            "edition": ids * 0x5851F42D4C957F2D,
            "text": list(sample_texts.values()),
        }
    )

    def measure_shuffle_bytes(routes):
        windows = substring_dedup._count_locally([batch], 35, routes)
        segments = suffix_dedup._route_segments(
            [batch], suffix_dedup._RoutingConfig(50, routes, empty_anchors)
        )
        return [
            routes.n_shuffles() * sum(output_batch.nbytes for output_batch in output)
            for output in (windows, segments)
        ]

    sizes = np.array(
        [
            measure_shuffle_bytes(Routes.to(n_shards, 64))
            for n_shards in (64, 3_600, 120_000)
        ]
    )
    assert (sizes <= 1.2 * sizes[0]).all()


@pytest.mark.parametrize(
    ("n_shards", "n_tasks", "n_shuffles"),
    [(1, 1, 1), (3_600, 200, 1), (12_000_000, 40_000, 2)],
)
def test_routing_levels_respect_fan_out_limit(n_shards, n_tasks, n_shuffles):
    routes = Routes.to(n_shards, n_tasks)
    assert (
        n_shards <= routes.n_shards <= 1.1 * n_shards
        and routes.n_shuffles() == n_shuffles
    )
    assert (
        np.divide([routes.n_shards, *routes.spans[:-1]], routes.spans)
        <= parcels.FAN_OUT
    ).all()


@pytest.mark.parametrize("window", [2, 35])
def test_repeated_windows_match_brute_force(spark, small_batches, window):
    result = collect_by_doc_id(remove_repeated_windows(table(spark, TEXTS), window))
    for doc_id, removed in enumerate(
        support.find_repeated_window_positions(TEXTS, window)
    ):
        words, row = split_words(TEXTS[doc_id]), result[doc_id]
        assert (row["removed_spans"], row["n_words"], row["n_removed"]) == (
            positions_to_spans(removed),
            len(words),
            len(removed),
        )
        assert row["kept_text"] == " ".join(
            word for position, word in enumerate(words) if position not in removed
        )


def test_handles_duplicate_and_null_doc_ids(spark):
    text_a, text_b, text_c = (
        " ".join(split_words(generate_prose(seed, 40))) for seed in "abc"
    )
    documents_df = spark.createDataFrame(
        [(1, text_a), (1, text_a), (1, text_b), (None, text_a), (None, text_c)], SCHEMA
    )

    def collect_kept_texts(dedup_fn):
        return sorted(
            (row.doc_id or 9, row.kept_text) for row in dedup_fn(documents_df).collect()
        )

    assert collect_kept_texts(remove_earlier_passages) == sorted(
        [(1, text_a), (1, text_a), (1, text_b), (9, ""), (9, text_c)]
    )
    assert collect_kept_texts(remove_repeated_windows) == sorted(
        [(1, ""), (1, ""), (1, text_b), (9, ""), (9, text_c)]
    )
