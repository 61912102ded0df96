import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from strandloom.llm import packing
from strandloom.llm.genetic import Island, min_bins_lower_bound
from strandloom.llm.packing import EvolutionConfig, pack_pieces
from tests.llm.support import table


def assert_no_gaps(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_exact_fit_triplets(n_bins):
    """Return lengths that exactly fill bins of 1000, three per bin. Best-fit decreasing misses this packing."""
    first, second = np.random.default_rng(1).integers(
        [[380], [250]], [[490], [260]], (2, n_bins)
    )
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def test_evolution_improves_best_fit_decreasing_to_optimum():
    island = Island(
        np.sort(np.random.default_rng(2).integers(20, 101, 500))[::-1], 150, (0,)
    )
    initial_population = island.founders(1)
    best = island.evolve(initial_population, 4, 1500)[0]
    assert (
        min_bins_lower_bound(island.lengths, 150)
        == len(best.loads)
        < len(initial_population[0].loads)
    )
    assert (
        np.array_equal(np.bincount(best.bins, island.lengths), best.loads)
        and best.loads.max() <= 150
    )


def test_crossover_inherits_whole_bins_and_assigns_each_item_once():
    island = Island(make_exact_fit_triplets(40), 1000, (0,))
    receiver, donor = island.founders(2)
    child = island.crossover(receiver, donor)

    def get_bin_contents(solution):
        return {
            tuple(np.flatnonzero(solution.bins == bin_id))
            for bin_id in range(len(solution.loads))
        }

    assert get_bin_contents(child) & (
        get_bin_contents(donor) - get_bin_contents(receiver)
    )
    assert child.loads.sum() == island.lengths.sum() and child.loads.max() <= 1000


def test_best_packing_migrates_to_next_island_within_shard():
    initial_state = pa.table(
        {
            "island": [5],
            "lengths": [make_exact_fit_triplets(20)],
            "bins": pa.nulls(1, pa.list_(pa.int32())),
        }
    )
    *population, migrant = packing._run_epoch(
        initial_state, 1000, EvolutionConfig(islands=3), 0
    ).to_pylist()
    assert {row["island"] for row in population} == {5} and migrant == {
        **population[0],
        "island": 3,
    }


@pytest.mark.parametrize(
    ("lengths", "bound"),
    [([6, 6, 6], 3), ([5, 5, 5, 5], 2), ([9, 9, 2], 3), ([7, 3, 1], 2)],
)
def test_lower_bound(lengths, bound):
    assert min_bins_lower_bound(np.array(lengths), 10) == bound


def test_lower_bound_never_exceeds_brute_force_optimum():
    def brute_force_min_bins(lengths, loads=()):
        if not lengths:
            return len(loads)
        choices = [
            (*loads[:n], load + lengths[0], *loads[n + 1 :])
            for n, load in enumerate([*loads, 0])
        ]
        return min(
            brute_force_min_bins(lengths[1:], choice)
            for choice in choices
            if max(choice) <= 8
        )

    gaps = [
        brute_force_min_bins(lengths) - min_bins_lower_bound(np.array(lengths), 8)
        for lengths in combinations_with_replacement(range(1, 9), 6)
    ]
    assert set(gaps) <= {0, 1} and np.mean(gaps) < 0.05


def test_crossover_and_migration_each_reduce_sequence_count(spark, monkeypatch):
    lengths = np.random.default_rng(1).integers(500, 900, 1_500)
    run_epoch = packing._run_epoch
    pieces_df = spark.createDataFrame(pa.table({"length": lengths}))

    def count_sequences():
        return assert_no_gaps(
            pack_pieces(pieces_df, effort=EvolutionConfig(epochs=4))
            .toArrow()
            .to_pylist(),
            2048,
        )

    evolved_count = count_sequences()
    assert evolved_count < 0.97 * min(
        len(solution.loads)
        for solution in Island(np.sort(lengths)[::-1], 2048, (0,)).founders(12)
    )
    with monkeypatch.context() as no_migration_patch:
        no_migration_patch.setattr(
            packing, "_run_epoch", lambda *args: run_epoch(*args)[:-1]
        )
        assert evolved_count < count_sequences()
    no_crossover_cls = type(
        "Barren", (Island,), {"crossover": lambda _, receiver, donor: receiver}
    )
    monkeypatch.setattr(packing, "Island", no_crossover_cls)
    assert evolved_count < count_sequences()


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.createDataFrame([(3,), (length,)], "length int"), 16)
