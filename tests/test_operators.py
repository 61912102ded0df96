"""Edge-case tests for individual operators, using synthetic sequences whose expected results are known by construction."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from strandloom.operators import binning, sequence_sets, similarity
from strandloom.operators.composition import compute_compositions
from strandloom.operators.placement import place_reads
from strandloom.operators.search import ReadSearch
from strandloom.plans import features, sequences
from tests.support.biology import UngappedAligner
from tests.support.compare import (
    Warehouse,
    assert_rows_equal,
    physical_plan,
    collect_rows,
)
from tests.support.odd_tables import write_tables


def bases(length, seed=0):
    return "".join(random.Random(seed).choices("ACGT", k=length))


def mutate_all_bases(sequence):
    return sequence.translate(str.maketrans("ACGT", "CGTA"))


@pytest.fixture
def table(spark):
    """Return a function that builds a DataFrame from sequence strings, usable as either reads or sequences."""

    def build(*seqs):
        rows = [(i, i, 1, seq) for i, seq in enumerate(seqs)]
        return spark.createDataFrame(
            rows, "read_id long, sequence_id long, sample_id long, sequence string"
        )

    return build


def test_window_count_does_not_scale_with_distinct_read_lengths(table):
    repeat, rng = bases(300), random.Random(0)
    targets = [
        "".join(
            mutate_all_bases(base) if rng.random() < 0.05 else base for base in repeat
        )
        for _ in range(40)
    ]

    def make_reads(lengths):
        return [
            targets[n % 40][n % 20 * 7 :][: lengths[n // 20 % len(lengths)]]
            for n in range(400)
        ]

    few_length_reads = make_reads([60, 151])
    many_length_reads = make_reads(
        [length for n in range(10) for length in (60 + 6 * n, 151 - 3 * n)]
    )
    n_windows_few, n_windows_many = (
        ReadSearch(table(*reads), table(*targets), 60).seeded_windows(3).count()
        for reads in (few_length_reads, many_length_reads)
    )
    # Ten times as many distinct lengths only add the few windows where a shorter read fits at the end of a target.
    assert n_windows_few <= n_windows_many <= n_windows_few + len(targets) // 10
    aligner = UngappedAligner(dict(enumerate(targets)))
    exact_hits = [
        [hit for hit in aligner.fits(read) if hit[0] == 0] for read in many_length_reads
    ]
    expected = [
        (n, *read_hits[0][1:], 0, len(read_hits))
        for n, read_hits in enumerate(exact_hits)
    ]
    assert_rows_equal(place_reads(table(*many_length_reads), table(*targets)), expected)


def test_places_reads_with_two_mismatches_at_any_positions(table):
    genome = bases(100)
    pairs = [(first, second) for first in range(60) for second in range(first)]
    reads = [
        "".join(
            mutate_all_bases(base) if pos in pair else base
            for pos, base in enumerate(genome[40:])
        )
        for pair in pairs
    ]
    assert_rows_equal(
        place_reads(table(*reads), table(genome)),
        [(read_id, 0, 40, "FORWARD", 2, 1) for read_id in range(len(pairs))],
    )


@pytest.mark.parametrize(("n_families", "size"), [(150, 2), (12, 60)])
def test_finds_pairs_at_similarity_threshold(table, n_families, size):
    # Any two sequences in a family share 400 of their 600 k-mers.
    seqs = [
        bases(420, -1 - i // size - 10_000) + bases(200, i)
        for i in range(n_families * size)
    ]
    pairs = similarity.find_similar_pairs(table(*seqs)).collect()
    assert all(
        row.left_id // size == row.right_id // size and 0.5 <= row.similarity < 0.52
        for row in pairs
    )
    assert len(pairs) >= 0.95 * n_families * size * (size - 1) / 2


def test_shared_contaminant_yields_few_candidate_pairs(table):
    seqs = [bases(270, 9_999) + bases(350, seed) for seed in range(300)]
    sketches = similarity._build_sketches(table(*seqs), 21, 1_024)
    assert (
        similarity._find_candidate_pairs(
            similarity._extract_tokens(sketches, 1_024, 128),
            0.5 - similarity.TOKEN_MARGIN,
        ).count()
        < 300
    )


def test_sketches_in_large_family_are_shuffled_once_per_block(spark, table):
    sketches = similarity._build_sketches(
        table(*(bases(3_000) + bases(30, 1 + i) for i in range(150))), 21, 1_024
    )
    pairs = spark.createDataFrame(
        list(combinations(range(150), 2)), "left long, right long"
    )
    assert similarity._assign_pairs_to_tiles(pairs, sketches)[1].count() < 10 * 150


def test_fetch_region_pushes_down_slice_filter(spark, table, tmp_path, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    genome = bases(5_000)
    sequence_sets.slice_sequences(
        table(genome).withColumn("name", lit("chr"))
    ).write.parquet(str(tmp_path / "slices"))
    region_df = sequence_sets.fetch_region(
        spark.read.parquet(str(tmp_path / "slices")), "chr", 990, 3_001
    )
    assert "GreaterThan(end,990)" in physical_plan(region_df)
    assert_rows_equal(region_df, [(0, "chr", 990, 3_001, genome[990:3_001])])


@pytest.mark.parametrize("n_profiles", [1, 3, 9])
def test_bin_count_matches_distinct_profiles_up_to_limit(table, n_profiles):
    seqs = ["A" * (n + 5) + "T" * 5 for n in range(n_profiles)]
    binned_df = binning.bin_by_composition(
        compute_compositions(table(*seqs, *seqs[:1] * 40))
    )
    assert binned_df.select("bin_id").distinct().count() == min(n_profiles, 8)


def test_bins_are_independent_of_partitioning(table):
    compositions = compute_compositions(
        table(*(bases(300, seed) for seed in range(80)))
    )
    assert sorted(
        binning.bin_by_composition(compositions.coalesce(1)).collect()
    ) == sorted(binning.bin_by_composition(compositions.repartition(7)).collect())


def test_held_out_labels_do_not_affect_predictions(odd_tables, tmp_path):
    sequence_rows = odd_tables.rows("stored_sequences")
    feature_rows = odd_tables.rows("stored_features")
    scores = odd_tables.run(features.coding_classifier)
    held_out_ids = {row.feature_id for row in scores.where("held_out").collect()}
    assert held_out_ids
    for row in sequence_rows:
        row.taxon = row.taxon if row.sequence_id % 5 else "changed"
    for row in feature_rows:
        if row.feature_id in held_out_ids:
            row.feature_type = "tRNA" if row.feature_type == "CDS" else "CDS"
    modified_tables = {
        "stored_sequences": sequence_rows,
        "stored_features": feature_rows,
    }
    write_tables(
        tmp_path,
        {
            name: [tuple(vars(row).values()) for row in rows]
            for name, rows in modified_tables.items()
        },
    )
    relabelled = Warehouse(odd_tables.spark, str(tmp_path))
    assert_rows_equal(
        relabelled.run(sequences.taxon_classifier),
        collect_rows(odd_tables.run(sequences.taxon_classifier)),
    )
    assert_rows_equal(
        relabelled.run(features.coding_classifier).drop("coding"),
        collect_rows(scores.drop("coding")),
    )
