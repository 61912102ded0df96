"""Test contamination screening, read correction and clustering against brute force. All sequences are synthetic."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from strandloom.operators import protein_clusters
from strandloom.operators.contamination import find_shared_regions
from strandloom.operators.read_correction import correct_reads
from strandloom.plans import reads, sequences
from tests.support import formats
from tests.support.biology import normalize_bases, canonical_kmers, mirror
from tests.support.compare import assert_rows_equal

AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"


def random_sequence(length, seed, alphabet="ACGT"):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def replace_char_at(text, pos, replacement):
    return text[:pos] + replacement + text[pos + 1 :]


def expected_regions(rows):
    def canonical_windows(row):
        bases = normalize_bases(row.sequence)
        texts = (bases[pos : pos + 50] for pos in range(len(bases) - 49))
        return [
            (pos, min(text, mirror(text)))
            for pos, text in enumerate(texts)
            if "N" not in text
        ]

    taxa, regions = defaultdict(set), []
    for row in rows:
        for _, window in canonical_windows(row):
            taxa[window] |= {row.taxon} - {None}
    for row in rows:
        for pos, n_taxa in (
            (pos, len(taxa[window]))
            for pos, window in canonical_windows(row)
            if len(taxa[window]) > 1
        ):
            if not regions or regions[-1][0] != row.sequence_id or regions[-1][2] < pos:
                regions.append([row.sequence_id, pos, 0, 0])
            regions[-1][2:] = pos + 50, max(regions[-1][3], n_taxa)
    return regions


def expected_corrections(texts):
    counts = Counter(kmer for text in texts for kmer in canonical_kmers(text, 21))
    trusted = {
        strand
        for kmer, count in counts.items()
        if count >= 3
        for strand in (kmer, mirror(kmer))
    }

    def check_covering_kmers(text, pos, base):
        starts = range(max(pos - 20, 0), min(pos, len(text) - 21) + 1)
        return (
            text[start:pos] + base + text[pos + 1 : start + 21] in trusted
            for start in starts
        )

    for text in (formats.normalize_case(text, "PROTEIN") for text in texts):
        suspect_positions = [
            pos
            for pos, base in enumerate(text)
            if len(text) >= 21 and not any(check_covering_kmers(text, pos, base))
        ]
        candidates = {
            pos: [base for base in "ACGT" if all(check_covering_kmers(text, pos, base))]
            for pos in suspect_positions
        }
        corrections = {
            pos: bases[0] for pos, bases in candidates.items() if len(bases) == 1
        }
        yield "".join(corrections.get(pos, base) for pos, base in enumerate(text)), len(
            suspect_positions
        ), len(corrections)


def expected_clusters(proteins):
    ranked_ids = sorted(proteins, key=lambda seq_id: (-len(proteins[seq_id]), seq_id))
    texts = pa.table(
        {
            "rank": range(len(ranked_ids)),
            "text": [proteins[seq_id].upper() for seq_id in ranked_ids],
        }
    )
    similar_pairs = duckdb.from_arrow(texts).query(
        "texts",
        """WITH alike AS MATERIALIZED (
            SELECT a.rank AS own, b.rank AS other, a.text AS shorter, b.text AS longer FROM texts a, texts b
            WHERE b.rank < a.rank AND 10 * length(a.text) >= 9 * length(b.text)
        ), measured AS MATERIALIZED (SELECT *, levenshtein(shorter, longer) AS distance FROM alike)
        SELECT own, distance, other FROM measured WHERE 10 * distance <= length(longer) ORDER BY ALL""",
    )
    assignments = {seq_id: (seq_id, 0) for seq_id in ranked_ids}
    for seq_id, distance, rep_id in (
        (ranked_ids[rank], distance, ranked_ids[rep_rank])
        for rank, distance, rep_rank in similar_pairs.fetchall()
    ):
        if assignments[seq_id][0] == seq_id and assignments[rep_id][0] == rep_id:
            assignments[seq_id] = rep_id, distance
    cluster_sizes = Counter(rep_id for rep_id, _ in assignments.values())
    return [
        (seq_id, rep_id, distance, cluster_sizes[rep_id])
        for seq_id, (rep_id, distance) in assignments.items()
    ]


def test_applies_only_unambiguous_corrections(spark):
    reference = random_sequence(70, 0)
    variant = random_sequence(60, 1)
    corrupted = [
        replace_char_at(reference, 0, "é"),
        mirror(replace_char_at(reference, 35, "N")).lower(),
        replace_char_at(replace_char_at(reference, 30, "N"), 40, "N"),
        reference[:20] + ".",
    ]
    texts = [
        *corrupted,
        replace_char_at(variant, 30, "G"),
        "acn",
        *[
            reference,
            replace_char_at(variant, 30, "A"),
            replace_char_at(variant, 30, "C"),
        ]
        * 3,
    ]
    expected = [
        (n, *correction) for n, correction in enumerate(expected_corrections(texts))
    ]
    assert [row[2:] for row in expected[:6]] == [
        (1, 1),
        (1, 1),
        (11, 0),
        (21, 1),
        (1, 0),
        (0, 0),
    ]
    assert_rows_equal(
        correct_reads(
            spark.createDataFrame(list(enumerate(texts)), ["read_id", "sequence"])
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("large_family", "pairs_per_task"), [(1_000, 1_000_000), (25, 12)]
)
def test_clusters_families_mutation_chains_and_short_proteins(
    spark, monkeypatch, large_family, pairs_per_task
):
    monkeypatch.setattr(protein_clusters, "LARGE_FAMILY", large_family)
    monkeypatch.setattr(protein_clusters, "PAIRS_PER_TASK", pairs_per_task)
    rng = random.Random(0)
    base = random_sequence(20, 0, AMINO_ACIDS)

    def mutate(text, n_edits):
        for pos in (rng.randrange(len(text) - n_edits) for _ in range(n_edits)):
            text = replace_char_at(text, pos, rng.choice(["", "X", text[pos] + "*"]))
        return text

    # The second and fourth sequences are duplicates, but only the fourth ranks below the nearer representative.
    texts = [
        base,
        "XX" + base[2:],
        "XXX" + base[3:],
        "xx" + base[2:],
        "A",
        "a",
        "A" * 40,
        "A" * 36,
        "A" * 35,
    ]
    texts += [mutate(random_sequence(120, 1, AMINO_ACIDS), n % 9) for n in range(120)]
    for length in range(9, 45):
        texts.append(random_sequence(length, length, AMINO_ACIDS))
        for _ in range(5):
            texts.append(mutate(texts[-1], max(length // 10, 1)))
    rows = [(n, "PROTEIN", text) for n, text in enumerate(texts)]
    result = protein_clusters.cluster_proteins(
        spark.createDataFrame(rows, ["sequence_id", "alphabet", "sequence"])
    )
    expected = expected_clusters(dict(enumerate(texts)))
    assert {(1, 0, 2, 2), (3, 2, 1, 2)} <= set(expected)
    assert_rows_equal(result, expected)
