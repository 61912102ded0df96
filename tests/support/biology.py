"""Brute-force reference implementations of biological sequence operations."""

import re
from collections import defaultdict
from itertools import product

# The standard genetic code in its textbook order, TTT to GGG.
CODON_TABLE = dict(
    zip(
        map("".join, product("TCAG", repeat=3)),
        "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG",
        strict=True,
    )
)
_COMPLEMENT_TABLE = str.maketrans("ACGT", "TGCA")


def normalize_bases(text):
    return re.sub("[^ACGTacgt]", "N", text).upper()


def mirror(bases):
    return bases[::-1].translate(_COMPLEMENT_TABLE)


def kmers(text, k):
    return [
        run[i : i + k]
        for run in normalize_bases(text or "").split("N")
        for i in range(len(run) - k + 1)
    ]


def canonical_kmers(text, k):
    return [min(kmer, mirror(kmer)) for kmer in kmers(text, k)]


def translate(bases):
    return "".join(
        CODON_TABLE.get(bases[i : i + 3], "X") for i in range(0, len(bases) - 2, 3)
    )


def best_local_score(read, target):
    """Return the best local alignment score, computed over the full Smith-Waterman matrix.

    Scoring: 1 per match, -4 per mismatch, -6 - n for a gap of length n, and 5 for each read end the alignment reaches.
    """
    best_score = 0
    prev_scores = [5] * (len(target) + 1)
    insertion_scores = [-99] * (len(target) + 1)
    for row, read_base in enumerate(read, 1):
        scores, deletion_score = [0], -99
        for column, target_base in enumerate(target, 1):
            diagonal_score = prev_scores[column - 1] + (
                1 if read_base == target_base != "N" else -4
            )
            insertion_scores[column] = (
                max(insertion_scores[column], prev_scores[column] - 6) - 1
            )
            deletion_score = max(deletion_score, scores[-1] - 6) - 1
            scores.append(
                max(diagonal_score, insertion_scores[column], deletion_score, 0)
            )
            best_score = max(best_score, diagonal_score + 5 * (row == len(read)))
        prev_scores = scores
    return best_score


class UngappedAligner:
    """Finds all ungapped alignments with up to two mismatches, using exact-match seeds from the end of the read."""

    WORD = 12

    def __init__(self, targets):
        self.targets = targets
        self.places = defaultdict(list)
        for sequence_id, bases in targets.items():
            for pos in range(len(bases) - self.WORD + 1):
                self.places[bases[pos : pos + self.WORD]].append((sequence_id, pos))

    def fits(self, sequence):
        """Return the alignments as sorted (mismatch count, sequence ID, start, strand) tuples."""
        alignments = set()
        for strand, read in (
            ("FORWARD", normalize_bases(sequence)),
            ("REVERSE", mirror(normalize_bases(sequence))),
        ):
            offsets = [len(read) - n * self.WORD for n in (1, 2, 3)]
            starts = {
                (target_id, pos - offset)
                for offset in offsets
                for target_id, pos in self.places.get(read[offset:][: self.WORD], ())
            }
            for sequence_id, start in starts:
                window = self.targets[sequence_id][start : start + len(read)]
                if start >= 0 and len(window) == len(read):
                    n_mismatches = sum(
                        a != b or a == "N" for a, b in zip(read, window, strict=True)
                    )
                    alignments.add((n_mismatches, sequence_id, start, strand))
        return sorted(alignment for alignment in alignments if alignment[0] <= 2)
