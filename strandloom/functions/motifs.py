"""Search for degenerate DNA motifs."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from strandloom.functions.kmers import BASE_CODES, BASES
from strandloom.functions.vectorized import Texts, apply_text_kernel

# Maps each IUPAC nucleotide code to the bases it matches.
IUPAC_BASES = {
    "A": "A",
    "C": "C",
    "G": "G",
    "T": "T",
    "R": "AG",
    "Y": "CT",
    "S": "CG",
    "W": "AT",
    "K": "GT",
    "M": "AC",
    "B": "CGT",
    "D": "AGT",
    "H": "ACT",
    "V": "ACG",
    "N": "ACGT",
}


def _motif_bitmasks(motif: str, reverse: bool) -> list[int]:
    """Return a bitmask of the allowed bases at each position of the motif, or of its reverse complement."""
    if not motif or not set(motif.upper()) <= IUPAC_BASES.keys():
        raise ValueError(
            f"a motif must consist of IUPAC nucleotide codes, got {motif!r}"
        )
    direction = -1 if reverse else 1
    bases = BASES[::direction]
    return [
        sum(1 << bases.index(base) for base in IUPAC_BASES[code])
        for code in motif.upper()[::direction]
    ]


def find_motif_matches(dna: Column | str, motifs: Sequence[str]) -> Column:
    """Return an array of (`motif`, `offset`, `reverse`) for all matches on both strands, including overlapping ones."""
    patterns = [
        (motif, reverse, _motif_bitmasks(motif, reverse))
        for motif in motifs
        for reverse in (False, True)
    ]

    def find_matches(texts: Texts) -> pa.Array:
        base_bits = np.uint8(1) << BASE_CODES[texts.chars]
        encoded_matches = []
        for pattern_index, (_, _, bitmasks) in enumerate(patterns):
            n_starts = max(len(base_bits) - len(bitmasks) + 1, 0)
            is_match = np.ones(n_starts, bool)
            for shift, bitmask in enumerate(bitmasks):
                is_match &= (base_bits[shift : shift + n_starts] & bitmask) != 0
            positions = np.flatnonzero(is_match)
            text_ends = texts.offsets[
                np.searchsorted(texts.offsets, positions, side="right")
            ]
            encoded_matches.append(
                positions[positions + len(bitmasks) <= text_ends] * len(patterns)
                + pattern_index
            )
        positions, pattern_indices = np.divmod(
            np.sort(np.concatenate(encoded_matches)), len(patterns)
        )
        row_indices = np.searchsorted(texts.offsets, positions, side="right") - 1
        motif_names, reverse_flags, _ = zip(*patterns, strict=True)
        fields = {
            "motif": pa.array(motif_names).take(pattern_indices),
            "offset": positions - texts.offsets[row_indices],
            "reverse": pa.array(reverse_flags).take(pattern_indices),
        }
        return texts.lists(row_indices, fields)

    return apply_text_kernel(
        find_matches, "array<struct<motif:string,offset:long,reverse:boolean>>", dna
    )
