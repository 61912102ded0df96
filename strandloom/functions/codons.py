"""Codon translation and reading frame scanning with the standard genetic code."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from strandloom.functions.kmers import (
    pack_kmers,
    reverse_complement_kmers,
    valid_window_mask,
)
from strandloom.functions.vectorized import Texts, apply_text_kernel, prefix_sums

# The standard genetic code: the amino acids of the 64 codons in alphabetical order, AAA to TTT.
AMINO_ACIDS = "KNKNTTTTRSRSIIMIQHQHPPPPRRRRLLLLEDEDAAAAGGGGVVVV*Y*YSSSS*CWCLFLF"
START, STOP, UNKNOWN = "M", "*", "X"

_FORWARD_CODON_TABLE = np.frombuffer(AMINO_ACIDS.encode(), np.uint8)
_REVERSE_CODON_TABLE = _FORWARD_CODON_TABLE[reverse_complement_kmers(np.arange(64), 3)]


def _translate_codons(texts: Texts, codon_table: np.ndarray) -> np.ndarray:
    """Return the amino acid for the codon starting at each position."""
    return np.where(
        valid_window_mask(texts, 3),
        codon_table[pack_kmers(texts, 3)],
        np.uint8(ord(UNKNOWN)),
    )


def translate(dna: Column | str) -> Column:
    """Translate DNA to protein, starting at the first base. A trailing partial codon is ignored.

    Stop codons translate to `*`. Codons containing anything other than A, C, G or T (case-insensitive) translate to X.
    """

    def translate_batch(texts: Texts) -> pa.Array:
        n_codons = texts.lengths // 3
        protein_offsets = prefix_sums(n_codons)
        codon_starts = 3 * np.arange(protein_offsets[-1]) + np.repeat(
            texts.offsets[:-1] - 3 * protein_offsets[:-1], n_codons
        )
        return Texts(
            _translate_codons(texts, _FORWARD_CODON_TABLE)[codon_starts],
            protein_offsets,
        ).strings()

    return apply_text_kernel(translate_batch, "string", dna)


def _find_frame_runs(
    texts: Texts, reverse: bool, min_length: int
) -> dict[str, np.ndarray]:
    residues = _translate_codons(
        texts, _REVERSE_CODON_TABLE if reverse else _FORWARD_CODON_TABLE
    )
    positions = np.flatnonzero((residues == ord(START)) | (residues == ord(STOP)))[
        :: -1 if reverse else 1
    ]
    row_indices = np.searchsorted(texts.offsets, positions, side="right") - 1
    offsets = positions - texts.offsets[row_indices]
    frame_ids = 3 * row_indices + offsets % 3
    reading_order = np.argsort(frame_ids, kind="stable")
    frame_ids = frame_ids[reading_order]
    offsets = offsets[reading_order]
    is_stop = residues[positions[reading_order]] == ord(STOP)

    is_frame_start = np.diff(frame_ids, prepend=-1) != 0
    is_run_start = is_frame_start | np.roll(is_stop, 1)
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    start = np.where(is_stop[first], -1, offsets[first])
    stop = np.where(is_stop[last], offsets[last], -1)
    is_enclosed = ~is_frame_start[first] & is_stop[last]
    keep_mask = ~is_enclosed | ((start >= 0) & (np.abs(stop - start) + 3 >= min_length))
    runs = {
        "owner": frame_ids[first] // 3,
        "reverse": np.full(len(first), reverse),
        "frame": frame_ids[first] % 3,
        "first_start": start,
        "stop": stop,
        "enclosed": is_enclosed,
    }
    return {name: values[keep_mask] for name, values in runs.items()}


def find_stop_to_stop_runs(dna: Column | str, min_length: int) -> Column:
    """Split each of the six reading frames at its stop codons and return an array of the resulting codon runs.

    Each run has `reverse`, `frame`, and the offsets of its first start codon (`first_start`) and its closing stop
    codon (`stop`), each -1 if absent. A run is `enclosed` if it has a stop codon on both sides. Enclosed runs are
    returned only if they contain an open reading frame of at least `min_length` bases. Other runs may continue
    beyond the input sequence, so they are returned regardless of length.
    """

    def find_runs(texts: Texts) -> pa.Array:
        runs_by_strand = [
            _find_frame_runs(texts, reverse, min_length) for reverse in (False, True)
        ]
        all_runs = {
            name: np.concatenate([strand_runs[name] for strand_runs in runs_by_strand])
            for name in runs_by_strand[0]
        }
        row_indices = all_runs.pop("owner")
        order = np.argsort(row_indices, kind="stable")
        return texts.lists(
            row_indices[order],
            {name: values[order] for name, values in all_runs.items()},
        )

    fields = "reverse:boolean,frame:long,first_start:long,stop:long,enclosed:boolean"
    return apply_text_kernel(find_runs, f"array<struct<{fields}>>", dna)
