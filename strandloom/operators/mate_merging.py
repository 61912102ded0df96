"""Merge overlapping paired-end reads into full-length fragments."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, arrow_udf, col, count, lit, struct, when

from strandloom.functions.alphabets import reverse_complement
from strandloom.functions.headers import parse_mate_number, parse_template_name
from strandloom.functions.kmers import BASE_CODES, INVALID_BASE_CODE
from strandloom.functions.quality import is_valid_read
from strandloom.functions.text import ascii_upper
from strandloom.functions.vectorized import (
    Texts,
    prefix_sums,
    concat_ranges,
    iter_slices,
)
from strandloom.schemas import LONG, READS_SCHEMA, TEXT, table

_FRAGMENT_SCHEMA = table(
    sequence=TEXT, quality_scores=TEXT, length=LONG, overlap=LONG, mismatches=LONG
)


def _to_padded_codes(
    texts: Texts, rows: np.ndarray, width: int, reverse: bool
) -> np.ndarray:
    positions = np.arange(width)
    lengths = texts.lengths[rows, None]
    indices = texts.offsets[rows, None] + (
        lengths - 1 - positions if reverse else positions
    )
    return np.where(
        positions < lengths,
        BASE_CODES[texts.chars.take(indices, mode="clip")],
        INVALID_BASE_CODE,
    )


def _find_best_overlaps(
    r1_seqs: Texts, r2_seqs: Texts, min_overlap: int, bases_per_mismatch: int
) -> np.ndarray:
    """Return each pair's best fragment length (0 if none qualifies), overlap length and mismatch count.

    Match counts for all fragment lengths are computed by FFT convolution to avoid quadratic time on long mates.
    """
    best = np.zeros((3, len(r1_seqs.lengths)), np.int64)
    widths = 2 ** np.ceil(np.log2(r1_seqs.lengths + r2_seqs.lengths)).astype(np.int64)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        length = np.arange(1, width + 1)
        r1_codes, r2_codes = _to_padded_codes(
            r1_seqs, rows, width, False
        ), _to_padded_codes(r2_seqs, rows, width, True)
        matches = np.fft.irfft(
            sum(
                np.fft.rfft(r1_codes == base) * np.fft.rfft(r2_codes == base)
                for base in range(4)
            )
        )
        overlap = np.minimum(r1_seqs.lengths[rows, None], length) - np.maximum(
            length - r2_seqs.lengths[rows, None], 0
        )
        n_mismatches = overlap - np.rint(matches).astype(np.int64)
        is_valid = (overlap >= min_overlap) & (
            overlap >= bases_per_mismatch * n_mismatches
        )
        rate = np.where(is_valid, n_mismatches / np.maximum(overlap, 1), np.inf)
        best_idx = np.arange(len(rows)), np.where(
            rate == rate.min(axis=1, keepdims=True), overlap, 0
        ).argmax(axis=1)
        best[:, rows] = (
            length[best_idx[1]] * is_valid[best_idx],
            overlap[best_idx],
            n_mismatches[best_idx],
        )
    return best


def _build_consensus(
    sequences: pa.Array, qualities: Texts, lengths: np.ndarray
) -> list[pa.Array]:
    """Build consensus sequences and quality strings of `lengths`, taking the higher-quality base at each position.

    `sequences` and `qualities` contain all first mates followed by all second mates.
    """
    r1_rows = np.repeat(np.arange(len(lengths)), lengths)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    r2_rows = len(lengths) + r1_rows
    r1_idx = qualities.offsets[r1_rows] + positions
    r2_idx = qualities.offsets[r2_rows + 1] - lengths[r1_rows] + positions
    r1_quality = qualities.chars.take(r1_idx, mode="clip") * (
        r1_idx < qualities.offsets[r1_rows + 1]
    )
    r2_quality = qualities.chars.take(r2_idx, mode="clip") * (
        r2_idx >= qualities.offsets[r2_rows]
    )
    best_idx = np.where(r1_quality >= r2_quality, r1_idx, r2_idx)
    offsets = prefix_sums(lengths)
    code_points = np.frombuffer(
        "".join(sequences.to_pylist()).encode("utf-32-le"), "<u4"
    )[best_idx]
    n_bytes = np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
    encoded = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    return [
        Texts(encoded, prefix_sums(n_bytes)[offsets]).strings(),
        Texts(qualities.chars[best_idx], offsets).strings(),
    ]


def _merge_pair(
    r1: Column, r2: Column, min_overlap: int, bases_per_mismatch: int
) -> Column:
    def merge(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(batch[0], 1 << 16):
                r1_seqs, r2_seqs, *qualities = (column[rows] for column in batch)
                best = _find_best_overlaps(
                    Texts.of(r1_seqs),
                    Texts.of(r2_seqs),
                    min_overlap,
                    bases_per_mismatch,
                )
                consensus = _build_consensus(
                    pa.concat_arrays([r1_seqs, r2_seqs]),
                    Texts.of(pa.concat_arrays(qualities)),
                    best[0],
                )
                yield pa.StructArray.from_arrays(
                    [*consensus, *best], _FRAGMENT_SCHEMA.names
                )

    sequences = ascii_upper(r1["sequence"]), reverse_complement(
        ascii_upper(r2["sequence"])
    )
    qualities = r1["quality_scores"], F.reverse(r2["quality_scores"])
    return arrow_udf(merge, _FRAGMENT_SCHEMA).asNondeterministic()(
        *sequences, *qualities
    )


def merge_mates(
    reads: DataFrame, min_overlap: int = 20, bases_per_mismatch: int = 10
) -> DataFrame:
    """Merge overlapping mates into fragments.

    Returns a reads table with `first_read_id`, `second_read_id`, `sample_id`, `overlap` and `mismatches` added.

    A pair requires exactly one valid `template/1` and one valid `template/2` read within a sample. The first mate
    starts the fragment and the reverse complement of the second ends it; read-through, such as adapter, is trimmed.
    A fragment length qualifies if its overlap has at least `min_overlap` bases and at least `bases_per_mismatch` bases
    per mismatch. Candidates are ranked by lowest mismatch rate, then longest overlap, then shortest fragment, and
    pairs with no candidate are dropped. Each base is uppercased and taken from the mate with the higher quality at
    that position, or from the first mate on a tie.
    """
    mate_number = parse_mate_number(col("name"))
    read_struct = struct("read_id", "sequence", "quality_scores")
    r1, r2 = col("first"), col("second")
    pairs = (
        reads.where(
            mate_number.isNotNull()
            & is_valid_read(col("sequence"), col("quality_scores"))
        )
        .groupBy("sample_id", parse_template_name(col("name")).alias("name"))
        .agg(
            count("*").alias("n_reads"),
            any_value(when(mate_number == 1, read_struct), True).alias("first"),
            any_value(when(mate_number == 2, read_struct), True).alias("second"),
        )
        .where((col("n_reads") == 2) & r1.isNotNull() & r2.isNotNull())
    )
    merged = pairs.withColumn(
        "fragment", _merge_pair(r1, r2, min_overlap, bases_per_mismatch)
    )
    id_cols = r1["read_id"].alias("first_read_id"), r2["read_id"].alias(
        "second_read_id"
    )
    metadata_cols = col("name").alias("description"), lit("DNA").alias("alphabet")
    fragments = merged.select(
        *id_cols, "sample_id", "name", *metadata_cols, "fragment.*"
    ).where(col("length") > 0)
    return fragments.select(
        "first_read_id",
        "second_read_id",
        "sample_id",
        *READS_SCHEMA.names,
        "overlap",
        "mismatches"
    )
