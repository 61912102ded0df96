"""Reference-free correction of substitution errors using the k-mer spectrum of all reads (Pevzner 2001).

Correction takes three lookups against the trusted k-mers. The first checks every read window to find suspect
positions. The second checks one window per suspect position and alternative base, which eliminates nearly all
candidates. The third checks every window covering the remaining candidates.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    octet_length,
    overlay,
    size,
    struct,
)

from strandloom.functions import kmers
from strandloom.functions.text import ascii_upper
from strandloom.functions.vectorized import Texts, prefix_sums, concat_ranges
from strandloom.operators.kmer_counting import count_kmers
from strandloom.operators.kmer_lookup import Buckets, in_blocks, look_up, texts_of
from strandloom.schemas import LONG, TEXT, table
from strandloom.session import get_shuffle_partitions
from strandloom.storage.scratch import materialize, materialize_with_metrics

_BASE_BYTES = np.frombuffer(kmers.BASES.encode(), np.uint8)

# `look_up` with the query rows, trusted k-mer table and buckets already bound.
TrustedKmerLookup = Callable[..., DataFrame]


def _substitute_base(
    texts: Texts, start: np.ndarray, position: np.ndarray, base: np.ndarray, k: int
) -> np.ndarray:
    """Return the canonical k-mer at each `start` after substituting `base` at `position`."""
    shift = 2 * (start + k - 1 - position)
    kmer = kmers.pack_kmers(texts, k)[start] & ~(3 << shift) | base << shift
    return np.minimum(kmer, kmers.reverse_complement_kmers(kmer, k))


def _find_suspect_positions(
    read_blocks: DataFrame, look_up_trusted: TrustedKmerLookup, k: int
) -> DataFrame:
    """Return reads with positions that no trusted k-mer covers, adding a count (`n_suspect`) and mask (`suspects`)."""

    def extract_kmers(block: pa.Table) -> np.ndarray:
        reads = texts_of(block, "sequence")
        return kmers.pack_canonical_kmers(reads, k)[kmers.valid_window_mask(reads, k)]

    def flag_suspects(
        block: pa.Table, is_trusted: np.ndarray, _: np.ndarray
    ) -> pa.Table:
        reads = texts_of(block, "sequence")
        is_trusted_start = kmers.valid_window_mask(reads, k)
        is_trusted_start[is_trusted_start.copy()] = is_trusted
        cumulative_starts = prefix_sums(
            np.append(np.zeros(k - 1, bool), is_trusted_start)
        )
        is_suspect = cumulative_starts[k:] == cumulative_starts[:-k]
        n_suspect = reads.sums(is_suspect)
        flags = Texts(is_suspect.view(np.uint8), reads.offsets).strings()
        return (
            block.append_column("n_suspect", [n_suspect])
            .append_column("suspects", [flags])
            .filter(n_suspect > 0)
        )

    return look_up_trusted(
        extract_kmers,
        flag_suspects,
        table(read_blocks.schema, n_suspect=LONG, suspects=TEXT),
    )


def _find_candidate_corrections(
    judged: DataFrame, look_up_trusted: TrustedKmerLookup, k: int
) -> DataFrame:
    """Return the substitutions that make the first k-mer covering a suspect position trusted.

    Each row has the `read_id`, `position` and `base`, and the surrounding `context` with the substitution applied.
    """

    def list_substitutions(
        block: pa.Table,
    ) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        reads = texts_of(block, "sequence")
        suspects = np.flatnonzero(texts_of(block, "suspects").chars)
        suspect_idx, base = np.nonzero(
            kmers.BASE_CODES[reads.chars[suspects], None] != np.arange(4)
        )
        position = suspects[suspect_idx]
        row_idx = reads.owners()[position]
        return (
            reads,
            row_idx,
            np.maximum(position - k + 1, reads.offsets[row_idx]),
            position,
            base,
        )

    def build_probe_kmers(block: pa.Table) -> np.ndarray:
        reads, _, start, position, base = list_substitutions(block)
        return _substitute_base(reads, start, position, base, k)

    def build_candidates(
        block: pa.Table, is_trusted: np.ndarray, _: np.ndarray
    ) -> pa.Table:
        reads, *columns = list_substitutions(block)
        row_idx, start, position, base = (column[is_trusted] for column in columns)
        lengths = np.minimum(position + k, reads.offsets[row_idx + 1]) - start
        base_bytes = _BASE_BYTES[base]
        context = Texts(
            reads.chars[concat_ranges(start, lengths)], prefix_sums(lengths)
        )
        context.chars[context.offsets[:-1] + position - start] = base_bytes
        base_strings = Texts(base_bytes, np.arange(len(base_bytes) + 1)).strings()
        candidate_cols = {
            "position": position - reads.offsets[row_idx],
            "base": base_strings,
            "context": context.strings(),
        }
        return pa.table({"read_id": block["read_id"].take(row_idx), **candidate_cols})

    id_schema = judged.select("read_id").schema
    return look_up_trusted(
        build_probe_kmers,
        build_candidates,
        table(id_schema, position=LONG, base=TEXT, context=TEXT),
    )


def _confirm_corrections(
    candidates: DataFrame, look_up_trusted: TrustedKmerLookup, k: int
) -> DataFrame:
    """Collect `fixes` per `read_id`: each `position` where exactly one `base` makes all covering k-mers trusted."""
    fix_cols = ["read_id", "position", "base"]

    def extract_kmers(block: pa.Table) -> np.ndarray:
        contexts = texts_of(block, "context")
        return kmers.pack_canonical_kmers(contexts, k)[
            kmers.valid_window_mask(contexts, k)
        ]

    def filter_fully_trusted(
        block: pa.Table, is_trusted: np.ndarray, _: np.ndarray
    ) -> pa.Table:
        contexts = texts_of(block, "context")
        row_idx = contexts.owners()[kmers.valid_window_mask(contexts, k)]
        n_trusted = np.bincount(row_idx[is_trusted], minlength=len(block))
        return block.select(fix_cols).filter(n_trusted == contexts.lengths - k + 1)

    by_position = look_up_trusted(
        extract_kmers, filter_fully_trusted, candidates.select(*fix_cols).schema
    ).groupBy("read_id", "position")
    unambiguous = by_position.agg(
        F.max("base").alias("base"), count("*").alias("n_options")
    ).where(col("n_options") == 1)
    return unambiguous.groupBy("read_id").agg(
        collect_list(struct("position", "base")).alias("fixes")
    )


def correct_reads(reads: DataFrame, k: int = 21, min_count: int = 3) -> DataFrame:
    """Uppercase and correct each `sequence`, adding `n_suspect` and `n_corrected`. Null sequences are dropped.

    A k-mer is trusted if it occurs at least `min_count` times across all reads, on either strand. A position is suspect
    if it is covered by windows of `k` bases but none of them is trusted. It is corrected if exactly one substitution,
    applied on its own, makes every covering window trusted. Correction is a single pass: k-mer counts and suspect
    positions are computed from the uncorrected reads.
    """
    reads = reads.where(col("sequence").isNotNull()).withColumn(
        "sequence", ascii_upper("sequence")
    )
    trusted_kmers = materialize(
        count_kmers(reads, k, min_count).select("kmer"),
        "trusted-kmers",
        free_shuffles=True,
    )
    n_bases = reads.agg(F.sum(octet_length("sequence"))).first()[0] or 0

    def make_lookup(blocks: DataFrame, n_kmers: int | None) -> TrustedKmerLookup:
        buckets = Buckets.holding(
            max(n_kmers or 0, n_bases // max(min_count, 1)),
            k,
            get_shuffle_partitions(reads.sparkSession),
        )
        return partial(look_up, blocks, trusted_kmers, buckets)

    read_blocks = in_blocks(
        reads.where(length("sequence") >= k).select("read_id", "sequence"),
        n_bases,
        "read_id",
    )
    suspect_reads = _find_suspect_positions(
        read_blocks, make_lookup(read_blocks, n_bases), k
    )
    suspect_reads, metrics = materialize_with_metrics(
        suspect_reads, "suspect-reads", n=4 * F.sum("n_suspect")
    )
    candidates = _find_candidate_corrections(
        suspect_reads, make_lookup(suspect_reads, metrics["n"]), k
    )
    candidates, metrics = materialize_with_metrics(
        candidates, "hopeful-fixes", n=F.sum(octet_length("context"))
    )
    candidate_blocks = in_blocks(candidates, metrics["n"] or 0, "read_id", "position")
    corrections = suspect_reads.select("read_id", "n_suspect")
    corrections = corrections.join(
        _confirm_corrections(
            candidate_blocks, make_lookup(candidate_blocks, metrics["n"]), k
        ),
        "read_id",
        "left",
    )

    fixes = coalesce("fixes", array())
    output_cols = {
        "sequence": aggregate(
            fixes,
            "sequence",
            lambda acc, fix: overlay(acc, fix["base"], fix["position"] + 1),
        ),
        "n_suspect": coalesce("n_suspect", lit(0)),
        "n_corrected": size(fixes).cast("long"),
    }
    return (
        reads.drop("n_suspect")
        .join(corrections, "read_id", "left")
        .withColumns(output_cols)
        .drop("fixes")
    )
