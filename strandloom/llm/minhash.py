"""Shingle sets, MinHash signatures (Broder 1997), and pairwise comparison within a tile of a posting list."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandloom.functions.vectorized import concat_ranges, find_run_starts, iter_slices
from strandloom.llm.ragged import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    Ragged,
    mix64,
    rabin_karp,
    hash_words,
)

SKETCH_SCHEMA = "n_shingles long, set_0 long, set_1 long, signature array<long>"

# Number of shingles hashed for all signature coordinates in one vectorised step.
SHINGLES_PER_BATCH = 512


class SimilarityConfig(NamedTuple):
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    `miss_rate` bounds the false negative probability for a pair exactly at the threshold. More similar pairs are missed
    far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6

    def min_collisions(self) -> int:
        """Return the number of coordinates two signatures must agree on before their shingle sets are compared."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(
            next(
                k
                for k, probability in enumerate(binomial_cdf)
                if probability > self.miss_rate
            ),
            1,
        )

    def fraction(self) -> tuple[int, int]:
        return (
            Fraction(str(self.threshold))
            .limit_denominator(1_000_000)
            .as_integer_ratio()
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, after ASCII lowercasing."""
        words = hash_words(Ragged.of(pc.ascii_lower(texts)))
        counts = np.maximum(
            words.lengths - self.shingle_words + 1, np.minimum(words.lengths, 1)
        )
        starts = concat_ranges(words.offsets[:-1], counts)
        ends = np.minimum(
            starts + self.shingle_words, np.repeat(words.offsets[1:], counts)
        )
        shingles = np.split(
            rabin_karp(words.values, starts, ends, int(GOLDEN_GAMMA)),
            np.cumsum(counts)[:-1],
        )
        return [
            sorted_hashes[find_run_starts(sorted_hashes)]
            for sorted_hashes in map(np.sort, shingles)
        ]

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the result of `sets` as an Arrow array of int64 lists."""
        return pa.array(
            [hashes.view(np.int64) for hashes in self.sets(texts)], pa.list_(pa.int64())
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return a `SKETCH_SCHEMA` struct per text: shingle count, 128-bit shingle set hash and MinHash signature."""
        shingle_sets = self.sets(texts)
        # Multiplying by an odd number permutes the hashes, so a coordinate's value identifies a single shingle.
        multipliers = (
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA)[
                :, None
            ]
            | 1
        )
        signatures = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, shingle_sets, strict=True):
            for start in range(0, len(shingles), SHINGLES_PER_BATCH):
                np.minimum(
                    signature,
                    (multipliers * shingles[start : start + SHINGLES_PER_BATCH]).min(
                        axis=1
                    ),
                    out=signature,
                )
        summaries = np.array(
            [
                (len(hashes), hashes.sum(), mix64(hashes).sum())
                for hashes in shingle_sets
            ],
            np.uint64,
        )
        signature_lists = Ragged(
            signatures.ravel().view(np.int64),
            self.coordinates * np.arange(len(shingle_sets) + 1),
        ).lists()
        field_names = ["n_shingles", "set_0", "set_1", "signature"]
        return pa.StructArray.from_arrays(
            [*summaries.view(np.int64).T, signature_lists], field_names
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `tile` so that no tile spans two batches."""
    buffered = []
    for batch in batches:
        for row_slice in (
            iter_slices(batch["text"], SLICE_BYTES)
            if "text" in batch.schema.names
            else [slice(None)]
        ):
            chunk = batch[row_slice]
            last_tile_start = find_run_starts(chunk["tile"].to_numpy())[-1]
            if last_tile_start or (
                buffered and buffered[-1]["tile"][0] != chunk["tile"][0]
            ):
                yield pa.concat_batches([*buffered, chunk[:last_tile_start]])
                buffered = []
            buffered.append(chunk[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)


class _Tiles:
    """A batch of complete tiles. Within a tile, each row flagged `probes` is paired with later rows flagged `probed`."""

    def __init__(
        self, batch: pa.RecordBatch, similarity: SimilarityConfig, min_collisions: int
    ):
        def get_column(name: str) -> np.ndarray:
            return batch[name].to_numpy(zero_copy_only=False)

        self.bounds = np.append(find_run_starts(get_column("tile")), len(batch))
        self.probes = get_column("probes")
        self.probed = get_column("probed")
        self.sizes = get_column("n_shingles")
        self.components = get_column("component").copy()
        self.signatures = (
            batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
        )
        offsets = batch["earlier"].offsets.to_numpy()
        self.earlier = Ragged(
            batch["earlier"].flatten().to_numpy(), offsets - offsets[0]
        )
        self.min_collisions, (self.numerator, self.denominator) = (
            min_collisions,
            similarity.fraction(),
        )

    def candidates(self) -> Iterator[tuple[slice, int, np.ndarray]]:
        """Yield `(tile, row, candidates)`: rows of other components with enough collisions, most collisions first.

        Long posting lists are never merged; collisions are counted directly from the two signatures. A pair that also
        collides in an `earlier` posting list of their prefixes is skipped, because that list handles it.
        """
        for start, end in pairwise(self.bounds.tolist()):
            probed_rows = start + np.flatnonzero(self.probed[start:end])
            for row in (start + np.flatnonzero(self.probes[start : end - 1])).tolist():
                other_rows = probed_rows[
                    (probed_rows > row)
                    & (self.components[probed_rows] != self.components[row])
                ]
                collisions = self.signatures[other_rows] == self.signatures[row]
                counts = np.bitwise_count(np.packbits(collisions, axis=1)).sum(
                    axis=1, dtype=np.int64
                )
                matches = np.flatnonzero(counts >= self.min_collisions)
                if len(matches) and len(
                    matches := matches[
                        ~collisions[matches][:, self.earlier.row(row)].any(axis=1)
                    ]
                ):
                    yield slice(start, end), row, other_rows[
                        matches[np.argsort(-counts[matches], kind="stable")]
                    ]

    def links(self, shingle_sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Yield row pairs verified by exact Jaccard similarity, limited to the edges of a spanning forest."""
        shingles = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        shingle_ids = Ragged(
            shingles.indices.to_numpy(), np.append(0, np.cumsum(self.sizes))
        )
        in_row = np.zeros(len(shingles.dictionary), bool)
        for tile, row, candidates in self.candidates():
            in_row[shingle_ids.row(row)] = True
            # Verify the top candidates first: one match often puts all the rest in the same component as this row.
            for other_rows in (candidates[:8], candidates[8:]):
                if not len(
                    other_rows := other_rows[
                        self.components[other_rows] != self.components[row]
                    ]
                ):
                    continue
                other_sets = shingle_ids.take(other_rows)
                intersection_sizes = np.add.reduceat(
                    in_row.take(other_sets.values),
                    other_sets.offsets[:-1],
                    dtype=np.int64,
                )
                union_sizes = (
                    self.sizes[row] + self.sizes[other_rows] - intersection_sizes
                )
                if len(
                    other_rows := other_rows[
                        self.denominator * intersection_sizes
                        >= self.numerator * union_sizes
                    ]
                ):
                    matched_components, first_indices = np.unique(
                        self.components[other_rows], return_index=True
                    )
                    self.components[tile][
                        np.isin(self.components[tile], matched_components)
                    ] = self.components[row]
                    yield from (
                        (row, other) for other in other_rows[first_indices].tolist()
                    )
            in_row[shingle_ids.row(row)] = False


def rows_with_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Filter sorted tiles to the rows that are in a candidate pair. The pairs themselves never leave the task."""
    min_collisions = similarity.min_collisions()
    for batch in _rebatch_by_tile(batches):
        has_candidate = np.zeros(len(batch), bool)
        for _, row, other_rows in _Tiles(
            batch, similarity, min_collisions
        ).candidates():
            has_candidate[row] = has_candidate[other_rows] = True
        yield batch.filter(has_candidate)


def confirmed_links(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's verified matches as edges `(a, b)`. Expects sorted tiles with `text`."""
    min_collisions = similarity.min_collisions()
    for batch in _rebatch_by_tile(batches):
        pairs = list(
            _Tiles(batch, similarity, min_collisions).links(
                similarity.sets(batch["text"])
            )
        )
        yield pa.record_batch(
            list(batch["node"].to_numpy()[np.array(pairs, int).reshape(-1, 2)].T),
            ["a", "b"],
        )
