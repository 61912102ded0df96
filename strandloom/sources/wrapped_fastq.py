"""Parse FASTQ files with line-wrapped sequences and quality strings, in parallel within each file.

A record boundary depends on all preceding lines, but only on their *shapes*: the line length and whether it starts with
`@` or `+`. Each file is therefore split into blocks of lines, and each block is parsed with a *carry*: up to four
shapes, one per field of the record that earlier blocks left incomplete. Carries are first guessed from each block in
isolation. A sequential pass over one summary row per block then validates them, skipping blocks that fall entirely
within one field, and blocks with an incorrect carry are reparsed until none remain. The result is identical to parsing
the file sequentially. Text is assembled only after the carries converge, and only records spanning blocks are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lag,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from strandloom.distributed.skew import broadcast_if_small
from strandloom.functions.vectorized import prefix_sums, find_run_starts
from strandloom.schemas import POSITION_SCHEMA
from strandloom.storage.scratch import materialize_with_count

BLOCK_LINES = 8_192

# The four fields of a record, each unwrapped to a single line.
FASTQ_FIELDS = ("title", "sequence", "separator", "quality")

# A shape encodes a line as 4 * length, plus one of these flags if it starts with `@` or `+`.
_AT, _PLUS = 1, 2

CarryState = list[int]

_CARRY_TYPE = pa.list_(pa.int64())
_BLOCK_SCHEMA = "source_file string, first_line long, lines array<string>, shapes array<long>, guess array<long>"
_PARSE_RESULT_SCHEMA = (
    "n_records long, leftover array<long>, n_chars long, has_plus boolean"
)
_RESOLVED_BLOCK_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "first_line": pa.int64(),
        "block": pa.int64(),
        "carry": _CARRY_TYPE,
    }
    | {
        "n_records": pa.int64(),
        "leftover": _CARRY_TYPE,
        "n_chars": pa.int64(),
        "has_plus": pa.bool_(),
    }
    | {"stale": pa.bool_(), "first_record": pa.int64(), "n_finished": pa.int64()}
)


class _ParseResult(NamedTuple):
    """The line offsets of each record's field starts and of its end. The last record may be incomplete.

    `leftover` is the carry for the next block, or None if parsing stopped at a malformed record.
    """

    bounds: np.ndarray
    leftover: CarryState | None


class _RecordBoundaryParser:
    """A vectorized parser that precomputes, for every line, where a record starting on that line would end."""

    def __init__(self, shapes: np.ndarray):
        self.shapes = shapes
        self.chars = prefix_sums(shapes >> 2)
        n_lines = len(shapes)
        plus_lines = np.append(np.flatnonzero(shapes & _PLUS), n_lines)
        title_idx = np.arange(n_lines)
        plus_idx = plus_lines[np.searchsorted(plus_lines, title_idx, "right")]
        quality_idx = np.minimum(plus_idx + 1, n_lines)
        expected_end_offset = (
            self.chars[quality_idx] + self.chars[plus_idx] - self.chars[1:]
        )
        end_idx = np.maximum(
            np.searchsorted(self.chars, expected_end_offset), plus_idx + 2
        )
        is_title = shapes & _AT > 0
        plus_length = self.chars[quality_idx] - self.chars[plus_idx]
        self.unfinished = is_title & (end_idx > n_lines)
        end_idx = np.minimum(end_idx, n_lines)
        self.sound = (
            is_title
            & (self.chars[end_idx] == expected_end_offset)
            & ((plus_length == 1) | (plus_length == shapes >> 2))
        )
        self.bounds = np.column_stack(
            [
                title_idx,
                title_idx + 1,
                *np.where(is_title, [plus_idx, quality_idx, end_idx], title_idx + 1),
            ]
        )
        self._following = np.where(
            self.sound & ~self.unfinished, end_idx, n_lines
        ).tolist()

    def parse(self, start: int = 0) -> _ParseResult:
        title_lines = []
        while start < len(self._following):
            title_lines.append(start)
            start = self._following[start]
        bounds = self.bounds[title_lines]
        if not self.unfinished[title_lines[-1]]:
            return _ParseResult(bounds, [] if self.sound[title_lines[-1]] else None)
        field_shapes = 4 * np.diff(self.chars[bounds[-1]]) + [_AT, 0, _PLUS, 0]
        return _ParseResult(
            bounds, field_shapes[bounds[-1, :4] < len(self.shapes)].tolist()
        )

    def guess_leftover(self) -> CarryState:
        """Guess the block's outgoing carry, using the first line from which the rest of the block parses cleanly."""
        leftovers = (
            self.parse(start).leftover
            for start in np.flatnonzero(self.sound | self.unfinished).tolist()
        )
        return next((leftover for leftover in leftovers if leftover is not None), [])


def _parse_with_carry(carry: pa.ListScalar, shapes: pa.ListScalar) -> _ParseResult:
    return _RecordBoundaryParser(
        np.concatenate([carry.values.to_numpy(), shapes.values.to_numpy()])
    ).parse()


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group runs of consecutive lines into `_BLOCK_SCHEMA` rows, without a shuffle."""
    for batch in batches:
        index, text = batch["index"].to_numpy(), batch["text"]
        file_ids = batch["source_file"].dictionary_encode().indices.to_numpy()
        block_starts = find_run_starts(
            file_ids, index - np.arange(len(index)), index // BLOCK_LINES
        )
        starts_with_at, starts_with_plus = (
            pc.starts_with(text, prefix).to_numpy(zero_copy_only=False)
            for prefix in "@+"
        )
        line_shapes = (
            4 * pc.utf8_length(text).to_numpy().astype(np.int64)
            + _AT * starts_with_at
            + _PLUS * starts_with_plus
        )
        lines, shapes = (
            pa.ListArray.from_arrays(np.int32([*block_starts, len(index)]), values)
            for values in (text, line_shapes)
        )
        guesses = pa.array(
            (
                _RecordBoundaryParser(block_shapes.values.to_numpy()).guess_leftover()
                for block_shapes in shapes
            ),
            _CARRY_TYPE,
        )
        columns = [
            batch["source_file"].take(block_starts),
            index[block_starts],
            lines,
            shapes,
            guesses,
        ]
        yield pa.record_batch(
            columns, ["source_file", "first_line", "lines", "shapes", "guess"]
        )


def _summaries(blocks: DataFrame) -> DataFrame:
    """Parse each block with its `carry` and return one summary row per block."""

    def summarize(carries: pa.Array, all_shapes: pa.Array) -> pa.Array:
        rows = []
        for carry, shapes in zip(carries, all_shapes, strict=True):
            (bounds, leftover), line_shapes = (
                _parse_with_carry(carry, shapes),
                shapes.values.to_numpy(),
            )
            rows.append(
                (
                    len(bounds) - bool(leftover),
                    leftover,
                    (line_shapes >> 2).sum(),
                    (line_shapes & _PLUS).any(),
                )
            )
        return pa.array(rows, pa.struct(list(_RESOLVED_BLOCK_SCHEMA)[4:8]))

    key_cols = ["source_file", "first_line", "block", "carry"]
    return blocks.select(
        *key_cols,
        arrow_udf(summarize, _PARSE_RESULT_SCHEMA)("carry", "shapes").alias("own"),
    ).select(*key_cols, "own.*")


def _try_advance_carry(carry: CarryState, block: dict) -> CarryState | None:
    """Return the outgoing carry if the block is entirely within the current sequence or quality field, else None."""
    title, sequence, plus, quality = [*carry, 0, 0, 0, 0][:4]
    if title and not plus and not block["has_plus"]:
        return [title, sequence + 4 * block["n_chars"]]
    quality += 4 * block["n_chars"]
    return [title, sequence, plus, quality] if plus and quality < sequence else None


def _propagate_carries(file: pa.Table) -> pa.Table:
    """Set each block's carry to the previous block's leftover, and mark the block `stale` if it must be reparsed.

    `first_record` is null after a malformed record, and `n_finished` counts the file's records up to that point.
    """
    blocks, carry, n_records, is_reachable = (
        file.sort_by("first_line").to_pylist(),
        [],
        0,
        True,
    )
    for block in blocks:
        block["stale"] = carry is not None and carry != block["carry"]
        if block["stale"]:
            block["carry"] = carry
            if next_carry := _try_advance_carry(carry, block):
                block.update(leftover=next_carry, n_records=0, stale=False)
        block["first_record"] = n_records if is_reachable else None
        n_records += block["n_records"] * is_reachable
        carry = block["leftover"]
        is_reachable = is_reachable and block["leftover"] is not None
    return pa.Table.from_pylist(
        [block | {"n_finished": n_records} for block in blocks], _RESOLVED_BLOCK_SCHEMA
    )


def _resolve_block_carries(blocks: DataFrame) -> DataFrame:
    """Reparse stale blocks until the carries converge, and return one `_RESOLVED_BLOCK_SCHEMA` row per block."""
    guessed_carry = lag("guess").over(
        Window.partitionBy("source_file").orderBy("first_line")
    )
    stale_df = blocks.select("block", coalesce(guessed_carry, array()).alias("carry"))
    valid_df = None
    while True:
        parsed_df = _summaries(blocks.join(stale_df, "block"))
        parsed_df = (
            parsed_df
            if valid_df is None
            else parsed_df.union(valid_df.select(*parsed_df.columns))
        )
        propagated_df = parsed_df.groupBy("source_file").applyInArrow(
            _propagate_carries, from_arrow_schema(_RESOLVED_BLOCK_SCHEMA)
        )
        propagated_df, n_stale = materialize_with_count(
            propagated_df, "carries", col("stale")
        )
        if not n_stale:
            return propagated_df
        stale_df = propagated_df.where("stale").select("block", "carry")
        valid_df = propagated_df.where("NOT stale")


def _extract_records(
    batches: Iterator[pa.RecordBatch], fragments: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the records contained in each resolved block or, with `fragments`, the parts of those that span blocks."""
    for batch in batches:
        for row_idx in range(len(batch)):
            block = {name: batch[name][row_idx] for name in batch.schema.names}
            lines, (bounds, leftover) = block["lines"].values, _parse_with_carry(
                block["carry"], block["shapes"]
            )
            bounds = np.maximum(bounds - len(block["carry"]), 0).astype(np.int32)
            record_indices = block["first_record"].as_py() + np.arange(len(bounds))
            has_lines = np.diff(bounds) > 0
            # A truncated final record can be arbitrarily large, so keep only its title.
            is_truncated = record_indices == block["n_finished"].as_py()
            is_contained = has_lines[:, 0].copy()
            is_contained[-1] &= not leftover or is_truncated[-1]
            null_mask = ~has_lines[:, [0, 2, 2, 3]] & ~has_lines | np.outer(
                is_truncated, [False, True, True, True]
            )
            field_values = pc.binary_join(
                pa.ListArray.from_arrays(
                    np.append(bounds[:, :4], bounds[-1, 4:]), lines
                ),
                "",
            )
            selected = np.flatnonzero(
                ~is_contained & ~is_truncated if fragments else is_contained
            )
            field_arrays = [
                field_values.take(
                    pa.array(
                        4 * selected + field_idx, mask=null_mask[selected, field_idx]
                    )
                )
                for field_idx in range(4)
            ]
            source_file, first_line = (
                pa.repeat(block[name], len(selected))
                for name in ("source_file", "first_line")
            )
            yield pa.record_batch(
                [source_file, record_indices[selected], first_line, *field_arrays],
                [*POSITION_SCHEMA.names, "first_line", *FASTQ_FIELDS],
            )


def unwrap_records(lines_df: DataFrame) -> DataFrame:
    """Convert indexed lines to one row per record: `source_file`, `record_index` and the unwrapped `FASTQ_FIELDS`.

    A file's output ends with its first malformed record, or with the title of a truncated final record.
    Lines may arrive in any order, but only runs of consecutive lines are grouped into blocks.
    """
    blocks = lines_df.select("source_file", "index", "text").mapInArrow(
        _split_into_blocks, _BLOCK_SCHEMA
    )
    blocks, n_blocks = materialize_with_count(
        blocks.withColumn("block", monotonically_increasing_id()), "line-blocks"
    )
    carries_df = (
        _resolve_block_carries(blocks)
        .select("block", "carry", "first_record", "n_finished")
        .dropna()
    )
    resolved_df = blocks.drop("guess").join(
        broadcast_if_small(carries_df, n_blocks), "block"
    )
    schema = "source_file string, record_index long, first_line long, " + ", ".join(
        f"{name} string" for name in FASTQ_FIELDS
    )
    contained_df, fragments_df = (
        resolved_df.mapInArrow(partial(_extract_records, fragments=flag), schema)
        for flag in (False, True)
    )
    sorted_fragments = sort_array(collect_list(struct("first_line", *FASTQ_FIELDS)))
    reassembled_df = fragments_df.groupBy(*POSITION_SCHEMA.names).agg(
        *(array_join(sorted_fragments[name], "").alias(name) for name in FASTQ_FIELDS)
    )
    return contained_df.drop("first_line").union(reassembled_df)
