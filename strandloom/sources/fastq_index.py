"""First pass over four-line FASTQ files: count the lines and optionally validate every record.

A task does not know which line of a record its split starts on, so it validates four-line groups at all four
*phases* (line offsets modulo 4) and saves the split's first and last lines. The cumulative line count of the
preceding splits then gives the actual phase, and the saved lines are used to reassemble each boundary record (the
`seam` column): a record that starts in a split but does not end in it.
"""

import json
from base64 import b64encode
from collections.abc import Iterator
from enum import StrEnum
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lead,
    length,
    lit,
    octet_length,
    pmod,
    shiftright,
    substr,
    when,
)

from strandloom.functions.quality import is_sanger
from strandloom.sources.scan import TextScan, file_splits_window, with_offsets
from strandloom.sources.splits import SPLIT_KEY

# Maximum number of lines a four-line record can have on one side of a split boundary that it crosses.
_BOUNDARY_LINES = 3

_SUMMARY_SCHEMA = (
    "n_rows long, head array<binary>, tail array<binary>, "
    "phases array<struct<n_malformed:long,number:long,problem:string>>"
)


class FastqProblem(StrEnum):
    """Validation errors for a FASTQ record. Only the first that applies is reported."""

    NO_HEADER = "header does not start with @"
    CUT_SHORT = "file ends inside the record"
    NO_SEPARATOR = "no + line that matches the header"
    BAD_QUALITY = "quality outside ASCII 33 to 126"
    UNEQUAL_LENGTHS = "residues and qualities differ in length"


def detect_problem(
    title: Column, sequence: Column, separator: Column, quality: Column
) -> Column:
    """Return the record's `FastqProblem`, or null if it is valid. Lines past the end of the file are passed as null."""
    separator_with_header = concat(lit("+"), substr(title, lit(2)))
    return (
        when(~title.startswith("@"), FastqProblem.NO_HEADER.value)
        .when(quality.isNull(), FastqProblem.CUT_SHORT.value)
        .when(
            (separator != "+") & (separator != separator_with_header),
            FastqProblem.NO_SEPARATOR.value,
        )
        .when(~is_sanger(quality), FastqProblem.BAD_QUALITY.value)
        .when(
            length(sequence) != octet_length(quality),
            FastqProblem.UNEQUAL_LENGTHS.value,
        )
    )


_PROBLEMS_BY_CODE = (
    None,
    FastqProblem.NO_HEADER,
    FastqProblem.NO_SEPARATOR,
    FastqProblem.BAD_QUALITY,
    FastqProblem.UNEQUAL_LENGTHS,
)


def _compute_problem_codes(lines: pa.Array) -> np.ndarray:
    """Apply the `detect_problem` rules to each sliding four-line window, returning indices into `_PROBLEMS_BY_CODE`."""
    codes = np.ones(max(len(lines) - _BOUNDARY_LINES, 0), np.int8)
    starts = np.flatnonzero(pc.starts_with(lines[: len(codes)], "@"))
    title, sequence, separator, quality = (
        lines.take(starts + offset) for offset in range(4)
    )
    checks = [
        pc.or_(
            pc.equal(separator, "+"),
            pc.equal(separator, pc.binary_replace_slice(title, 0, 1, "+")),
        ),
        pc.match_substring_regex(quality, r"\A[!-~]*\z"),
        pc.equal(pc.utf8_length(sequence), pc.binary_length(quality)),
    ]
    codes[starts] = np.select(
        [~np.asarray(passed, bool) for passed in checks], [2, 3, 4], 0
    )
    return codes


class _SplitState:
    """Accumulates a split's line count, boundary lines and per-phase validation results."""

    def __init__(self, first_row: pa.RecordBatch, judged: bool) -> None:
        self.place = first_row.select(SPLIT_KEY).to_pydict()
        self.judged = judged
        self.n_rows = 0
        self.head = self.tail = first_row["text"][:0]
        self.phases = [{"n_malformed": 0} for _ in range(4)]

    def add(self, lines: pa.Array) -> None:
        buffered_lines = pa.concat_arrays([self.tail, lines])
        first_line_no = self.n_rows - len(self.tail)
        if self.judged:
            self._note(_compute_problem_codes(buffered_lines), first_line_no)
        self.head = pa.concat_arrays(
            [self.head, lines[: _BOUNDARY_LINES - len(self.head)]]
        )
        self.tail, self.n_rows = buffered_lines[-_BOUNDARY_LINES:], self.n_rows + len(
            lines
        )

    def _note(self, codes: np.ndarray, first_line_no: int) -> None:
        for offset in range(4):
            phase = self.phases[(first_line_no + offset) % 4]
            malformed_indices = offset + 4 * np.flatnonzero(codes[offset::4])
            if len(malformed_indices) and not phase["n_malformed"]:
                phase.update(
                    number=first_line_no + int(malformed_indices[0]),
                    problem=_PROBLEMS_BY_CODE[codes[malformed_indices[0]]],
                )
            phase["n_malformed"] += len(malformed_indices)

    def row(self) -> pa.RecordBatch:
        head, tail = (
            [b64encode(line.as_buffer()).decode() for line in boundary_lines]
            for boundary_lines in (self.head, self.tail)
        )
        summary = {
            "n_rows": self.n_rows,
            "head": head,
            "tail": tail,
            "phases": self.phases,
        }
        return pa.record_batch({**self.place, "summary": [json.dumps(summary)]})


def _summarize_splits(
    batches: Iterator[pa.RecordBatch], judged: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one row per split with its `_SUMMARY_SCHEMA` summary as JSON. A non-null `path` marks a new split."""
    state = None
    for batch in batches:
        for start, end in pairwise(
            sorted({0, *np.flatnonzero(batch["path"].is_valid()).tolist(), len(batch)})
        ):
            if batch["path"][start].is_valid:
                if state:
                    yield state.row()
                state = _SplitState(batch.slice(start, 1), judged)
            state.add(batch["text"][start:end])
    if state:
        yield state.row()


def build_fastq_index(scan: TextScan, judged: bool = True) -> DataFrame:
    """Build an index like `TextScan.index` for a line scan, adding each split's record count and boundary record.

    `n_records`, `n_malformed` and `first_malformed` are measured in records, each belonging to the split it starts in.
    The last two are meaningful only when `judged` is true, which enables validation.
    """
    lines = scan.rows.select(
        when(col("number") == 0, col("path")).alias("path"), "split_start", "text"
    )
    schema = "path string not null, split_start long not null, summary string not null"
    splits = lines.mapInArrow(partial(_summarize_splits, judged=judged), schema)
    # Every consumer needs the whole JSON column, so column pruning is identical and this pass runs once per query.
    splits = splits.select("*", scan.source_file()).repartition("source_file")
    splits = splits.withColumn("summary", from_json("summary", _SUMMARY_SCHEMA)).select(
        "source_file", *SPLIT_KEY, "summary.*"
    )

    start = col("split_first")
    end = col("split_first") + col("n_rows")
    n_trailing_lines = (end % 4).cast("int")
    next_heads = (
        coalesce(lead("head", i + 1).over(file_splits_window()), array())
        for i in range(_BOUNDARY_LINES)
    )
    boundary_record = F.slice(
        concat(F.slice("tail", -n_trailing_lines, n_trailing_lines), *next_heads), 1, 4
    ).cast("array<string>")
    splits = with_offsets(splits).withColumn(
        "seam", when(n_trailing_lines.between(1, col("n_rows")), boundary_record)
    )

    phase_stats = get("phases", pmod(-start, lit(4)).cast("int"))
    boundary_problem = when(
        col("seam").isNotNull(),
        detect_problem(*(get("seam", offset) for offset in range(4))),
    )
    splits = splits.withColumns({"inner": phase_stats, "last": boundary_problem})
    is_boundary_malformed = col("last").isNotNull()
    return splits.select(
        "source_file",
        *SPLIT_KEY,
        "split_first",
        "n_rows",
        "seam",
        (shiftright(end + 3, 2) - shiftright(start + 3, 2)).alias("n_records"),
        (col("inner.n_malformed") + is_boundary_malformed.cast("long")).alias(
            "n_malformed"
        ),
        shiftright(
            coalesce(start + col("inner.number"), when(is_boundary_malformed, end)), 2
        ).alias("first_malformed"),
        coalesce("inner.problem", "last").alias("problem"),
    )
