"""Sanger FASTQ reader.

A record consists of an `@` header, the residues, a `+` separator that may repeat the header, and one quality score
per residue. Quality lines can also start with `@` or `+`, so record boundaries can only be found by counting from
the start of the file.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    octet_length,
    shiftright,
    substr,
    when,
)

from strandloom.functions.headers import read_name
from strandloom.schemas import POSITION_SCHEMA, TEXT, table
from strandloom.sources.fastq_index import build_fastq_index, detect_problem
from strandloom.sources.records import (
    RecordFiles,
    OnMalformed,
    Records,
    select_position_columns,
)
from strandloom.sources.scan import Paths, TextScan, scan_text
from strandloom.sources.wrapped_fastq import FASTQ_FIELDS, unwrap_records
from strandloom.storage.scratch import materialize
from strandloom.validation import Report

_GROUPS_SCHEMA = table(POSITION_SCHEMA, **dict.fromkeys(FASTQ_FIELDS, TEXT))


def _build_group_batch(lines: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
    starts, ends = bounds[:-1], bounds[1:]
    field_arrays = [
        lines["text"].take(pa.array(starts + offset, mask=starts + offset >= ends))
        for offset in range(4)
    ]
    return pa.record_batch(
        [*lines.select(POSITION_SCHEMA.names).take(starts).columns, *field_arrays],
        _GROUPS_SCHEMA.names,
    )


def _group_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group a partition's lines into `_GROUPS_SCHEMA` rows. A non-null `source_file` marks the start of a group."""
    carryover = []
    for batch in filter(len, batches):
        lines = pa.concat_batches([*carryover, batch])
        starts = np.flatnonzero(lines["source_file"].is_valid())
        yield _build_group_batch(lines, starts)
        carryover = [lines[starts[-1] :]]
    for lines in carryover:
        yield _build_group_batch(lines, np.array([0, len(lines)]))


def _with_record_slots(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"record_index": shiftright("index", 2), "slot": col("index") % 4}
    )


def _group_ordered_lines(lines: DataFrame) -> DataFrame:
    """Group lines into `_GROUPS_SCHEMA` rows. Lines must be in read order, and no group may span two partitions."""
    group_start_file = when(col("slot") == 0, col("source_file")).alias("source_file")
    return lines.select(group_start_file, "record_index", "text").mapInArrow(
        _group_line_batches, _GROUPS_SCHEMA
    )


def group_record_lines(
    scan: TextScan, index: DataFrame | None = None, predicate: Column | None = None
) -> DataFrame:
    """Return one row per four lines of a scan, with its position and `FASTQ_FIELDS` (null past the end of the file).

    Lines are grouped in the task that read them, except for records that cross a split boundary, which come from
    `build_fastq_index`. `predicate` filters records before grouping, on `record_index` and the file's
    `first_malformed`. Unsplit files have no boundary records, so an unfiltered read needs one pass and no index.
    """
    if scan.whole_files and predicate is None:
        return _group_ordered_lines(_with_record_slots(scan.placed()))
    index = build_fastq_index(scan, judged=False) if index is None else index
    predicate = lit(True) if predicate is None else predicate
    start = col("split_first")
    end = col("split_first") + col("n_rows")
    first_malformed = F.min("first_malformed").over(Window.partitionBy("source_file"))
    boundary_records = (
        index.withColumns(
            {"record_index": shiftright(end, 2), "first_malformed": first_malformed}
        )
        .where(col("seam").isNotNull() & predicate)
        .select(
            *POSITION_SCHEMA.names,
            *(
                get("seam", offset).alias(name)
                for offset, name in enumerate(FASTQ_FIELDS)
            ),
        )
    )
    lines = _with_record_slots(scan.numbered(index)).where(
        (4 * col("record_index")).between(start, end - 4) & predicate
    )
    if not scan.few_splits:
        field_aggs = (
            F.max(when(col("slot") == offset, col("text"))).alias(name)
            for offset, name in enumerate(FASTQ_FIELDS)
        )
        return (
            lines.groupBy(*POSITION_SCHEMA.names)
            .agg(*field_aggs)
            .union(boundary_records)
        )
    return _group_ordered_lines(lines).union(boundary_records)


def _read_columns() -> list[Column]:
    title, sequence, _, quality = map(col, FASTQ_FIELDS)
    header = substr(title, lit(2))
    return [
        read_name(header).alias("name"),
        header.alias("description"),
        lit("DNA").alias("alphabet"),
        sequence,
        octet_length(quality).cast("long").alias("length"),
        quality.alias("quality_scores"),
    ]


def _parse_records(groups: DataFrame, few_files: bool) -> Records:
    raw_text = when(col("problem").isNotNull(), concat_ws("\n", *FASTQ_FIELDS)).alias(
        "raw_text"
    )
    validated_df = groups.withColumn("problem", detect_problem(*map(col, FASTQ_FIELDS)))
    return Records(
        validated_df.select(
            *POSITION_SCHEMA.names, "problem", raw_text, *_read_columns()
        ),
        few_files,
    )


@dataclass(frozen=True)
class FastqFiles(RecordFiles):
    """FASTQ files with four lines per record.

    An audit reads each file once. Loading with `fail` or `skip` reads only split files twice; the other policies
    read every file twice.
    """

    scan: TextScan
    stored_index: DataFrame | None = None

    def indexed(self) -> "FastqFiles":
        """Return these files with their first-pass index (one row per split) materialized for reuse."""
        if self.stored_index is not None:
            return self
        return replace(self, stored_index=materialize(self._index(), "fastq-index"))

    def _index(self) -> DataFrame:
        return (
            build_fastq_index(self.scan)
            if self.stored_index is None
            else self.stored_index
        )

    def findings(self) -> DataFrame:
        return self._index()

    def _parts(self) -> list["FastqFiles"]:
        return (
            list(map(FastqFiles, self.scan.parts()))
            if self.stored_index is None
            else [self]
        )

    def _records_of(self, parts: list["FastqFiles"]) -> Records:
        groups = (group_record_lines(part.scan, part.stored_index) for part in parts)
        return _parse_records(reduce(DataFrame.union, groups), self.scan.few_splits)

    def records(self) -> Records:
        """Return all records, including malformed ones."""
        return self._records_of(self._parts())

    def salvage(self, report: Report | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the valid records, and the malformed records as rows for a quarantine table.

        Each result takes its own pass, so the reads are never materialized. Split files are indexed once for both.
        """
        records = self._records_of(
            [
                part if part.scan.whole_files else part.indexed()
                for part in self._parts()
            ]
        )
        return records.keep(OnMalformed.SKIP, report), records.malformed()

    def keep(self, on_malformed: str, report: Report | None = None) -> DataFrame:
        policy = OnMalformed(on_malformed)
        if policy.is_row_by_row:
            return self.records().keep(policy, report)
        groups = group_record_lines(
            self.scan, self._index(), policy.lets_through(col("record_index"))
        )
        return groups.select(*POSITION_SCHEMA.names, *_read_columns())


def fastq_files(
    spark: SparkSession, path: Paths, *, volumes: bool = False
) -> FastqFiles:
    """Return the FASTQ files at `path`, whose records use the reads schema. See `read_fastq` for the arguments."""
    return FastqFiles(scan_text(spark, path, volumes=volumes))


def scan_fastq(
    spark: SparkSession, path: Paths, *, wrapped: bool = False, volumes: bool = False
) -> Records:
    """Return all FASTQ records, with the columns of a reads table. See `read_fastq` for the arguments."""
    scan = scan_text(spark, path, volumes=volumes)
    if not wrapped:
        return FastqFiles(scan).records()
    lines = scan.placed()
    sorted_lines = (
        lines if scan.few_splits else lines.sortWithinPartitions("source_file", "index")
    )
    return _parse_records(unwrap_records(sorted_lines), scan.few_splits)


def read_fastq(
    spark: SparkSession,
    path: Paths,
    *,
    wrapped: bool = False,
    on_malformed: str = OnMalformed.FAIL,
    with_position: bool = False,
    volumes: bool = False,
    report: Report | None = None,
) -> DataFrame:
    """Load FASTQ files as a reads table. Residues and qualities are kept verbatim, and residues are not validated.

    With `wrapped`, residues and qualities may each span several lines, and the files are read eagerly rather than at
    the first action. Volumes may be split at any line boundary. See `read_fasta` for the other arguments.
    """
    if wrapped:
        files = scan_fastq(spark, path, wrapped=True, volumes=volumes)
    else:
        files = fastq_files(spark, path, volumes=volumes)
    return select_position_columns(files.keep(on_malformed, report), with_position)
