"""Format-independent access to the records in a set of files, and policies for handling malformed records."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    min_by,
    when,
)

from strandloom.distributed.skew import salted_join
from strandloom.schemas import POSITION_SCHEMA
from strandloom.sources.scan import TextScan
from strandloom.storage.scratch import materialize, save
from strandloom.validation import Report, fail_on, observe_count

log = logging.getLogger(__name__)

MAX_LOGGED_FILES = 20


class OnMalformed(StrEnum):
    """How a loader handles a malformed record. Only under FAIL can an error in one file affect other files."""

    FAIL = "fail"  # fail the query
    SKIP = "skip"  # drop the record
    TRUNCATE = "truncate"  # drop the record and the rest of its file
    REFUSE = "refuse"  # drop the whole file

    @property
    def is_row_by_row(self) -> bool:
        """Whether the policy applies to each record independently of the rest of its file."""
        return self in (OnMalformed.FAIL, OnMalformed.SKIP)

    def lets_through(self, index: Column) -> Column:
        """For TRUNCATE and REFUSE, return whether the record at `index` is kept, given its file's `first_malformed`."""
        first_malformed = col("first_malformed")
        return (
            first_malformed.isNull()
            if self is OnMalformed.REFUSE
            else first_malformed.isNull() | (index < first_malformed)
        )


def _apply_malformed_policy(
    df: DataFrame, policy: OnMalformed, location: Column, report: Report | None
) -> DataFrame:
    is_malformed = col("problem").isNotNull()
    if policy is OnMalformed.FAIL:
        return fail_on(
            df,
            when(
                is_malformed,
                format_string("malformed record %s: %s", location, "problem"),
            ),
        )
    return observe_count(df, "malformed records skipped", is_malformed, report).where(
        ~is_malformed
    )


class RecordFiles(ABC):
    """Common interface for validating and loading files of any format."""

    @abstractmethod
    def findings(self) -> DataFrame:
        """Return one row per part of a `source_file`: `n_records`, `n_malformed`, `first_malformed` and its `problem`."""

    @abstractmethod
    def keep(self, on_malformed: str, report: Report | None = None) -> DataFrame:
        """Return the records kept by the `on_malformed` policy. Under `skip`, dropped records are counted in `report`."""

    def _by_file(self, findings: DataFrame) -> DataFrame:
        return findings.groupBy("source_file").agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_malformed").alias("n_malformed"),
            F.min("first_malformed").alias("first_malformed"),
            min_by("problem", "first_malformed").alias("problem"),
        )

    def damaged_files(self) -> DataFrame:
        """Return one row per file with malformed records: `source_file`, `first_malformed` and its `problem`."""
        return self._by_file(self.findings().where(col("n_malformed") > 0)).drop(
            "n_records", "n_malformed"
        )

    def report_damage(self, path: str) -> DataFrame:
        """Save `damaged_files()` as a table at `path`, log up to `MAX_LOGGED_FILES` of them and return the table."""
        malformed_files = save(self.damaged_files(), path)
        for row in malformed_files.orderBy("source_file").take(MAX_LOGGED_FILES):
            log.warning("%s, record %d: %s (all damaged files: %s)", *row, path)
        return malformed_files

    def audit(self) -> DataFrame:
        """Return total and malformed record counts, and the outcome of each policy, for every file that has records."""
        policy_outcomes = {
            "fails": col("n_malformed") > 0,
            "kept_skip": col("n_records") - col("n_malformed"),
            "kept_truncate": coalesce("first_malformed", "n_records"),
        }
        return (
            self._by_file(self.findings()).drop("problem").withColumns(policy_outcomes)
        )


@dataclass(frozen=True)
class Records(RecordFiles):
    """Parsed records, one per row: `source_file`, `record_index`, `problem`, `raw_text` and format-specific fields.

    `problem` and `raw_text` are null for valid records, and the fields are meaningful only for those. `few_files`
    indicates that a table with one row per file is known to be small enough to broadcast.
    """

    rows: DataFrame
    few_files: bool = False

    def stored(self) -> "Records":
        """Materialize the records so they are parsed only once. Call this before deriving several results from them."""
        return replace(self, rows=materialize(self.rows, "records"))

    def malformed(self) -> DataFrame:
        """Return malformed records for a quarantine table: `source_file`, `record_index`, `raw_text` and `problem`."""
        return self.rows.where(col("problem").isNotNull()).select(
            *POSITION_SCHEMA.names, "raw_text", "problem"
        )

    def findings(self) -> DataFrame:
        is_malformed = col("problem").isNotNull()
        counts = [
            lit(1).alias("n_records"),
            is_malformed.cast("int").alias("n_malformed"),
        ]
        first_malformed = when(is_malformed, col("record_index")).alias(
            "first_malformed"
        )
        return self.rows.select("source_file", *counts, first_malformed, "problem")

    def keep(self, on_malformed: str, report: Report | None = None) -> DataFrame:
        policy = OnMalformed(on_malformed)
        if policy.is_row_by_row:
            valid_df = _apply_malformed_policy(
                self.rows,
                policy,
                format_string("%d of %s", *reversed(POSITION_SCHEMA.names)),
                report,
            )
        elif policy is OnMalformed.REFUSE:
            valid_df = self._join_damage("left_anti")
        else:
            valid_df = self._join_damage("left").where(
                policy.lets_through(col("record_index"))
            )
        return valid_df.drop("problem", "raw_text", "first_malformed")

    def _join_damage(self, how: str) -> DataFrame:
        malformed_files = self.damaged_files().select("source_file", "first_malformed")
        if self.few_files:
            return self.rows.join(broadcast(malformed_files), "source_file", how)
        return salted_join(self.rows, malformed_files, ["source_file"], how)


@dataclass(frozen=True)
class MarkerDelimitedFiles(RecordFiles):
    """Files in which each record starts with `scan.marker`. An audit reads each file once.

    `problem` returns the validation error for a record's text, or null if it is valid. `parse` adds the `fields`
    columns to a DataFrame with a `text` column.
    """

    scan: TextScan
    problem: Callable[[Column], Column]
    parse: Callable[[DataFrame], DataFrame]
    fields: list[str]

    def findings(self) -> DataFrame:
        return self.scan.index(self.problem(col("text"))).withColumn(
            "n_records", col("n_rows")
        )

    def records(self) -> Records:
        """Return all records, including malformed ones."""
        df = self.scan.placed().withColumn("problem", self.problem(col("text")))
        raw_text = when(
            col("problem").isNotNull(), concat(lit(self.scan.marker), "text")
        ).alias("raw_text")
        position_cols = ["source_file", col("index").alias("record_index")]
        return Records(
            self.parse(df).select(*position_cols, "problem", raw_text, *self.fields),
            self.scan.few_splits,
        )

    def keep(
        self,
        on_malformed: str,
        report: Report | None = None,
        with_position: bool = True,
    ) -> DataFrame:
        """Implement `RecordFiles.keep` in at most two passes, without Python UDFs.

        `fail` and `skip` read a file twice only if it is split. Without `with_position`, they read every file once
        and leave `record_index` null.
        """
        policy = OnMalformed(on_malformed)
        index = col("index")
        if policy.is_row_by_row and with_position:
            return self.records().keep(policy, report)
        if policy.is_row_by_row:
            df = self.scan.unnumbered().withColumn("problem", self.problem(col("text")))
            df = _apply_malformed_policy(df, policy, col("whereabouts"), report)
            index = lit(None).cast("long")
        else:
            df = self.scan.numbered(self.findings()).where(policy.lets_through(index))
        return self.parse(df).select(
            "source_file", index.alias("record_index"), *self.fields
        )


def select_position_columns(df: DataFrame, with_position: bool) -> DataFrame:
    """Drop the source file and index columns from `df` unless `with_position` is true."""
    return df if with_position else df.drop(*POSITION_SCHEMA.names, "feature_index")
