"""Handle rows that fail validation by failing the query, logging a warning, or continuing silently."""

import atexit
import logging
import threading
import time
import uuid
from collections import Counter
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import concat, count_if, lit, raise_error, when

log = logging.getLogger(__name__)


class Stringency(StrEnum):
    """LENIENT and SILENT return the same rows; only LENIENT counts the violations and warns."""

    STRICT = "STRICT"
    LENIENT = "LENIENT"
    SILENT = "SILENT"


class Report:
    """Row counts collected as observed metrics of a query, without an extra pass over the data.

    Pass a report to a loader, conversion or writer, run an action on the result, then call `counts()`. The counts
    cover the rows that the first action read.
    """

    def __init__(self) -> None:
        self._observations: list[tuple[str, Observation]] = []

    def watch(self, df: DataFrame, label: str, condition: Column) -> DataFrame:
        """Return `df` with an observation that counts the rows matching `condition` under `label`."""
        observation = Observation()
        self._observations.append((label, observation))
        return df.observe(observation, count_if(condition).alias("n"))

    def counts(self) -> dict[str, int]:
        """Return the counts by label. Blocks until an action has run on every observed DataFrame."""
        totals: Counter[str] = Counter()
        for label, observation in self._observations:
            totals[label] += _get_observed_count(observation)
        return dict(totals)

    def is_ready(self) -> bool:
        """Return whether `counts()` would return without blocking."""
        return all(
            observation._jo.future().isCompleted()
            for _, observation in self._observations
        )

    def warn(self) -> None:
        """Log a warning for each non-zero count."""
        for label, count in self.counts().items():
            if count:
                log.warning("%s: %d", label, count)


def _get_observed_count(observation: Observation) -> int:
    # Spark returns a row without metrics for a plan branch that it pruned as empty.
    return observation.get["n"] if observation._jo.getRow().size() else 0


class _PendingWarnings:
    """Logs reports once their queries finish. A single polling thread runs only while reports are pending."""

    def __init__(self) -> None:
        self._reports: list[Report] = []
        self._lock = threading.Lock()
        self._is_watching = False
        atexit.register(self._log_ready)

    def add(self, report: Report) -> None:
        with self._lock:
            self._reports.append(report)
            if not self._is_watching:
                self._is_watching = True
                threading.Thread(
                    target=self._watch, name="strandloom-warnings", daemon=True
                ).start()

    def _watch(self) -> None:
        while n_pending := self._log_ready():
            time.sleep(0.2 + 0.02 * n_pending)

    def _log_ready(self) -> int:
        with self._lock:
            reports, self._reports, self._is_watching = self._reports, [], False
            for report in reports:
                if report.is_ready():
                    report.warn()
                else:
                    self._reports.append(report)
            self._is_watching = bool(self._reports)
            return len(self._reports)


_pending_warnings = _PendingWarnings()


def observe_count(
    df: DataFrame, label: str, condition: Column, report: Report | None = None
) -> DataFrame:
    """Count the rows matching `condition` in `report`, or log the count after the query runs if no report is given.

    For a stream, the count appears in the query progress instead, under a name that starts with `label`. The
    observation blocks predicate pushdown for later filters, so filter first where that matters.
    """
    if df.isStreaming:
        return df.observe(
            f"{label} {uuid.uuid4().hex[:8]}", count_if(condition).alias("n")
        )
    if report is not None:
        return report.watch(df, label, condition)
    warning_report = Report()
    observed_df = warning_report.watch(df, label, condition)
    _pending_warnings.add(warning_report)
    return observed_df


def fail_on(df: DataFrame, message: Column) -> DataFrame:
    """Return `df` with a check that fails the query at the first row whose `message` is not null.

    The check is a filter because Spark would prune it from a projection, for instance under `count()`.
    """
    return df.where(when(message.isNotNull(), raise_error(message)).otherwise(True))


def apply_stringency(
    df: DataFrame,
    subject: str,
    violation: Column,
    stringency: str,
    report: Report | None = None,
    drop: Column | None = None,
) -> DataFrame:
    """Validate `df` at the given stringency. `violation` is a row's error message, or null if the row is valid.

    `drop` selects the invalid rows that LENIENT and SILENT filter out; by default all rows are kept.
    """
    level = Stringency(stringency)
    if level is Stringency.STRICT:
        return fail_on(df, concat(lit(f"{subject}: "), violation))
    if level is Stringency.LENIENT:
        df = observe_count(df, f"{subject} violations", violation.isNotNull(), report)
    return df if drop is None else df.where(~drop)
