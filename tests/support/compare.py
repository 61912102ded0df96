"""Helpers for running jobs and comparing their output with expected rows, ignoring row order."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

from strandloom.plans.warehouse import TABLE_SCHEMAS


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC."""

    def normalize_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [
        tuple(map(normalize_timestamp, row.values()))
        for row in df.toArrow().to_pylist()
    ]


def _sorted(rows):
    def sort_key(row):
        return [
            repr(round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(df, expected):
    actual = _sorted(collect_rows(df))
    expected = _sorted(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


@contextmanager
def spark_work(spark):
    """Yield a dict that is populated on exit with metrics for the Spark jobs run inside the block.

    `shuffled_rows` is the total number of shuffle records written, and `most_tasks` the highest task count of any stage.
    """
    sc, metrics = spark.sparkContext._jsc.sc(), {}
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    stages = [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics["shuffled_rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["most_tasks"] = max(stage.numCompleteTasks() for stage in stages)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class Warehouse:
    """A directory of Parquet tables, accessible from Spark jobs, DuckDB and plain Python."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder

    def run(self, job, **options):
        return job(self.spark, self.folder, **options)

    def rows(self, table_name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        ]

    def query(self, statement, tables=TABLE_SCHEMAS):
        """Run a SQL statement in DuckDB and return its column names and rows."""
        with duckdb.connect() as conn:
            for table_name in tables:
                conn.read_parquet(f"{self.folder}/{table_name}.parquet").create_view(
                    table_name
                )
            result = conn.sql(statement)
            return result.columns, result.fetchall()
