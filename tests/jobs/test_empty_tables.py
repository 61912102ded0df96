"""Test that jobs handle empty input tables."""

import pytest

from strandloom.plans.catalog import discover_jobs
from tests.support.odd_tables import write_tables


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_tables(folder, {})
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [name for name in discover_jobs() if "_rna" not in name and "_protein" not in name],
)
def test_job_handles_empty_input(spark, empty_folder, name):
    assert len(discover_jobs()[name](spark, empty_folder).collect()) == (
        9 if name == "stringency_policy" else 0
    )
