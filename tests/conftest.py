import os
from pathlib import Path

import pytest

from strandloom import build_session
from strandloom.distributed import components
from strandloom.operators import search, similarity, tiles
from tests.support.compare import Warehouse
from tests.support.odd_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="folder of tables to run the jobs on, instead of sf0.01 under TEST_DATA_DIR",
    )
    parser.addoption(
        "--odd-seed", type=int, default=1, help="seed of the invented tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # `spark_work` reads every stage run in a block, and by default Spark retains only 1,000 stages.
            "spark.ui.retainedStages": "100000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Set Spark options for one test and restore them afterwards."""
    original_values = {}

    def set_option(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_tables(spark, request):
    folder = (
        request.config.getoption("--tables", None)
        or Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    )
    return Warehouse(spark, str(folder))


@pytest.fixture(scope="session")
def large_tables(spark):
    """Return the sf0.1 tables, for tests that need more data, such as held-out accuracy checks."""
    return Warehouse(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"))


@pytest.fixture(scope="session")
def odd_tables(spark, request, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, request.config.getoption("--odd-seed", 1))
    return Warehouse(spark, str(folder))
