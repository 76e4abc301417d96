"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from showtally.session import build_session
from showtally.sources.store import Store
from tests.awkward_tables import generate_edge_case_tables
from tests.overlapping import ConcurrentTestRunner
from tests.support import write_tables

# Tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session whose time zone has a DST transition inside the report window.

    The transition must not affect any results.
    """
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(small_dir, medium_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "small": small_dir,
        "medium": medium_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="session", autouse=True)
def overlapping_tests(request):
    runner = ConcurrentTestRunner(request)
    request.config.pluginmanager.register(runner)
    if not request.config.getoption("usepdb"):
        for item in request.session.items:
            runner.start(item)
    yield
    runner.stop()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
