import os

import pytest

from quotemill.operators.series import TASK_ROWS_SETTING
from quotemill.session import build_session
from quotemill.sources.scratch import Scratch
from quotemill.warehouse import Warehouse
from tests.samples import write_edge_case_tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="also run every named query on empty tables",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        extra_datasets = (
            ["empty"] if metafunc.config.getoption("exhaustive", False) else []
        )
        metafunc.parametrize(
            "tables", ["given", "irregular", *extra_datasets], indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the JVM's optimising (C2) compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    with Scratch.released_afterwards():
        yield session


@pytest.fixture(scope="session")
def given_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def irregular_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("irregular"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def thin_slices(spark):
    """Lower the per-task row limit so that any series longer than ten rows is split."""
    spark.conf.set(TASK_ROWS_SETTING, "10")
    yield
    spark.conf.unset(TASK_ROWS_SETTING)
