"""Fixtures shared by all tests."""

import os

import pytest

from ledgerflow.operators.skew import HOT_KEY_ROWS_SETTING
from ledgerflow.session import build_session
from ledgerflow.sources.catalog import create_scratch_database
from tests.awkward_tables import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time, to expose time zone dependencies."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalogue")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a directory of edge-case tables with nulls, duplicates, ties, extreme values and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def eager_splitting(spark):
    """Lower the hot key threshold so that small inputs exercise the skew-handling code paths."""
    with settings(spark, {HOT_KEY_ROWS_SETTING: "8"}):
        yield


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)
