"""Fixtures shared by all tests."""

import os

import pytest

from tests.messy import generate_messy_tables
from tests.support import FORCE_SHUFFLE_CONF, sample_dir, write_tables
from tillbook.session import build_session, session_settings


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1."
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a daylight saving time zone, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    """Force shuffles so that small test data is processed like a large dataset."""
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture
def small_partitions(spark):
    """Lower the AQE skewed-partition size thresholds to suit the test data."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, ties and hot keys."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    """Parametrize a test over the sample and messy datasets."""
    return messy_dir if request.param == "messy" else sample_dir("sf0.001")
