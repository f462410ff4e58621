"""Shared test fixtures: a local Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from shelfcast import ForecastConfig, SequenceParams, TreeParams
from shelfcast.session import build_session
from tests.odd_shop import make_edge_case_tables
from tests.support import settings, write_input_tables

# The tests run the same query plans repeatedly, so use larger caches for the generated code.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(4, {**dir_conf, **TEST_SPARK_CONF})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def quick():
    """Return a config with small models, for tests that do not check model accuracy."""
    return ForecastConfig(trees=TreeParams(trees=3), sequence=SequenceParams(epochs=2))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
