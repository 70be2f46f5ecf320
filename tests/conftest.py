"""Shared fixtures for the Spark session, the sample tables and an empty table store."""

import os

import pytest

from tallywatt.session import build_session
from tallywatt.sources.store import TableStore
from tests.awkward import write_edge_case_tables


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC and London, so code that depends on the session time zone fails."""
    spark_conf = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
