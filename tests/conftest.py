"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_rows import write_empty_folder, write_edge_case_folder
from vaultmart import Warehouse, build_session
from vaultmart.session import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tests run thousands of tiny jobs, too short to benefit from the JVM's optimising compiler.
    java_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    spark_conf = {
        "spark.default.parallelism": "3",
        "spark.driver.extraJavaOptions": java_options,
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with edge-case rows added."""
    return write_edge_case_folder(Path(small_data), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory) -> str:
    return write_empty_folder(Path(small_data), tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=2)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield
