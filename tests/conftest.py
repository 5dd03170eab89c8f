"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_dataset
from visitloom.plans.hot_keys import SAMPLE_FRACTION_SETTING
from visitloom.session import build_session
from visitloom.sources.dataset import TASKS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving time, which must not affect any result."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session that mimics large-scale plans: no automatic broadcast joins, and every hot key is detected."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set(SAMPLE_FRACTION_SETTING, "1")
    return session


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1), files=3
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write a dataset in which every table except the tasks table is empty."""
    return write_dataset(
        tmp_path_factory.mktemp("empty"),
        {TASKS: generate_edge_case_tables(seed=1)[TASKS]},
    )
