"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sectionminer import runtime
from tests.corpus import make_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = runtime.build_session(
        "sectionminer tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Thousands of small jobs share this JVM, so limit how many completed query plans are retained.
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture
def without_broadcasts(settings, monkeypatch) -> None:
    """Disable broadcast joins to simulate tables that are too large to broadcast on a cluster."""
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
