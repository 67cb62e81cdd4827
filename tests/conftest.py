"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shoptrail.session import build_session
from shoptrail.sources.schemas import SCHEMAS
from tests.awkward_shop import generate_edge_case_tables
from tests.rows import write_tables
from tests.running import STRESS_CONF, session_settings

# The tests run many small queries, where full JIT compilation and preallocation cost more than they save.
_SMALL_DATA_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", **_SMALL_DATA_CONF}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the Spark session with `STRESS_CONF` applied for the duration of the test."""
    with session_settings(spark, STRESS_CONF):
        yield spark


@pytest.fixture(scope="session")
def small_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )
