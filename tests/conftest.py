"""Shared fixtures: a single Spark session and directories of input tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from playlore.operators.timeline import HEAVY_ROWS_SETTING
from playlore.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables

# Tests run thousands of tasks that are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "playlore-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            # A large UTC offset and daylight saving expose any dependence on local time.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans on small inputs: shuffle joins and slicing of skewed users."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, HEAVY_ROWS_SETTING: 60}
    ):
        yield
