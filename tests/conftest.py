"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward_data
from tests.support import write_tables
from watchtally.session import build_session
from watchtally.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("event-log")


@pytest.fixture(scope="session")
def spark(event_log_dir):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Far from UTC, with a DST transition in the test period: neither may affect results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Some tests trigger far more executor failures than Spark tolerates by default.
        "spark.stage.maxConsecutiveAttempts": "100",
        # The event log provides the number of rows read by each task.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": event_log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event_name}"
            for event_name in ("ExecutionStart", "AdaptiveExecutionUpdate")
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward_data.generate_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_events(awkward_tables) -> list[dict]:
    return awkward_tables["raw_events"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
