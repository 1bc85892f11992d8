"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.rows import DataFrameFactory
from tidemark.distributed import timelines
from tidemark.session import build_session, setting
from tidemark.sources.inputs import table_path
from tidemark.sources.schemas import INPUT_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and DST expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frames(spark: SparkSession) -> DataFrameFactory:
    return DataFrameFactory(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset with about 100 wallets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to the sample dataset with about 1,000 wallets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(
    frames: DataFrameFactory, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Create small random tables with many ties, duplicates, nulls and extreme values."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(frames, data_dir, seed=1)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(
    frames: DataFrameFactory, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Create a directory of empty input tables."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in INPUT_TABLES:
        frames.deliver(table_path(data_dir, name), name, [])
    return data_dir


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return a temporary path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


@pytest.fixture
def many_partitions(configure: Callable[[str, str], None]) -> None:
    """Disable AQE coalescing so that keys are split across partitions as they are at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def no_broadcast(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcasting of lookup tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def busy_series(monkeypatch: pytest.MonkeyPatch, many_partitions: None) -> None:
    """Split skewed series into hourly buckets regardless of their absolute row count."""
    monkeypatch.setattr(timelines, "MIN_BUSY_ROWS", 0)
