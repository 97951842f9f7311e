"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from shoptrail.session import build_session
from shoptrail.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import DataFolder
from tests.crashes import Crashes


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # A zone with DST and a half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """A realistic dataset of about 11,000 stored events."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data set sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small edge-case dataset with many nulls, ties, duplicates and boundary values."""
    return (
        DataFolder(tmp_path_factory.mktemp("awkward"))
        .add(**generate_edge_case_tables())
        .path
    )


@pytest.fixture
def data(tmp_path) -> DataFolder:
    """Empty input tables for a test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, work_dir) -> Warehouse:
    return Warehouse(spark, work_dir)


@pytest.fixture(scope="session")
def crashes():
    with Crashes().installed() as injector:
        yield injector
