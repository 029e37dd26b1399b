"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from changewell.operators import ordered
from changewell.session import build_session, overridden
from tests import awkward
from tests.builders import ALL_TABLES, write_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # These two settings only reduce overhead across hundreds of small queries.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("changewell-tests", conf)


@pytest.fixture
def many_tasks(spark, monkeypatch):
    """Simulate large-scale execution: allow single-row slices and disable partition coalescing and auto-broadcast."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 1)
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for layout in ALL_TABLES:
        write_file(
            data_dir / f"{layout.name}.parquet", layout, awkward.tables()[layout.name]
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for layout in ALL_TABLES:
        write_file(data_dir / f"{layout.name}.parquet", layout, [])
    return str(data_dir)
