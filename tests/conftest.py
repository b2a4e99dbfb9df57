"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tallyloom.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a session that rejects cross joins and uses a DST zone to expose time zone bugs."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the sample dataset."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    """Return the path to a sample dataset one tenth the size, for slow jobs."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small tables with ties, nulls, duplicates and boundary values, and return the path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def output_dir(tmp_path):
    """Return a temporary path for job output."""
    return str(tmp_path / "output")
