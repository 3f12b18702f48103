"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tabkit.operators import ranking
from tabkit.session import create_session_builder
from tests import made_up
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark, monkeypatch):
    """Force large-input code paths on small inputs: many partitions, blocks and shuffle joins."""
    monkeypatch.setattr(ranking, "PLAIN_WINDOW_ROWS", 0)
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, tiny_dir) -> str:
    """Small synthetic edge-case tables with nulls, ties, duplicates and malformed values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), tiny_dir, **made_up.awkward()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, tiny_dir) -> str:
    """Empty tables, except for the class names and the saved networks."""
    empty_tables = {name: [] for name in made_up.awkward()}
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), tiny_dir, **empty_tables
    )
