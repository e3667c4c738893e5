"""Shared fixtures for Spark sessions and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from firmweave.config import Limit
from firmweave.session import build_session
from tests import awkward_tables

# Low enough that a few hundred rows trigger the code paths for hot keys and oversized blocks.
TINY_LIMITS = {
    Limit.ROWS_PER_TASK: 25,
    Limit.COMPARISONS_UNCHECKED: 100,
    Limit.NAMES_PER_TILE: 10,
    Limit.COMPARISONS_PER_ROW: 1,
    Limit.PAIRS_MEASURED: 10,
    Limit.BROADCAST_ROWS: 5,
    Limit.BROADCAST_POSTINGS: 0,
    Limit.LOOKUP_ROWS: 0,
    Limit.BROADCAST_BYTES: 0,
    Limit.SMALL_INPUT_BYTES: 0,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset to expose any dependence on its time zone."""
    session = build_session(
        "firmweave-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Create a session that treats every input as large and disables automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for limit, value in TINY_LIMITS.items():
        session.conf.set(limit.setting, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})
