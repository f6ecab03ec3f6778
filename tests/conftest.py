"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from lexstats.session import build_session


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lexstats-tests", shuffle_partitions=4, conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's shared checkpoint folder; only a bare local setup gets its own.
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="lexstats-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def tables_medium() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return str(_data_root() / "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
