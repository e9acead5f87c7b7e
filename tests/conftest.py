"""Shared fixtures: one local Spark session and the folder of generated test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from blockscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="blockscope-tests-")
    session = build_session("local[4]", app="blockscope-tests", shuffle_partitions=4,
                            **{"spark.checkpoint.dir": f"{scratch}/checkpoints",
                               "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
