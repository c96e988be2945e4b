"""Shared fixtures: one local session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default on purpose.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tillflow.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_dir: str) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(data_dir: str) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="tillflow-tests",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="tillflow-tests-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    yield session
    session.stop()
