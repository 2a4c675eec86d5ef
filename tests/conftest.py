"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the data sets (sf0.001, sf0.01, sf0.1 and the small
``odd`` set with nulls, repeats and repeated keys) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from hsaflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hsaflow-test-")
    session = build_session("local[4]", app_name="hsaflow-tests", cores=4,
                            extra={"spark.sql.shuffle.partitions": "8",
                                   "spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"
