"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from snaphist.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="snaphist-test-")
    session = build_session(
        app="snaphist-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": ckpt,
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="snaphist-catalog-"),
            "spark.sql.autoBroadcastJoinThreshold": "10MB",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")
