"""Shared fixtures: one local Spark session and the sample data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _session():
    from stockpulse.session import build_session
    return build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="stockpulse-tests-")
    session = _session()("local[4]", app_name="stockpulse-tests", shuffle_partitions=8, extra={
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="stockpulse-run-")
