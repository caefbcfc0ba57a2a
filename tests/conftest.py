"""Shared fixtures: one local session per test run and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from hireflow.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        "local[4]", app_name="hireflow-tests", shuffle_partitions=8,
        **{"spark.ui.enabled": "false",
           "spark.sql.warehouse.dir": f"{scratch}/warehouse",
           "spark.sql.session.timeZone": "UTC"})
    session.sparkContext.setLogLevel("ERROR")
    from hireflow.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(session, f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
