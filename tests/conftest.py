"""Shared Spark session for the tests (local, small shuffle, UTC, own checkpoint folder)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tradepanel.session import build_session

    scratch = tempfile.mkdtemp(prefix="tradepanel-tests-")
    session = build_session(
        "local[4]",
        app_name="tradepanel-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
