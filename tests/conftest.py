"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from variantlab.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "variantlab-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        scratch = tempfile.mkdtemp(prefix="variantlab-tests-")
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")
