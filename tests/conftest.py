"""Shared fixtures: a local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
TESTS = os.path.dirname(os.path.abspath(__file__))
if TESTS not in sys.path:
    sys.path.insert(0, TESTS)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from tracemill.session import build_session

    os.environ.setdefault("PYTHONPATH", ROOT)
    session = build_session("local[4]", app_name="tracemill-tests", shuffle_partitions=8)
    # Tests may set their own checkpoint folder, since none is configured here.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tracemill-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def any_tables(request) -> str:
    """The smallest tables, and odd ones (nulls, repeated rows and keys) where they are at hand."""
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} folder")
    return folder


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
