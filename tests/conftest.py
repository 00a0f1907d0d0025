"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the
odd-rows copy comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from martkit.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martkit-tests-")
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=scratch,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.sql.shuffle.partitions": "8"})
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
