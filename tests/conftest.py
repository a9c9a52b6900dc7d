"""Shared fixtures: one local Spark session, the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from coinweave.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="coinweave-test-ckpt-")
    s = build_session("local[4]", app="coinweave-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": ckpt})
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
