"""Shared fixtures: one local Spark session and the folders of landed test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from gridfare.session import local_session


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = local_session("gridfare-tests", cores=4, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no odd-rows folder next to the scale folders")
    return str(odd)
