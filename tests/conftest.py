"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; a sibling ``odd`` folder, when present, holds a small copy of the
tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from rescind.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_dir(), scale)


def odd_tables() -> str | None:
    for candidate in (os.path.join(data_dir(), "odd"), os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return None


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-")
    session = local_session("*", shuffle_partitions=8, app="rescind-tests", checkpoint_dir=folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-")
