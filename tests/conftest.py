"""Shared fixtures: one local Spark session and the stored table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from velodock.session import get_session


def tables_dir(scale: str) -> str:
    """Folder of the stored tables at one scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", shuffle_partitions=8, app="velodock-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="velodock-tests-"))
    yield session
    session.stop()
