"""The Spark session that all tests share."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from chatsieve.session import local_session

# Spark hands timestamps to Python in the process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chatsieve-test-ckpt-"))
    yield session
    session.stop()
