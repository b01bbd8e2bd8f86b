import os

import pytest

from eventide.session import build_session
from eventide.streaming.event_time import STATE_STORE


@pytest.fixture(scope="session")
def spark():
    session = build_session("eventide-tests", master="local[4]", shuffle_partitions=4, extra=STATE_STORE)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")
