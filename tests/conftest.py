import os
import time

import pytest

# Spark hands timestamps to Python as local wall-clock times; the tests
# compare them with UTC values, so the test process runs in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from eventmart.session import local_session

    session = local_session(8, app="eventmart-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(tables_root):
    """The sf0.01 tables, the scale the query checks run at."""
    return os.path.join(tables_root, "sf0.01")
