import os
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from metavault.session import build_session

    session = build_session("local[*]", shuffle_partitions=8, app_name="metavault-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="metavault-tests-"))
    yield session
    session.stop()
