import os
import tempfile

import pytest

from kibitz.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app_name="kibitz-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kibitz-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="kibitz-test-")
