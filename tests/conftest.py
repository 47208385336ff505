import os
import tempfile

import pytest

from pricelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="pricelake-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)
