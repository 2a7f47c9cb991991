import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from spokewise.session import local_session
    session = local_session(cores=4, shuffle_partitions=4, app_name="spokewise-tests")
    if not session.sparkContext.getCheckpointDir():
        if not session.conf.get("spark.checkpoint.dir", None):
            session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="spokewise-test-")
