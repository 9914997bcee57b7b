import os
import tempfile

import pytest

from pricelens.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (set by the environment, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="pricelens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Tests set their own shared folder only where the cluster names none.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def sf1():
    return os.path.join(data_root(), "sf0.1")
