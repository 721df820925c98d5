import os
import tempfile

import pytest

from tradelake.session import build_session


@pytest.fixture(scope="session")
def data_root():
    # Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tradelake-tests-")
    session = build_session(
        "local[4]", "tradelake-tests", shuffle_partitions=4,
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
        spark__sql__maxMetadataStringLength="1000",  # tests read whole paths in plans
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
