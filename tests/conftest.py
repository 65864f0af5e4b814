import os
import tempfile

import pytest

from tideline.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tideline-tests-")
    session = build_session(
        app="tideline-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
