import os
import tempfile

import pytest

from shabda.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shabda-test-checkpoints-")
    session = build_session("local[8]", "shabda-tests", shuffle_partitions=8,
                            checkpoint_dir=checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds the sf* test tables")
    return root


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="shabda-test-")
