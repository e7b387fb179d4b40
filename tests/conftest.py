import os
import tempfile

import pytest

from sentiloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="sentiloom-tests", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="sentiloom-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="sentiloom-test-")
