import os
import tempfile

import pytest

from tripmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="tripmart-tests-")
    session = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": root})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")
