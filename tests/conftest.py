import os
import tempfile

import pytest

from reelvec.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine; give them their own shared folder.
    s = build_session("local[4]", app="reelvec-tests", shuffle_partitions=8,
                      conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="reelvec-tests-")})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
