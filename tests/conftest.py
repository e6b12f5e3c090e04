import os
import sys
import tempfile

import pytest

_REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_TESTS = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, _REPO)
sys.path.insert(0, _TESTS)
# Python workers import functions defined in the library and in the tests by name.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [_REPO, _TESTS] + ([os.environ["PYTHONPATH"]] if os.environ.get("PYTHONPATH") else []))

from tenantmap import session as tm_session


def data_dir(name: str) -> str:
    """A table folder below the test-data root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = tm_session.build_session("tenantmap-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tenantmap-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="tenantmap-test-out-")
