import os
import tempfile

import pytest

from sedimart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "sedimart-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext._jsc.sc().getCheckpointDir().isDefined()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sedimart-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
