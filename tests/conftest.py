import os
import tempfile

import pytest

from aeris.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "aeris-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone; test with one that has DST.
        "spark.sql.session.timeZone": "America/Denver",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aeris-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return sf_dir("odd")
