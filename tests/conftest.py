import os

import pytest

from jobtally.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy of the tables with extra nulls, repeated rows and repeated keys."""
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": shared.as_uri()})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
