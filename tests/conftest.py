import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from pricetide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app="pricetide-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")
