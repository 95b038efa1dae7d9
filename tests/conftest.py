import os
import tempfile

import pytest

from cardlake.session import build_session
from tests.support import duck, feed_dir


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="cardlake-test-")
    session = build_session("local[*]", "cardlake-tests", 8,
                            {"spark.checkpoint.dir": root, "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def feeds():
    return feed_dir("sf0.01")


@pytest.fixture(scope="session")
def small_feeds():
    return feed_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_feeds():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def con(feeds):
    return duck(feeds)


@pytest.fixture(scope="session")
def odd_con(odd_feeds):
    return duck(odd_feeds)
