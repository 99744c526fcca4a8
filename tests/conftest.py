import os
import tempfile

import pytest

from tributary.session import build_session

# The folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tributary-ckpt-")
    session = build_session("local[4]", app="tributary-tests", shuffle_partitions=4,
                            checkpoint_dir=ckpt,
                            extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tributary-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="session")
def mid_root():
    return os.path.join(DATA_DIR, "sf0.01")
