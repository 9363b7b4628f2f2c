import os
import tempfile

import pytest

from adherex.session import local_session

TABLES = ["patients", "prescriptions", "refills", "refill_feed"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="adherex-tests", cores="*", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adherex-tests-"))
    yield session
    session.stop()
