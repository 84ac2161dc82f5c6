import os
import tempfile

import pytest

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(sf: str) -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    from strata.session import local_session

    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = local_session(8, "tests", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": scratch + "/warehouse", "spark.checkpoint.dir": scratch + "/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-case-", dir="/tmp")
