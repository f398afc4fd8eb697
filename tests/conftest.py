import os
import tempfile

import pytest

from tillcraft.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Test sessions name their own local checkpoint folder; on a cluster the
    # setting comes from the cluster configuration instead.
    ckpt = tempfile.mkdtemp(prefix="tillcraft-test-")
    session = build_session("local[8]", "tillcraft-tests", {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
