import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from pollwise.session import CHECKPOINT_CONF, build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="pollwise-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests name their own checkpoint folder only when the session has none.
    if not session.conf.get(CHECKPOINT_CONF, None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
