import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from worksite.session import build_session
    scratch = tempfile.mkdtemp(prefix="worksite-tests-")
    s = build_session("worksite-tests", master="local[4]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": scratch})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"
