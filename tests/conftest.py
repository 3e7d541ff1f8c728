import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from bundlelytics.session import build_session

    s = build_session("local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bundlelytics-test-"))
    yield s
    s.stop()


@pytest.fixture
def tmp_root(tmp_path):
    return str(tmp_path)
