import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from premia.session import local_session

    session = local_session(cores=4, shuffle_partitions=4, checkpoints=tempfile.mkdtemp(prefix="premia-test-ckpt-", dir="/tmp"))
    session.conf.set("spark.premia.results.dir", tempfile.mkdtemp(prefix="premia-results-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
