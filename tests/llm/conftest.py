import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers import the operators too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    from premia.session import local_session

    return local_session(cores=4, shuffle_partitions=4, checkpoints=tempfile.mkdtemp(prefix="premia-test-ckpt-", dir="/tmp"))


@pytest.fixture
def documents(spark):
    """Make a documents table from texts (ids from 0) or (id, text) pairs.

    It has extra columns named like the operators' own.
    """

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        schema = "doc_id long, text string, lang string, source string, n_chars long, n_words string, size string, label string"
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y", "z") for i, t in rows], schema)

    return make
