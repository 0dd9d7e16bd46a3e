import os
import tempfile

import pytest

from shoplens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shoplens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; tests need it named explicitly.
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf* table folders")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shoplens-test-")
