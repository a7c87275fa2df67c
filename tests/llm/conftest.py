"""The folder of a larger table set for measures that need many rows."""

import os

import pytest


@pytest.fixture(scope="session")
def sf01():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")
