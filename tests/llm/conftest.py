from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def tables_medium() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
