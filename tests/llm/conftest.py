import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
