import os

import pytest


@pytest.fixture(scope="session")
def large_dir(sample_dir: str) -> str:
    return os.path.join(os.path.dirname(sample_dir), "sf0.1")
