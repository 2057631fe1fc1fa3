import os

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def sf_large() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
