import os

import pytest


@pytest.fixture(autouse=True)
def tokenizers_are_there():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
