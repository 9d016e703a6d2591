"""Shared fixtures for the corpus operator tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    """The directory of public vocabulary files. Skips dependent tests if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    return os.environ["TOKENIZER_DIR"]
