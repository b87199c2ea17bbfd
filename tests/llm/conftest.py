"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from threadpulse.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="session")
def vocabulary(tokenizer_file):
    return Vocabulary(tokenizer_file)


@pytest.fixture(scope="session")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)
