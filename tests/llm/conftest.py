"""Fixtures for the text operator tests."""

import pytest

from lotpulse.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from lotpulse.llm.vocabulary import tokenizer_path


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)
