"""Tokenizer fixtures: the vocabulary passed to the operators and the reference tokenizer for expected ids."""

import os

import pytest
from tokenizers import Tokenizer

from ridelake.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
