"""Tokenizer fixtures shared by several test modules."""

import os

import pytest
import sentencepiece

from flatmart.llm.corpus import TOKENIZER_FILE, load_default_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)
