"""Fixtures that load the public vocabularies with both this library and the reference tokenizers library."""

import pytest
from tokenizers import Tokenizer

from seamline.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from seamline.llm.vocabulary import Vocabulary, tokenizer_file


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="session", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def either_vocabulary(request):
    path = tokenizer_file(request.param)
    return Vocabulary.load(path), Tokenizer.from_file(path)
