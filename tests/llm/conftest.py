import pytest

from tallyhouse.llm.tokens import load_tokenizer


@pytest.fixture
def tokenizer():
    return load_tokenizer()
