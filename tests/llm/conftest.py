import pytest
from tokenizers import Tokenizer

from cuvee.llm.tokenizing import default_tokenizer


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes a full text to token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
