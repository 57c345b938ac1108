import pytest
from tokenizers import Tokenizer

from quotemill.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets a whole text's token IDs from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
