import pytest
from tokenizers import Tokenizer

from ebbwatch.llm.queries import tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
