"""Sample document and reference tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from tests.support import read_rows
from watchtally.llm.tokens import get_vocabulary_path


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
