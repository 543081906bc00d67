"""Reference tokenizer fixtures for computing expected token IDs."""

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tickwarden.llm.encoding import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer: Tokenizer) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text to token IDs in a single tokenizer call."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
