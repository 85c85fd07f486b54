"""Reference tokenizer fixture for tests that check token IDs."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from cairnway.llm.queries import VOCABULARY


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text (or null) to token IDs directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
