import os

import pytest

from factorloom.llm import pii
from factorloom.llm.tokenization import TOKENIZER_DIR


@pytest.fixture(scope="session")
def tokenizers():
    if TOKENIZER_DIR not in os.environ:
        pytest.skip(f"{TOKENIZER_DIR} does not name a folder of tokenizer files")


@pytest.fixture(scope="session", autouse=True)
def taggers_are_trained_once():
    """Cache taggers by their training examples, which is safe because training is deterministic."""
    cache, original_fit = {}, pii.fit_tagger

    def fit_with_cache(*examples):
        if (key := repr(examples)) not in cache:
            cache[key] = original_fit(*examples)
        return cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pii, "fit_tagger", fit_with_cache)
        yield
