import os

import pytest
from tokenizers import Tokenizer

from kinwatch.llm.vocabulary import BYTE_BPE_50K, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_50K))


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
