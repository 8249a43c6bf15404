import pytest
from tokenizers import Tokenizer

from rooftree.llm.byte_bpe import BytePairCodec
from rooftree.llm.queries import TOKENIZER_FILE, vocabulary_path


@pytest.fixture(scope="session")
def codec(spark):
    return BytePairCodec.from_tokenizer_file(spark, vocabulary_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder based on `tokenizers`, a library the operators do not use."""
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
