import pytest
from tokenizers import Tokenizer

from shelfledger.llm.queries import TRAINING_TOKENIZER
from shelfledger.llm.token_ids import resolve_tokenizer_path
from tests.helpers import stored_rows


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    return [
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    ]


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(tokenizer_path):
    """Return a reference encoder that tokenizes the full text with `tokenizers` and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
