import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns
from twofold.llm.bpe import TokenizerFile, resolve_tokenizer_path


@pytest.fixture(scope="session")
def docs(frame):
    """Return a factory for ``(doc_id, text)`` DataFrames with extra columns that collide with operator column names."""
    return lambda rows: with_conflicting_columns(
        frame(list(rows), "doc_id bigint, text string")
    )


@pytest.fixture(scope="session")
def odd_docs(docs):
    return docs(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def byte_pairs(spark):
    return TokenizerFile.read(spark, resolve_tokenizer_path("byte_bpe_50k.json"))
