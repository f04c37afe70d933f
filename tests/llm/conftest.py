"""Shared fixtures for the corpus tests. ``TOKENIZER_DIR`` points to the vocabulary directory."""

import pyarrow.parquet as pq
import pytest

from orderloom.llm import queries
from orderloom.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def byte_pairs() -> str:
    return vocabulary_path(queries.BYTE_PAIR_VOCABULARY)
