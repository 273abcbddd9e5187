import random

import pyarrow.parquet as pq
import pytest
import tiktoken

from cartilha.llm.byte_pairs import Vocabulary
from cartilha.llm.queries import VOCABULARY
from tests.llm.corpus import SCHEMA, TextGenerator


@pytest.fixture
def docs(spark):
    """Return a factory that builds a multi-partition DataFrame from (id, text[, source]) rows."""

    def build_docs(rows):
        rows = [(*row, "web")[:3] for row in rows]
        records = [
            (doc_id, text, "en", source, None if text is None else len(text))
            for doc_id, text, source in rows
        ]
        return spark.createDataFrame(records, SCHEMA).coalesce(3)

    return build_docs


@pytest.fixture
def prose() -> TextGenerator:
    return TextGenerator(random.Random(7))


@pytest.fixture(scope="session")
def texts(medium_dir) -> dict[int, str]:
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(VOCABULARY)


@pytest.fixture(scope="session")
def library_encoding(vocabulary) -> tiktoken.Encoding:
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "check", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
