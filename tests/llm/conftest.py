"""Shared fixtures for the corpus tests."""

import os
from collections.abc import Callable, Iterator

import duckdb
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.made_up_corpus import DOCUMENTS_SCHEMA


@pytest.fixture
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory that builds a multi-partition ``documents`` table from (id, text) pairs."""

    def build_documents(records) -> DataFrame:
        rows = [
            (doc_id, text, "en", "web", text and len(text) or 0)
            for doc_id, text in records
        ]
        return table(DOCUMENTS_SCHEMA, *rows).repartition(3)

    return build_documents


@pytest.fixture(scope="session")
def sample_by_sql(sample_dir) -> Iterator[Callable[[str], list[tuple]]]:
    """Yield a function that runs a SQL query against the sample corpus in DuckDB."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        yield lambda query: conn.sql(query).fetchall()


@pytest.fixture(scope="session")
def library_tokenizer() -> Callable[[str], Tokenizer]:
    """Return a function that loads a tokenizer file with the ``tokenizers`` library."""
    return lambda filename: Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )
