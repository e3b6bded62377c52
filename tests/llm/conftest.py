from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.rows import write_parquet


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, conflicting column names."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a function that writes texts as a `documents` table with sequential IDs and returns its directory."""

    def write_documents(texts) -> str:
        rows = [(index, text, "aa", "web") for index, text in enumerate(texts)]
        write_parquet(
            tmp_path / "documents.parquet", rows, StructType.fromDDL(DOCUMENT_SCHEMA)
        )
        return str(tmp_path)

    return write_documents
