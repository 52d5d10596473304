"""Fixtures for small document datasets."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.tables import DOCUMENTS
from tests.llm.support import create_df


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[Iterable], DataFrame]:
    """Return a DataFrame factory that takes (id, text) pairs, or plain texts numbered from 0."""

    def create_documents_df(rows: Iterable) -> DataFrame:
        pairs = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return create_df(spark, pairs, "doc_id bigint, text string")

    return create_documents_df


@pytest.fixture(scope="session")
def sample_texts(spark: SparkSession, sample_dir: str) -> dict[int, str]:
    return dict(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect())
