"""Check corpus queries that can be expressed in SQL against their DuckDB reference queries."""

from __future__ import annotations

import pytest

from daybook.llm import duckdb_sql, queries
from tests.support.compare import as_dicts, assert_same_rows, run_sql

REFERENCE_SQL = {
    queries.benchmark_contamination: duckdb_sql.CONTAMINATED_WORDS,
    queries.jaccard_components: duckdb_sql.SHINGLE_COMPONENTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        as_dicts(query(spark, sample_dir)), run_sql(REFERENCE_SQL[query], sample_dir)
    )
