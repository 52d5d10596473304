"""Tests that the declared schemas match those of the sample tables."""

from __future__ import annotations

import pytest

from daybook.records import ISSUE
from daybook.sources.tables import EVENTS, HISTORY, LANDED, PAYLOADS, RESPONSES, RUNS


@pytest.mark.parametrize(
    "table",
    [RUNS, RESPONSES, PAYLOADS, LANDED, HISTORY, EVENTS],
    ids=lambda table: table.name,
)
def test_declared_schema_matches_parquet_schema(spark, sample_dir, table):
    stored_df = spark.read.parquet(f"{sample_dir}/{table.name}.parquet")
    assert table.read(spark, sample_dir).dtypes == stored_df.dtypes


def test_issue_schema_has_documented_field_counts():
    assert (
        len(ISSUE.fields) == 36 and sum(field.required for field in ISSUE.fields) == 22
    )
    assert len(ISSUE.warehouse_schema) == 38
