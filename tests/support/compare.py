"""Compare Spark results with DuckDB query results over the same data directory."""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def as_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    values = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: list[dict], expected: list[dict], json_columns: Sequence[str] = ()
) -> None:
    """Assert multiset equality, comparing floats approximately and `json_columns` as parsed JSON."""
    assert expected, "a comparison of no rows shows nothing"
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _normalize_and_sort(actual, json_columns),
        _normalize_and_sort(expected, json_columns),
    ):
        assert list(actual_row) == list(expected_row)
        assert actual_row == {
            name: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for name, value in expected_row.items()
        }


def _normalize_and_sort(rows: list[dict], json_columns: Sequence[str]) -> list[dict]:
    def canonicalize_json(text: str | None) -> str | None:
        return text and json.dumps(
            json.loads(text, parse_float=_number), sort_keys=True
        )

    def get_sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    rows = [
        row | {name: canonicalize_json(row[name]) for name in json_columns}
        for row in rows
    ]
    return sorted(rows, key=get_sort_key)


def _number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() else number
