"""Test that approximate results stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import expr

from daybook.operators.sketches import find_heavy_hitters, profile_columns
from daybook.plans.marts.duckdb_sql import SORTED_SECONDS_TO_CLOSE
from daybook.plans.marts.queries import approx_close_time_quantiles
from daybook.plans.quality import duckdb_sql, queries
from tests.support.compare import as_tuples, run_sql


def _collect_by_key(rows: list[dict]) -> dict[tuple, tuple]:
    values = [tuple(row.values()) for row in rows]
    return {row[:2]: row[2:] for row in values}


def _is_close(estimate: int, exact: int) -> bool:
    return (
        estimate == 0 if exact == 0 else abs(estimate - exact) <= max(2, 0.05 * exact)
    )


def test_column_profile(spark, data_dir):
    exact = _collect_by_key(run_sql(duckdb_sql.EXACT_COLUMN_PROFILE, data_dir))
    profile = as_tuples(queries.column_profile(spark, data_dir))
    assert {row[:2]: row[2:5] for row in profile} == {
        key: row[:3] for key, row in exact.items()
    }
    assert all(_is_close(row[5], exact[row[:2]][3]) for row in profile)


def test_profile_counts_empty_strings_and_code_points(spark):
    df = spark.range(200_000).selectExpr(
        "1 AS day",
        "id",
        "if(id = 0, '😀é', '') AS text",
        "cast(NULL AS string) AS nothing",
    )
    id_stats, null_stats, text_stats = as_tuples(
        profile_columns(df, "day").drop("day", "row_count")
    )
    assert (null_stats, text_stats) == (
        ("nothing", 200_000, None, 0),
        ("text", 0, 2, 2),
    )
    assert _is_close(id_stats[3], 200_000)


def test_distinct_counts(spark, data_dir):
    exact = _collect_by_key(run_sql(duckdb_sql.EXACT_DISTINCT_COUNTS, data_dir))
    estimates = as_tuples(queries.approx_distinct_counts(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(exact)
    assert all(all(map(_is_close, row[2:], exact[row[:2]])) for row in estimates)


def test_heavy_hitters(spark, data_dir):
    exact = _collect_by_key(run_sql(duckdb_sql.EXACT_KEY_COUNTS, data_dir))
    estimates = {
        row[:2]: row[2:]
        for row in as_tuples(queries.approx_heavy_keys(spark, data_dir))
    }
    assert set(estimates) >= {
        key for key, (row_count, total) in exact.items() if row_count >= 0.005 * total
    }
    for key, (estimate, reported_total) in estimates.items():
        row_count, total = exact[key]
        assert reported_total == total and row_count >= 0.004 * total
        assert abs(estimate - row_count) <= 0.001 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_col = expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 = 1 THEN -2 ELSE id END")
    estimates = as_tuples(
        find_heavy_hitters(
            spark.range(600_000), {"key": key_col.cast("string")}, 0.0045
        )
    )
    assert [row[1] for row in estimates] == ["-1", "-2"]
    assert abs(estimates[0][2] - 200_000) <= 600 and abs(estimates[1][2] - 4_000) <= 600


def test_close_time_quantiles(spark, data_dir):
    exact = _collect_by_key(run_sql(SORTED_SECONDS_TO_CLOSE, data_dir))
    estimates = as_tuples(approx_close_time_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*k, p) for k in sorted(exact) for p in (50, 90, 99)
    ]
    for month, is_pull_request, percentile, closed_count, seconds in estimates:
        (durations,) = exact[month, is_pull_request]
        ranks = range(
            bisect_left(durations, seconds) + 1, bisect_right(durations, seconds) + 1
        )
        assert closed_count == len(durations)
        assert any(
            abs(rank - closed_count * percentile / 100) <= closed_count / 100 + 1
            for rank in ranks
        )
