"""Detect real or apparent gaps in snapshots, and rows that cause a daily load to fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from daybook.functions.sql_text import name_sql, string_sql
from daybook.functions.times import utc_time_sql
from daybook.plans.snapshots import current_rows, daily_rows
from daybook.records import DAY, Kind, Record

_NUMBERS_PER_BLOCK = 1_000


def find_number_gaps(history: DataFrame) -> DataFrame:
    """Find the ranges of issue numbers that are missing from each repository's history.

    Issue numbers are consecutive from 1, so a gap means that an issue was deleted or never fetched.
    Numbers are sorted within fixed-size blocks, and only block boundaries are sorted per repository.
    """
    numbers = (
        current_rows(history, "repository_url", "number")
        .filter("repository_url IS NOT NULL AND number >= 1")
        .selectExpr(
            "repository_url", "number", f"number div {_NUMBERS_PER_BLOCK} AS block"
        )
        .distinct()
    )
    block_window = Window.partitionBy("repository_url", "block").orderBy("number")
    within_block_pairs = numbers.withColumn(
        "before", lag("number").over(block_window)
    ).drop("block")
    repository_window = Window.partitionBy("repository_url").orderBy("block")
    cross_block_pairs = (
        numbers.groupBy("repository_url", "block")
        .agg(F.min("number").alias("first"), F.max("number").alias("last"))
        .select(
            "repository_url", "first", lag("last", default=0).over(repository_window)
        )
    )
    return (
        within_block_pairs.union(cross_block_pairs)
        .filter("number - before > 1")
        .selectExpr(
            "repository_url",
            "before + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - before - 1 AS missing",
        )
    )


def find_repository_moves(history: DataFrame) -> DataFrame:
    """Count the issues that changed repository between snapshots, per old and new URL.

    After a rename, the old URL looks like a stale feed and the new URL like one that started late.
    """
    previous_url = lag("repository_url").over(Window.partitionBy("id").orderBy(DAY))
    return (
        daily_rows(history, "repository_url")
        .filter("repository_url IS NOT NULL")
        .select(
            previous_url.alias("old_url"), col("repository_url").alias("new_url"), DAY
        )
        .filter("old_url <> new_url")
        .groupBy("old_url", "new_url")
        .agg(F.min(DAY).alias("first_seen"), count("*").alias("moves"))
    )


def find_invalid_timestamps(
    landed: DataFrame, record: Record, context_columns: list[str]
) -> DataFrame:
    """Return `column_name` and `value` for each invalid landed timestamp that fails a daily load."""
    map_entries_sql = ", ".join(
        f"{string_sql(field.name)}, {name_sql(field.name)}"
        for field in record.fields
        if field.kind is Kind.TIMESTAMP
    )
    return landed.selectExpr(
        DAY,
        *context_columns,
        f"explode(map({map_entries_sql})) AS (column_name, value)",
    ).filter(f"value IS NOT NULL AND {utc_time_sql('value')} IS NULL")
