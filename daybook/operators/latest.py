"""Deduplicate rows, keeping the latest per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct

from daybook.functions.sql_text import name_sql


@dataclass(frozen=True)
class Descending:
    """A sort key that orders rows by `column`, descending."""

    column: str
    null_highest: bool = False


Ranking = Sequence[Descending]


def latest_per_key(df: DataFrame, keys: Sequence[str], ranking: Ranking) -> DataFrame:
    """Return the top row per key according to `ranking`. Null is treated as a regular key.

    Spark keeps only the top row per key in each task before the shuffle, so even a hot key
    shuffles just one row per task. Remaining ties are broken by a hash of the row's content, which
    makes the result independent of input order and task retries. The hash reads every column, so
    select the ones you need first.
    """
    window_cols = {*keys, *(sort_key.column for sort_key in ranking)}
    other_cols = [name_sql(name) for name in df.columns if name not in window_cols]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in other_cols)
    rank = row_number_sql(
        keys, ranking, [f"xxhash64({hash_args})"] if other_cols else []
    )
    return df.selectExpr("*", f"{rank} AS _rank").filter("_rank = 1").drop("_rank")


def row_number_sql(
    keys: Sequence[str], ranking: Ranking, tie_breakers: Sequence[str]
) -> str:
    """Build SQL for the 1-based row number within each key."""
    sort_exprs = [
        f"{name_sql(sort_key.column)} DESC NULLS {'FIRST' if sort_key.null_highest else 'LAST'}"
        for sort_key in ranking
    ]
    return (
        f"row_number() OVER (PARTITION BY {', '.join(map(name_sql, keys))}"
        f" ORDER BY {', '.join([*sort_exprs, *tie_breakers])})"
    )


def rank_value(ranking: Ranking) -> Column:
    """Build a sortable struct that is greater for higher-ranked rows and equal for ties."""
    fields = []
    for sort_key in ranking:
        if sort_key.null_highest:
            fields.append(isnull(sort_key.column).alias(f"{sort_key.column}_is_null"))
        fields.append(col(sort_key.column))
    return struct(*fields)
