"""Extract model features as arrays of tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    dayofweek,
    floor,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
)

from daybook.plans.snapshots import nested


def words() -> Column:
    """Tokenize the full title and body into distinct lowercase words."""
    text = lower(concat_ws(" ", "title", "body"))
    return array_distinct(regexp_extract_all(text, lit(r"\p{L}[\p{L}\p{M}\p{N}]*"), 0))


def build_metadata_tokens() -> Column:
    """Build author, repository, creation weekday and text length tokens, skipping null values."""
    metadata = {
        "author": nested("user.id"),
        "account": nested("user.type"),
        "standing": col("author_association"),
        "repository": col("repository_url"),
        "weekday": dayofweek(col("created_at").cast("date")),
        "title_size": _log_length_bucket("title"),
        "body_size": _log_length_bucket("body"),
    }
    return array_compact(
        array(*(token(name, value) for name, value in metadata.items()))
    )


def token(name: str, value: Column) -> Column:
    """Build a `name=value` token, which cannot collide with a word token."""
    return concat(lit(f"{name}="), value.cast("string"))


def _log_length_bucket(column: str) -> Column:
    return floor(log2(coalesce(length(column), lit(0)) + 1))
