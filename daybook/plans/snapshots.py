"""Issue history views and column expressions shared by all reports."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    expr,
    isnotnull,
    sort_array,
    transform,
    translate,
)

from daybook.functions.json_columns import parse_json_array, json_keys
from daybook.operators.forms import require_columns
from daybook.operators.latest import Descending, latest_per_key
from daybook.records import DAY, ISSUE, LOADED_AT

# "Latest" means most recently loaded, so rows from a reloaded older day take precedence.
LATEST_LOAD_ORDER = (
    Descending(LOADED_AT, null_highest=True),
    Descending(DAY),
    Descending("updated_at"),
)
RANKING_COLUMNS = ("id", *(sort_key.column for sort_key in LATEST_LOAD_ORDER))


def select_rows_with_id(history: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `RANKING_COLUMNS` and `columns` from the rows with a non-null id."""
    require_columns(history, [column for column in columns if isinstance(column, str)])
    return history.filter("id IS NOT NULL").select(*RANKING_COLUMNS, *columns)


def current_rows(history: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the latest row for each issue."""
    return latest_per_key(
        select_rows_with_id(history, *columns), ["id"], LATEST_LOAD_ORDER
    )


def daily_rows(history: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the latest row for each issue and ingestion date."""
    return latest_per_key(
        select_rows_with_id(history, *columns), ["id", DAY], LATEST_LOAD_ORDER
    )


def max_ingestion_date(history: DataFrame) -> Column:
    """Return the table's latest ingestion date as a scalar subquery."""
    return history.select(F.max(DAY)).scalar()


def nested(path: str) -> Column:
    """Extract one field of a JSON column, such as `user.id`, using its type in the issue schema."""
    parent, _, key = path.rpartition(".")
    return extract_nested_keys(parent, key)[key]


def extract_nested_keys(path: str, *keys: str) -> Column:
    """Extract `keys` as a struct from a nested record, such as `user` or `milestone.creator`."""
    record = ISSUE
    for name in path.split("."):
        record = record[name].record
    return json_keys(path, record, keys)


def extract_array_keys(column: str, *keys: str) -> Column:
    """Parse a JSON array column into an array of structs containing `keys`."""
    return parse_json_array(column, ISSUE[column].record, keys)


def label_names(*, fold_case: bool) -> Column:
    """Return a row's sorted, distinct label names. `fold_case` lowercases only ASCII letters."""
    names = array_compact(extract_array_keys("labels", "name")["name"])
    if fold_case:
        names = transform(
            names,
            lambda name: translate(
                name, string.ascii_uppercase, string.ascii_lowercase
            ),
        )
    return sort_array(array_distinct(names))


def is_pull_request() -> Column:
    """Flag pull requests. Pass this to `current_rows` to shuffle the flag instead of the raw JSON."""
    return isnotnull("pull_request").alias("is_pull_request")


def is_open() -> Column:
    return expr("state <=> 'open'")


def is_closed() -> Column:
    return expr("state <=> 'closed'")


def has_valid_close_time() -> Column:
    """Check that a row is closed and has a non-null `closed_at` at or after `created_at`."""
    return expr("(state = 'closed' AND closed_at >= created_at) IS TRUE")
