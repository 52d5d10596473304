"""Data quality checks. A check passes when it finds no violations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from daybook.functions.sql_text import name_sql, string_sql
from daybook.operators.forms import require_columns


@dataclass(frozen=True)
class Check(ABC):
    """A single-column rule, structured so that multiple rules can share one aggregation."""

    rule: ClassVar[str]
    column: str

    @abstractmethod
    def suspects(self) -> Column:
        """Return a predicate selecting the rows whose values are counted as candidate failures."""

    @abstractmethod
    def failures(self, row_count: Column) -> Column:
        """Return the number of failures for a candidate value that occurs `row_count` times."""


class NotNull(Check):
    """Fails once per row with a null."""

    rule = "not_null"

    def suspects(self) -> Column:
        return isnull(self.column)

    def failures(self, row_count: Column) -> Column:
        return row_count


class Unique(Check):
    """Fails once per non-null value that occurs more than once."""

    rule = "unique"

    def suspects(self) -> Column:
        return isnotnull(self.column)

    def failures(self, row_count: Column) -> Column:
        return (row_count > 1).cast("bigint")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails once per distinct value outside `values`. Null passes."""

    rule = "accepted_values"
    values: Sequence[str]

    def suspects(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def failures(self, row_count: Column) -> Column:
        return lit(1)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in one pass and return `(column_name, rule, failures, passed)` for each."""
    require_columns(df, [check.column for check in checks])
    candidates, totals = [], []
    for check_index, check in enumerate(checks):
        value = col(check.column).cast("string")
        candidate = struct(lit(check_index).alias("check"), value.alias("value"))
        candidates.append(when(check.suspects(), candidate))
        failures = F.sum(
            when(col("check") == check_index, check.failures(col("count")))
        )
        totals.append(
            struct(
                lit(check.column).alias("column_name"),
                lit(check.rule).alias("rule"),
                coalesce(failures, lit(0)).alias("failures"),
            )
        )
    return (
        df.select(inline(array(*candidates)))
        .filter(isnotnull("check"))
        .groupBy("check", "value")
        .count()
        .agg(array(*totals).alias("totals"))
        .select(inline("totals"))
        .withColumn("passed", col("failures") == 0)
    )


def find_null_cells(
    df: DataFrame, columns: Sequence[str], context: Sequence[str]
) -> DataFrame:
    """Return one row per null in `columns`, with its `column_name` and the `context` columns."""
    require_columns(df, list(columns))
    is_null = {column: f"{name_sql(column)} IS NULL" for column in columns}
    names = ", ".join(
        f"if({cond}, {string_sql(name)}, NULL)" for name, cond in is_null.items()
    )
    # Predicate pushdown lets Parquet skip row groups whose statistics show no nulls.
    return df.filter(" OR ".join(is_null.values())).selectExpr(
        f"explode(array_compact(array({names}))) AS column_name",
        *map(name_sql, context),
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with `row_count` and `extra_aggs`, ignoring keys that contain nulls."""
    return (
        df.filter(" AND ".join(f"{name_sql(key)} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"), *extra_aggs)
        .filter("row_count > 1")
    )


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return non-null values outside `accepted_values`, with `row_count` and `extra_aggs`."""
    return (
        df.filter(AcceptedValues(column, accepted_values).suspects())
        .groupBy(column)
        .agg(count("*").alias("row_count"), *extra_aggs)
    )
