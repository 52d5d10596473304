"""Exact audits of the issue history.

Window functions run over daily aggregates, so each window partition has at most one row per day,
regardless of how many rows a repository has.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    when,
)

from daybook.functions.times import utc_time_sql
from daybook.plans.snapshots import (
    is_closed,
    is_open,
    max_ingestion_date,
    extract_array_keys,
    nested,
    extract_nested_keys,
)
from daybook.records import DAY, LOADED_AT, Kind
from daybook.records.issue import REACTIONS

_REACTION_COUNT_FIELDS = [
    field.name
    for field in REACTIONS.fields
    if field.kind is Kind.LONG and field.name != "total_count"
]


def compute_daily_counts(history: DataFrame) -> DataFrame:
    """Count rows, issues, repositories and loads per day, with the change in row count."""
    previous_count = lag("row_count").over(Window.orderBy(DAY))
    return (
        history.groupBy(DAY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("issues"),
            count_distinct("repository_url").alias("repositories"),
            count_distinct(LOADED_AT).alias("loads"),
        )
        .withColumn("row_change", col("row_count") - previous_count)
    )


def compute_freshness(history: DataFrame) -> DataFrame:
    """Compute each repository's lag behind the latest ingestion date and count its missing days."""
    previous_date = lag(DAY).over(Window.partitionBy("repository_url").orderBy(DAY))
    return (
        history.filter("repository_url IS NOT NULL")
        .groupBy("repository_url", DAY)
        .count()
        .withColumn(
            "gap", coalesce(datediff(DAY, previous_date) - 1, lit(0)).cast("bigint")
        )
        .groupBy("repository_url")
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            count("*").alias("days_present"),
            F.sum("gap").alias("days_missing"),
            F.max("gap").alias("longest_gap"),
            datediff(max_ingestion_date(history), F.max(DAY))
            .cast("bigint")
            .alias("days_behind"),
            max_by("count", DAY).alias("last_rows"),
        )
    )


def count_inconsistencies(history: DataFrame) -> DataFrame:
    """Count the rows and issues that violate each cross-field consistency rule, per day."""
    reactions = extract_nested_keys("reactions", "total_count", *_REACTION_COUNT_FIELDS)
    parsed = history.withColumns(
        {"reactions": reactions, "assignee_id": nested("assignee.id")}
    )
    conditions = _build_inconsistency_conditions()
    flagged = parsed.select(
        DAY, "id", *(condition.alias(rule) for rule, condition in conditions.items())
    )
    # Null out the id of valid rows so that they aggregate to one row per day before the shuffle.
    failing_id = when(expr(" OR ".join(conditions)), col("id"))
    counts_per_issue = flagged.groupBy(DAY, failing_id.alias("id")).agg(
        *(count_if(rule).alias(rule) for rule in conditions)
    )
    totals_sql = ", ".join(
        f"named_struct('rule', '{rule}', 'failing_rows', sum({rule}),"
        f" 'failing_issues', count_if({rule} > 0 AND id IS NOT NULL))"
        for rule in conditions
    )
    return (
        counts_per_issue.groupBy(DAY)
        .agg(expr(f"array({totals_sql}) AS totals"))
        .select(DAY, inline("totals"))
    )


def reconcile_layers(
    landed: DataFrame, history: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compare landing and warehouse rows for each issue on each of `days`."""
    shared_columns = [DAY, "id", "title", "state", "comments"]
    landing_rows = landed.selectExpr(
        *shared_columns,
        "user.login",
        f"{utc_time_sql('updated_at')} AS updated_at",
        "true AS is_landed",
    )
    warehouse_rows = history.select(
        *shared_columns,
        nested("user.login").alias("login"),
        "updated_at",
        lit(False).alias("is_landed"),
    )
    status_sql = """
        CASE WHEN warehouse_rows = 0 THEN 'only_landed'
             WHEN landed_rows = 0 THEN 'only_warehouse'
             WHEN one_sided THEN 'content_differs'
             WHEN landed_rows <> warehouse_rows THEN 'count_differs'
             ELSE 'same' END
    """
    return (
        landing_rows.unionByName(warehouse_rows)
        .filter(col(DAY).isin(list(days)) & isnotnull("id"))
        .groupBy(*shared_columns, "login", "updated_at")
        .agg(
            expr("count_if(is_landed) AS landed"),
            expr("count_if(NOT is_landed) AS stored"),
        )
        .groupBy(DAY, "id")
        .agg(
            F.sum("landed").alias("landed_rows"),
            F.sum("stored").alias("warehouse_rows"),
            expr("bool_or(landed = 0 OR stored = 0) AS one_sided"),
        )
        .selectExpr(
            DAY, "id", "landed_rows", "warehouse_rows", f"{status_sql} AS status"
        )
    )


def _build_inconsistency_conditions() -> dict[str, Column]:
    # Cast to decimal, since the sum of eight 64-bit counts can overflow.
    reaction_counts = [
        col("reactions")[name].cast("decimal(20, 0)") for name in _REACTION_COUNT_FIELDS
    ]
    is_assignee_listed = (
        array_position(extract_array_keys("assignees", "id")["id"], col("assignee_id"))
        > 0
    )
    return {
        "closed_without_time": is_closed() & isnull("closed_at"),
        "open_with_time": is_open() & isnotnull("closed_at"),
        "closed_before_created": col("closed_at") < col("created_at"),
        "updated_after_load": col("updated_at") > col(LOADED_AT),
        "reaction_total": col("reactions.total_count")
        != reduce(operator.add, reaction_counts),
        "assignee_not_listed": isnotnull("assignee_id") & ~is_assignee_listed,
    }
