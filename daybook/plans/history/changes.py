"""Change detection over full daily snapshots.

Issues are first deduplicated to one row per day, which bounds each window by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
)

from daybook.operators.latest import Descending, latest_per_key
from daybook.operators.partitioning import lookup_join
from daybook.plans.snapshots import (
    LATEST_LOAD_ORDER,
    daily_rows,
    select_rows_with_id,
    label_names,
    max_ingestion_date,
    nested,
)
from daybook.records import DAY
from daybook.scratch import materialize


def versions(history_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table, merging consecutive issue snapshots with equal tracked values."""
    tracked_values = struct(
        "state",
        "title",
        "locked",
        nested("assignee.id").alias("assignee_id"),
        nested("milestone.id").alias("milestone_id"),
    )
    issue_window = Window.partitionBy("id")
    ordered_window = issue_window.orderBy(DAY)
    version_starts_df = (
        daily_rows(history_df, "state", "title", "locked", "assignee", "milestone")
        .select("id", DAY, tracked_values.alias("tracked"))
        .select(
            "*",
            lag("tracked").over(ordered_window).alias("previous"),
            row_number().over(ordered_window).alias("snapshot"),
            count("*").over(issue_window).alias("all_snapshots"),
        )
        .filter("NOT tracked <=> previous")
    )
    next_start = coalesce(
        lead("snapshot").over(ordered_window), col("all_snapshots") + 1
    )
    return version_starts_df.select(
        col("id").alias("issue_id"),
        row_number().over(ordered_window).alias("version"),
        "tracked.*",
        col(DAY).alias("valid_from"),
        lead(DAY).over(ordered_window).alias("valid_to"),
        (next_start - col("snapshot")).alias("snapshots"),
    )


def build_change_feed(history_df: DataFrame) -> DataFrame:
    """Return one row per field or label that differs from the issue's previous snapshot."""
    tracked_columns = {
        "state": col("state"),
        "title": col("title"),
        "comments": col("comments"),
        "assignee": nested("assignee.id"),
    }
    snapshot = struct(
        DAY,
        *(
            column.cast("string").alias(field)
            for field, column in tracked_columns.items()
        ),
        label_names(fold_case=False).alias("labels"),
    )
    field_changes_sql = ", ".join(
        _change_struct_sql(field, f"old.{field}", f"new.{field}")
        for field in tracked_columns
    )
    added_label_sql = _change_struct_sql("label", "NULL", "name")
    removed_label_sql = _change_struct_sql("label", "name", "NULL")
    changes_sql = f"""
        concat(
            array({field_changes_sql}),
            transform(array_except(new.labels, old.labels), name -> {added_label_sql}),
            transform(array_except(old.labels, new.labels), name -> {removed_label_sql})
        )
    """
    return (
        daily_rows(history_df, *tracked_columns, "labels")
        .select("id", DAY, snapshot.alias("new"))
        .withColumn("old", lag("new").over(Window.partitionBy("id").orderBy(DAY)))
        .filter("old IS NOT NULL")
        .selectExpr(
            "id AS issue_id",
            DAY,
            f"old.{DAY} AS previous_date",
            f"inline({changes_sql})",
        )
        .filter("NOT old_value <=> new_value")
    )


def find_missing_issues(history_df: DataFrame) -> DataFrame:
    """Return issues that no longer appear in their repository's later snapshots.

    Staging retains the last known state of these issues and never marks them as deleted.
    """
    latest_df = latest_per_key(
        select_rows_with_id(history_df, "repository_url", "state"),
        ["id"],
        [Descending(DAY), *LATEST_LOAD_ORDER],
    )
    is_stale = isnotnull("repository_url") & (col(DAY) < max_ingestion_date(history_df))
    candidates_df = materialize(
        latest_df.filter(is_stale).selectExpr(
            "id AS issue_id",
            "repository_url",
            "state AS last_state",
            f"{DAY} AS last_seen",
        )
    )
    snapshot_days_df = (
        history_df.select("repository_url", DAY)
        .distinct()
        .groupBy("repository_url")
        .agg(collect_list(DAY).alias("days"))
    )
    return (
        lookup_join(
            candidates_df, snapshot_days_df, ["repository_url"], split_by="issue_id"
        )
        .withColumn("missed", expr("filter(days, day -> day > last_seen)"))
        .filter("size(missed) > 0")
        .selectExpr(
            *candidates_df.columns,
            "array_min(missed) AS missing_since",
            "cast(size(missed) AS bigint) AS missed_snapshots",
        )
    )


def _change_struct_sql(field: str, old_sql: str, new_sql: str) -> str:
    return f"named_struct('field', '{field}', 'old_value', {old_sql}, 'new_value', {new_sql})"
