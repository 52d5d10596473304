"""Point-in-time queries and stale row detection for the staging layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, struct, when

from daybook.functions.times import time_literal
from daybook.operators.latest import latest_per_key, rank_value
from daybook.plans.snapshots import LATEST_LOAD_ORDER, select_rows_with_id, nested
from daybook.records import DAY, LOADED_AT


def get_state_as_of(
    history_df: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return the latest row per issue loaded at or before each of `as_of_times`, in one pass."""
    visible_df = (
        select_rows_with_id(history_df, "title", "state", "comments", "assignee")
        .filter(col(LOADED_AT) <= time_literal(max(as_of_times)))
        .withColumn("as_of", explode(array(*map(time_literal, as_of_times))))
        .filter(col(LOADED_AT) <= col("as_of"))
    )
    return latest_per_key(visible_df, ["as_of", "id"], LATEST_LOAD_ORDER).select(
        "as_of",
        col("id").alias("issue_id"),
        "title",
        "state",
        col("comments").alias("comments_count"),
        nested("assignee.login").alias("assignee_login"),
        "updated_at",
        DAY,
    )


def find_stale_rows(history_df: DataFrame) -> DataFrame:
    """Find issues whose staged row lacks the latest update, e.g. after reloading an old day."""
    staged = struct(rank_value(LATEST_LOAD_ORDER), "updated_at", DAY, "state")
    fresh = when(isnotnull("updated_at"), struct("updated_at", DAY, "state"))
    return (
        select_rows_with_id(history_df, "state")
        .groupBy("id")
        .agg(F.max(staged).alias("staged"), F.max(fresh).alias("fresh"))
        .filter(
            "fresh IS NOT NULL AND (staged.updated_at < fresh.updated_at) IS NOT FALSE"
        )
        .selectExpr(
            "id AS issue_id",
            f"staged.{DAY} AS staged_date",
            "staged.state AS staged_state",
            "staged.updated_at AS staged_updated_at",
            f"fresh.{DAY} AS fresh_date",
            "fresh.state AS fresh_state",
            "fresh.updated_at AS fresh_updated_at",
            "NOT staged.state <=> fresh.state AS state_differs",
        )
    )
