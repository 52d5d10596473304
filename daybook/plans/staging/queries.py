"""Staging queries that run against a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.operators.latest import Descending, latest_per_key
from daybook.plans.feeds import ISSUES
from daybook.plans.staging.current_state import CurrentIssues
from daybook.plans.staging.past_states import find_stale_rows, get_state_as_of
from daybook.records import DAY
from daybook.scratch import create_scratch_folder
from daybook.sources.tables import EVENTS, HISTORY
from daybook.stores.daily import collect_distinct_dates

REPORT_TIMES = (
    datetime(2026, 3, 6, 12),
    datetime(2026, 3, 9, 12),
    datetime(2026, 3, 10, 12),
)


def staging_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the `staging_issues` view: each issue's current, flattened state."""
    ISSUES.model.stage(HISTORY.read(spark, data_dir)).createOrReplaceTempView(
        ISSUES.view
    )
    return spark.table(ISSUES.view)


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each user and event type."""
    order_by = [Descending("ts", null_highest=True), Descending("event_id")]
    return latest_per_key(
        EVENTS.read(spark, data_dir), ["user_id", "event_type"], order_by
    )


def staging_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-state table by merging the history one day at a time."""
    history_df = HISTORY.read(spark, data_dir)
    current_issues = CurrentIssues(
        spark, create_scratch_folder(spark, "current-issues")
    )
    for day in collect_distinct_dates(history_df):
        current_issues.merge(history_df.filter(col(DAY) == day))
    return current_issues.read().drop("is_pull_request")


def staging_as_of(
    spark: SparkSession, data_dir: str, as_of_times: Sequence[datetime] = REPORT_TIMES
) -> DataFrame:
    """Return the point-in-time state of every issue at each of `as_of_times`."""
    return get_state_as_of(HISTORY.read(spark, data_dir), as_of_times)


def stale_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues whose history has a more recently updated row than the staged one."""
    return find_stale_rows(HISTORY.read(spark, data_dir))
