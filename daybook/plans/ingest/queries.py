"""Ingestion entry points for a data directory. Each writes temporary layers and reads them back."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.partitioning import rebalance_scan
from daybook.plans.feeds import ISSUES, PRODUCT_EVENTS, Layers
from daybook.plans.ingest.tasks import DailyTasks
from daybook.records import DAY, ISSUE, LOADED_AT
from daybook.scratch import materialize
from daybook.sources.tables import EVENTS, HISTORY, LANDED, PAYLOADS, RESPONSES, RUNS
from daybook.stores.daily import collect_distinct_dates
from daybook.stores.jdbc import Database
from daybook.stores.versioned import store_table

# Use a fixed load timestamp to keep results deterministic.
LOAD_TIME = datetime(2026, 3, 16)
DATABASE_TABLE = f"raw.{ISSUES.table}"

ISSUE_SUMMARY = (
    "issue_id",
    "issue_number",
    "title",
    "state",
    "is_pull_request",
    "comments_count",
    "author_login",
    "milestone_title",
    "updated_at",
    "closed_at",
    DAY,
    LOADED_AT,
)


def landing_day_scan(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Read one daily landing partition (the latest by default) without scanning the others."""
    landing = Layers.temporary(spark, ISSUES).landing
    landing.replace_days(LANDED.read(spark, data_dir))
    return landing.read([day] if day else landing.days()[-1:]).selectExpr(
        DAY,
        "id",
        "repository_url",
        "number",
        "state",
        "updated_at",
        "user.login AS author_login",
        "milestone.title AS milestone_title",
        "array_size(labels) AS label_count",
        "reactions.thumbs_up",
    )


def daily_task_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fetch, land, load and stage as separate tasks for each day and return the task ledger."""
    runs = RUNS.read(spark, data_dir)
    tasks = DailyTasks(
        Layers.temporary(spark, ISSUES, HISTORY.read(spark, data_dir)), LOAD_TIME
    )
    for day in collect_distinct_dates(runs, "started_at"):
        tasks.run_day(day, runs, RESPONSES.read(spark, data_dir))
    return tasks.ledger.read()
