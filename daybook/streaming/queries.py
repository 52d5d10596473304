"""Queries that replay the tables in a data directory through the streaming jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.partitioning import rebalance_scan
from daybook.plans.feeds import ISSUES
from daybook.plans.snapshots import RANKING_COLUMNS
from daybook.plans.staging.current_state import SOURCE_COLUMNS, CurrentIssues
from daybook.records import DAY, ISSUE
from daybook.scratch import create_scratch_folder
from daybook.sources.tables import HISTORY, PAYLOADS, RESPONSES, RUNS
from daybook.stores.batch_log import BatchLog
from daybook.stores.daily import landing_layer
from daybook.streaming import fetches, issues
from daybook.streaming.runner import replay


def stream_pages_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest a stream of pages, then return the landed records."""
    root = create_scratch_folder(spark, "landing")
    landing = landing_layer(spark, root, ISSUES.source, ISSUE, fetches.PAGE_LINEAGE)
    replay(
        [rebalance_scan(RESPONSES.read(spark, data_dir), "response_id")],
        lambda responses: fetches.land_pages(
            responses, ISSUE, landing, f"{root}/quarantine"
        ),
    )
    return landing.read().select(
        "response_id",
        "position",
        DAY,
        "id",
        "state",
        "comments",
        "reactions.thumbs_up",
        "updated_at",
    )


def stream_throttle_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, throttling and errors in one-hour windows sliding every 15 minutes."""
    windows = BatchLog(
        spark, create_scratch_folder(spark, "traffic"), fetches.WINDOW_SCHEMA
    )
    replay(
        [RESPONSES.read(spark, data_dir)],
        partial(fetches.watch_traffic, windows=windows),
    )
    return windows.latest(["window_start"])


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match responses to their runs with a stream-stream join."""
    output_path = create_scratch_folder(spark, "run-progress")
    response_metadata_df = RESPONSES.read(spark, data_dir).drop("body")
    replay(
        [RUNS.read(spark, data_dir), response_metadata_df],
        partial(fetches.follow_runs, output_path=output_path),
    )
    return spark.read.schema(fetches.PROGRESS_SCHEMA).parquet(output_path)


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of history rows and return the resulting current-state table."""
    current = CurrentIssues(spark, create_scratch_folder(spark, "current-issues"))
    history_df = HISTORY.read(spark, data_dir).select(*RANKING_COLUMNS, *SOURCE_COLUMNS)
    replay([history_df], partial(issues.upsert_current_issues, current=current))
    return current.read().drop("writes")


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct issue version with the ID of the first payload that contained it."""
    output_path = create_scratch_folder(spark, "versions")
    payloads_df = rebalance_scan(PAYLOADS.read(spark, data_dir), "payload_id")
    replay([payloads_df], partial(issues.pass_new_versions, output_path=output_path))
    return spark.read.schema(issues.VERSION_SCHEMA).parquet(output_path)


def stream_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close and reopen counts per issue from snapshots that may arrive out of order."""
    root = create_scratch_folder(spark, "transitions")
    observation_log = BatchLog(spark, f"{root}/observations", issues.OBSERVATION_SCHEMA)
    transition_log = BatchLog(spark, f"{root}/changes", issues.TRANSITION_SCHEMA)
    history_df = HISTORY.read(spark, data_dir).select("id", "updated_at", "state")
    replay(
        [history_df],
        partial(issues.track_transitions, seen=observation_log, changes=transition_log),
    )
    return transition_log.latest(["issue_id"])
