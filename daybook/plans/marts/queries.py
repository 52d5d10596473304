"""Entry points that run the mart queries against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.marts import backlog, flow, labels, people
from daybook.sources.tables import HISTORY
from daybook.stores.versioned import store_table


def user_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the user dimension, with each account's latest login, to `target` and return it."""
    return store_table(people.accounts(HISTORY.read(spark, data_dir)), target).read()


def assignee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignee's open workload across repositories."""
    return people.compute_assignee_workload(HISTORY.read(spark, data_dir))


def author_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of first-time authors."""
    return people.build_author_cohorts(HISTORY.read(spark, data_dir))


def issue_label_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between current issues and their labels."""
    return labels.build_label_bridge(HISTORY.read(spark, data_dir))


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring label pairs across repositories."""
    return labels.compute_label_cooccurrence(HISTORY.read(spark, data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, unassigned and stale item counts per repository and snapshot date."""
    return backlog.compute_daily_backlog(HISTORY.read(spark, data_dir))


def issue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current issue counts at the repository, owner and grand total levels."""
    return backlog.build_issue_rollup(HISTORY.read(spark, data_dir))


def top_reacted_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten open issues per repository by net votes."""
    return backlog.rank_issues_by_votes(HISTORY.read(spark, data_dir))


def milestone_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each milestone's progress and overdue status."""
    return backlog.compute_milestone_progress(HISTORY.read(spark, data_dir))


def weekly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of issues opened and closed per repository and week."""
    return flow.weekly_flow(HISTORY.read(spark, data_dir))


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-to-close statistics for issues and pull requests in each repository."""
    return flow.compute_time_to_close(HISTORY.read(spark, data_dir))


def approx_close_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate time-to-close percentiles for each month."""
    return flow.estimate_monthly_close_time_quantiles(HISTORY.read(spark, data_dir))


def pull_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull request outcomes by creation month and author association."""
    return flow.summarize_pull_request_outcomes(HISTORY.read(spark, data_dir))
