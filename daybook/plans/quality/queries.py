"""Queries that run the data quality checks and audits on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from daybook.operators import checks, sketches
from daybook.plans.feeds import ISSUES
from daybook.plans.quality import audits, completeness, drift
from daybook.plans.snapshots import nested
from daybook.records import DAY, ISSUE, STATES
from daybook.sources.tables import HISTORY, LANDED, POLL_RESPONSES, POLL_RUNS
from daybook.stores.daily import collect_distinct_dates
from daybook.stores.versioned import store_table

# Given the sketch's 0.05% error, this finds all keys with at least 0.5% of rows and none below 0.4%.
HEAVY_KEY_SHARE = 0.0045


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the history table and the staging model."""
    history = HISTORY.read(spark, data_dir)
    staging_model = ISSUES.model.only(
        *(check.column for check in ISSUES.staging_checks)
    )
    return ISSUES.check(history, staging_model.stage(history))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the ingestion date and required columns of the history table."""
    required_columns = [field.name for field in ISSUE.fields if field.required]
    return checks.find_null_cells(
        HISTORY.read(spark, data_dir), [DAY, *required_columns], ["id", "url", DAY]
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues with multiple rows on the same day and count their distinct versions."""
    version_count = count_distinct("updated_at").alias("versions")
    return checks.find_duplicate_keys(
        HISTORY.read(spark, data_dir), ["id", DAY], version_count
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states other than open and closed, with their first and last ingestion dates."""
    date_bounds = F.min(DAY).alias("first_date"), F.max(DAY).alias("last_date")
    return checks.find_unexpected_values(
        HISTORY.read(spark, data_dir), "state", STATES, *date_bounds
    )


def partition_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily partition's row count with that of the previous partition."""
    return audits.compute_daily_counts(HISTORY.read(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each repository's snapshot lag and number of missing days."""
    return audits.compute_freshness(HISTORY.read(spark, data_dir))


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cross-field inconsistencies per day."""
    return audits.count_inconsistencies(HISTORY.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare landing and warehouse rows per issue to show what loading the landed days would change."""
    landed = LANDED.read(spark, data_dir)
    return audits.reconcile_layers(
        landed, HISTORY.read(spark, data_dir), collect_distinct_dates(landed)
    )


def issue_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of issue numbers that are missing from each repository."""
    return completeness.find_number_gaps(HISTORY.read(spark, data_dir))


def repository_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repository renames and issue transfers from changes in an issue's repository URL."""
    return completeness.find_repository_moves(HISTORY.read(spark, data_dir))


def unreadable_landed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable landed timestamps that cause a daily load to fail."""
    return completeness.find_invalid_timestamps(
        LANDED.read(spark, data_dir), ISSUE, ["id", "url"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column per day to detect fields that become null, constant or oversized."""
    return sketches.profile_columns(HISTORY.read(spark, data_dir), by=DAY)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct counts of issues, authors and repositories.

    The underlying daily sketches are written to the table at `target`.
    """
    measures = {
        "issues": col("id"),
        "authors": nested("user.id"),
        "repositories": col("repository_url"),
    }
    daily_sketches = sketches.build_distinct_sketches(
        HISTORY.read(spark, data_dir), DAY, measures
    )
    stored_sketches = store_table(daily_sketches, target).read()
    return sketches.estimate_running_distinct_counts(
        stored_sketches, DAY
    ).withColumnsRenamed(
        {"estimate": "day_estimate", "running_estimate": "to_date_estimate"}
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate heavy hitters among the history's repositories and authors."""
    dimensions = {
        "repository": col("repository_url"),
        "author": nested("user.id").cast("string"),
    }
    return sketches.find_heavy_hitters(
        HISTORY.read(spark, data_dir), dimensions, HEAVY_KEY_SHARE
    )
