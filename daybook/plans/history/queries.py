"""Entry points that run the history jobs against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from daybook.plans.feeds import ISSUES, Layers
from daybook.plans.history import changes
from daybook.plans.history.erasure import erase_accounts, extract_account_ids
from daybook.plans.history.retention import expire_snapshots
from daybook.plans.snapshots import extract_array_keys, nested
from daybook.records import DAY
from daybook.sources.tables import HISTORY, LANDED
from daybook.stores.versioned import store_table

ACTIVE_SINCE = date(2026, 3, 10)

_ACCOUNT_COLUMNS = {
    "author_id": "user.id",
    "author_login": "user.login",
    "author_url": "user.url",
    "assignee_login": "assignee.login",
    "closed_by_login": "closed_by.login",
    "creator_login": "milestone.creator.login",
}


def issue_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each issue's versions and validity ranges to the table at `target` and return them."""
    return store_table(changes.versions(HISTORY.read(spark, data_dir)), target).read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and labels that changed between consecutive snapshots of each issue."""
    return changes.build_change_feed(HISTORY.read(spark, data_dir))


def vanished_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues that are missing from their repository's later snapshots."""
    return changes.find_missing_issues(HISTORY.read(spark, data_dir))


def history_retention(
    spark: SparkSession, data_dir: str, keep_days: int = 3
) -> DataFrame:
    """Return daily counts before and after expiring old snapshots from a copy of the history."""
    history_df = HISTORY.read(spark, data_dir)
    warehouse = Layers.temporary(spark, ISSUES, history_df).warehouse
    expire_snapshots(warehouse, ISSUES.model, keep_days)
    before_df = history_df.selectExpr(DAY, "true AS before")
    after_df = warehouse.read().selectExpr(DAY, "true AS after", "id")
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(DAY)
        .agg(
            count("before").alias("rows_before"),
            count("after").alias("rows_after"),
            count_distinct("id").alias("issues_after"),
        )
    )


def account_erasure(
    spark: SparkSession, data_dir: str, since: date = ACTIVE_SINCE
) -> DataFrame:
    """Erase accounts last seen before `since` and return the account columns of both layers."""
    layers = Layers.temporary(spark, ISSUES, HISTORY.read(spark, data_dir))
    landing = layers.landing
    warehouse = layers.warehouse
    landing.replace_days(LANDED.read(spark, data_dir))
    landing_df, warehouse_df = (
        layer.read().select(
            DAY, explode(extract_account_ids(layer.schema)).alias("account_id")
        )
        for layer in (landing, warehouse)
    )
    last_seen_df = (
        landing_df.union(warehouse_df).groupBy("account_id").agg(F.max(DAY).alias(DAY))
    )
    erase_accounts(last_seen_df.filter(col(DAY) < since), landing, warehouse)

    landing_df = landing.read().select(
        lit("landing").alias("layer"),
        DAY,
        "id",
        *(col(path).alias(name) for name, path in _ACCOUNT_COLUMNS.items()),
        coalesce("assignees.login", array()).alias("assignee_logins"),
    )
    account_columns = [
        *map(nested, _ACCOUNT_COLUMNS.values()),
        extract_array_keys("assignees", "login")["login"],
    ]
    return landing_df.union(
        warehouse.read().select(lit("warehouse"), DAY, "id", *account_columns)
    )
