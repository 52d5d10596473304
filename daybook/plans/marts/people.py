"""User dimension, assignee workload and author retention cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    explode_outer,
    expr,
    inline,
    isnotnull,
    lit,
    months_between,
    size,
    struct,
    transform,
    when,
)

from daybook.functions.times import month_start
from daybook.plans.snapshots import (
    current_rows,
    is_open,
    is_pull_request,
    extract_array_keys,
    nested,
    extract_nested_keys,
)
from daybook.records import DAY


def accounts(history: DataFrame) -> DataFrame:
    """Return one row per account referenced anywhere in the history, with its latest login."""

    def tag_with_role(role: str, account: Column) -> Column:
        return struct(lit(role).alias("role"), account.alias("account"))

    keys = ("id", "login")
    account_roles = concat(
        array(
            tag_with_role("author", extract_nested_keys("user", *keys)),
            tag_with_role("assignee", extract_nested_keys("assignee", *keys)),
            tag_with_role("closer", extract_nested_keys("closed_by", *keys)),
            tag_with_role("planner", extract_nested_keys("milestone.creator", *keys)),
        ),
        transform(
            extract_array_keys("assignees", *keys),
            lambda account: tag_with_role("assignee", account),
        ),
    )
    # The grouping sets produce one row per (account, login) and one per (account, role, issue).
    account_activity = (
        history.select("id", DAY, inline(account_roles))
        .selectExpr("account.id AS user_id", "account.login", "role", "id", DAY)
        .filter("user_id IS NOT NULL")
        .groupingSets(
            [["user_id", "login"], ["user_id", "role", "id"]],
            "user_id",
            "login",
            "role",
            "id",
        )
        .agg(F.min(DAY).alias("first_seen"), F.max(DAY).alias("last_seen"))
    )
    latest_login = F.max(when(isnotnull("login"), struct("last_seen", "login")))[
        "login"
    ]

    def count_issues_for_role(role: str) -> Column:
        return count(when(col("role") == role, col("id")))

    return account_activity.groupBy("user_id").agg(
        latest_login.alias("login"),
        count("login").alias("logins"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count_issues_for_role("author").alias("authored"),
        count_issues_for_role("assignee").alias("assigned"),
        count_issues_for_role("closer").alias("closed"),
    )


def compute_assignee_workload(history: DataFrame) -> DataFrame:
    """Aggregate open items per assignee. `shared_load` splits each item evenly among assignees."""
    assignee_ids = array_append(
        extract_array_keys("assignees", "id")["id"], nested("assignee.id")
    )
    columns = ("state", "repository_url", "created_at", "assignee", "assignees")
    return (
        current_rows(history, *columns, is_pull_request())
        .filter(is_open())
        .select(
            "repository_url",
            "created_at",
            "is_pull_request",
            array_distinct(array_compact(assignee_ids)).alias("assignee_ids"),
        )
        .withColumn("sharers", size("assignee_ids"))
        .withColumn("assignee_id", explode_outer("assignee_ids"))
        .filter("assignee_id IS NOT NULL")
        .groupBy("assignee_id")
        .agg(
            expr("count_if(NOT is_pull_request) AS open_issues"),
            expr("count_if(is_pull_request) AS open_pull_requests"),
            count_distinct("repository_url").alias("repositories"),
            F.sum(1 / col("sharers")).alias("shared_load"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def build_author_cohorts(history: DataFrame) -> DataFrame:
    """Compute monthly author retention, with cohorts based on each author's first active month."""
    monthly_activity = (
        current_rows(history, "user", "created_at")
        .filter("created_at IS NOT NULL")
        .select(
            month_start(col("created_at")).alias("month"),
            inline(array(extract_nested_keys("user", "id", "type"))),
        )
        .filter("id IS NOT NULL AND NOT type <=> 'Bot'")
        .groupBy("id", "month")
        .count()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("id")))
    )
    months_since = months_between("month", "cohort_month").cast("int")
    # Every author is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_authors"), F.sum("count").alias("items"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_authors",
            "items",
            (col("active_authors") / cohort_size).alias("retention"),
        )
    )
