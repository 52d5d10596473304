"""Backlog metrics by repository, owner and milestone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    desc_nulls_last,
    grouping,
    inline,
    isnotnull,
    lag,
    lit,
    nullif,
    regexp_extract,
    row_number,
    struct,
    when,
)

from daybook.plans.snapshots import (
    current_rows,
    daily_rows,
    is_closed,
    is_open,
    is_pull_request,
    max_ingestion_date,
    nested,
    extract_nested_keys,
)
from daybook.records import DAY

_OWNER_REPO_PATTERN = r"/repos/([^/]+)/([^/]+)\z"


def compute_daily_backlog(history: DataFrame, stale_after_days: int = 90) -> DataFrame:
    """Count open, unassigned and stale items per repository and snapshot date."""
    stale_cutoff = date_sub(DAY, stale_after_days).cast("timestamp_ntz")
    total_open = col("open_issues") + col("open_pull_requests")
    snapshot_window = Window.partitionBy("repository_url").orderBy(DAY)
    return (
        daily_rows(history, "repository_url", "state", "assignee", is_pull_request())
        .filter("repository_url IS NOT NULL")
        .groupBy("repository_url", DAY)
        .agg(
            count_if(is_open() & ~col("is_pull_request")).alias("open_issues"),
            count_if(is_open() & col("is_pull_request")).alias("open_pull_requests"),
            count_if(is_open() & nested("assignee.id").isNull()).alias("unassigned"),
            count_if(is_open() & (col("updated_at") < stale_cutoff)).alias("stale"),
        )
        .withColumn("open_change", total_open - lag(total_open).over(snapshot_window))
    )


def build_issue_rollup(history: DataFrame) -> DataFrame:
    """Aggregate current issues at the repository, owner and grand total levels."""

    def extract_url_part(group: int) -> Column:
        return nullif(
            regexp_extract("repository_url", _OWNER_REPO_PATTERN, group), lit("")
        )

    # Pre-aggregate by author so fewer rows are replicated across the three rollup levels.
    author_totals = (
        current_rows(
            history, "repository_url", "state", "user", "comments", is_pull_request()
        )
        .groupBy(
            extract_url_part(1).alias("owner"),
            extract_url_part(2).alias("repo"),
            nested("user.id").alias("author"),
        )
        .agg(
            count("*").alias("items"),
            count_if(is_open()).alias("open_items"),
            count_if("is_pull_request").alias("pull_requests"),
            F.sum(coalesce("comments", lit(0))).alias("comments"),
        )
    )

    def sum_or_zero(measure: str) -> Column:
        return coalesce(F.sum(measure), lit(0)).alias(measure)

    measures = [
        *map(sum_or_zero, ("items", "open_items", "pull_requests")),
        count_distinct("author").alias("authors"),
        sum_or_zero("comments"),
    ]
    level = when(grouping("repo") == 1, "owner").otherwise("repository")
    grouped = author_totals.groupingSets(
        [["owner", "repo"], ["owner"]], "owner", "repo"
    )
    # Unlike ROLLUP, a global aggregate returns a grand total row even for empty input.
    grand_total = author_totals.agg(*measures).selectExpr(
        "'all' AS level", "NULL AS owner", "NULL AS repo", "*"
    )
    return grand_total.unionByName(grouped.agg(level.alias("level"), *measures))


def rank_issues_by_votes(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N open issues per repository by net votes (thumbs up minus thumbs down).

    Spark applies the per-repository limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy("repository_url").orderBy(
        desc("score"), desc_nulls_last("comments_count"), "issue_id"
    )
    columns = ("repository_url", "state", "title", "comments", "reactions")
    return (
        current_rows(history, *columns, is_pull_request())
        .filter(is_open() & ~col("is_pull_request") & isnotnull("repository_url"))
        .withColumn(
            "votes", extract_nested_keys("reactions", "thumbs_up", "thumbs_down")
        )
        .selectExpr(
            "repository_url",
            "id AS issue_id",
            "title",
            "coalesce(votes.thumbs_up, 0) - coalesce(votes.thumbs_down, 0) AS score",
            "comments AS comments_count",
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select(
            "repository_url", "rank", "issue_id", "title", "score", "comments_count"
        )
    )


def compute_milestone_progress(history: DataFrame) -> DataFrame:
    """Compute each milestone's progress and overdue status as of the latest ingestion date."""
    latest_milestone = F.max(struct(DAY, "issue_id", "title", "due_on"))
    is_past_due = col("newest.due_on") < max_ingestion_date(history).cast(
        "timestamp_ntz"
    )
    return (
        current_rows(history, "state", "milestone")
        .select(
            col("id").alias("issue_id"),
            DAY,
            "state",
            inline(array(extract_nested_keys("milestone", "id", "title", "due_on"))),
        )
        .filter("id IS NOT NULL")
        .groupBy(col("id").alias("milestone_id"))
        .agg(
            latest_milestone.alias("newest"),
            count("*").alias("items"),
            count_if(is_open()).alias("open_items"),
            count_if(is_closed()).alias("closed_items"),
        )
        .select(
            "milestone_id",
            "newest.title",
            "newest.due_on",
            "items",
            "open_items",
            "closed_items",
            (col("closed_items") / col("items")).alias("closed_share"),
            ((col("open_items") > 0) & is_past_due.eqNullSafe(True)).alias("overdue"),
        )
    )
