"""Throughput and time-to-close metrics for issues and pull requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from daybook.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    month_start,
    week_start,
)
from daybook.operators.ordering import exact_distribution
from daybook.plans.snapshots import (
    current_rows,
    has_valid_close_time,
    is_closed,
    is_open,
    is_pull_request,
    nested,
)

_LIFECYCLE_COLUMNS = ("state", "created_at", "closed_at")
# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def weekly_flow(history: DataFrame) -> DataFrame:
    """Count issues opened and closed per repository and week, with the running backlog.

    Pull requests are excluded.
    """

    def build_event(timestamp_column: str, is_open_event: bool) -> Column:
        return struct(
            week_start(col(timestamp_column)).alias("week_start"),
            lit(is_open_event).alias("opens"),
        )

    events = array(
        build_event("created_at", is_open_event=True),
        when(has_valid_close_time(), build_event("closed_at", is_open_event=False)),
    )
    cumulative_window = Window.partitionBy("repository_url").orderBy("week_start")
    return (
        current_rows(history, "repository_url", *_LIFECYCLE_COLUMNS, is_pull_request())
        .filter(
            "NOT is_pull_request AND repository_url IS NOT NULL AND created_at IS NOT NULL"
        )
        .select("repository_url", inline(events))
        .filter("week_start IS NOT NULL")
        .groupBy("repository_url", "week_start")
        .agg(expr("count_if(opens) AS opened"), expr("count_if(NOT opens) AS closed"))
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def compute_time_to_close(history: DataFrame) -> DataFrame:
    """Compute exact hours-to-close statistics by repository and type (issue or pull request)."""
    group_keys = ["repository_url", "is_pull_request"]
    duration_stats = exact_distribution(
        _compute_close_durations(history, "repository_url"),
        group_keys,
        "micros",
        {"median": 0.5, "p90": 0.9},
        block_width=MICROS_PER_HOUR,
    )
    hour_columns = [
        (col(name) / MICROS_PER_HOUR).alias(f"{name}_hours")
        for name in ("mean", "median", "p90", "max")
    ]
    return duration_stats.select(
        *group_keys, col("count").alias("closed"), *hour_columns
    )


def estimate_monthly_close_time_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate time-to-close percentiles in seconds by month closed, across all repositories."""
    seconds = expr(f"micros div {MICROS_PER_SECOND}")
    probabilities = [percentile / 100 for percentile in percentiles]
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        _compute_close_durations(history)
        .groupBy(month_start(col("closed_at")).alias("month"), "is_pull_request")
        .agg(
            count("*").alias("closed"),
            percentile_approx(seconds, probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", explode(percentile_map).alias("percent", "seconds"))
        .select("month", "is_pull_request", "percent", "closed", "seconds")
    )


def summarize_pull_request_outcomes(history: DataFrame) -> DataFrame:
    """Aggregate pull request outcomes by creation month and author association."""
    is_merged = isnotnull("merged_at")
    hours_to_merge = (
        micros_between(col("created_at"), col("merged_at")) / MICROS_PER_HOUR
    )
    return (
        current_rows(
            history,
            "pull_request",
            "created_at",
            "author_association",
            "state",
            "draft",
        )
        .filter(is_pull_request() & isnotnull("created_at"))
        .withColumn("merged_at", nested("pull_request.merged_at"))
        .groupBy(month_start(col("created_at")).alias("month"), "author_association")
        .agg(
            count("*").alias("total"),
            count_if(is_merged).alias("merged"),
            count_if(~is_merged & is_closed()).alias("rejected"),
            count_if(~is_merged & is_open()).alias("still_open"),
            count_if(~is_merged & is_open() & col("draft")).alias("drafts"),
            try_divide(count_if(is_merged), count_if(is_merged | is_closed())).alias(
                "merge_rate"
            ),
            avg(when(hours_to_merge >= 0, hours_to_merge)).alias("mean_merge_hours"),
        )
    )


def _compute_close_durations(history: DataFrame, *columns: str) -> DataFrame:
    """Return current closed rows with `is_pull_request` and the time to close in `micros`."""
    return (
        current_rows(history, *columns, *_LIFECYCLE_COLUMNS, is_pull_request())
        .filter(has_valid_close_time())
        .withColumn("micros", micros_between(col("created_at"), col("closed_at")))
    )
