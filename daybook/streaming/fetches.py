"""Streaming jobs for API requests and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from daybook.functions.times import micros_between
from daybook.operators.validation import validate_pages, format_violations
from daybook.records import DAY, Record
from daybook.sources.protocol import is_throttled
from daybook.stores.batch_log import BatchLog
from daybook.stores.daily import DailyPartitionedTable

PAGE_LINEAGE = "response_id bigint, position int"
WINDOW_SCHEMA = (
    "window_start timestamp_ntz, requests bigint, throttled bigint, errors bigint,"
    " body_bytes bigint"
)
PROGRESS_SCHEMA = (
    f"response_id bigint, run_id bigint, owner string, repo string, {DAY} date, status_code int,"
    " elapsed_micros bigint"
)


def land_pages(
    responses: DataFrame,
    record: Record,
    landing: DailyPartitionedTable,
    quarantine_path: str,
) -> DataStreamWriter:
    """Land records from valid pages, partitioned by request date, and quarantine invalid pages.

    Args:
        landing: a landing table that includes the `PAGE_LINEAGE` columns.
    """
    pages_df = responses.filter("status_code = 200").withColumn(
        DAY, col("requested_at").cast("date")
    )
    rejected_struct = struct(
        *pages_df.columns, "is_array", format_violations().alias("violations")
    )
    validated_df = validate_pages(pages_df, "body", record).select(
        "response_id",
        DAY,
        "records",
        when(~col("valid"), rejected_struct).alias("rejected"),
    )
    quarantine = DailyPartitionedTable(
        landing.spark, quarantine_path, validated_df.select("rejected.*").schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            records_df = batch_df.selectExpr(
                "*", "posexplode(records) AS (position, record)"
            )
            landing.add_batch(
                records_df.select("response_id", "position", "record.*", DAY), batch_id
            )
            quarantine.add_batch(
                batch_df.filter("rejected IS NOT NULL").select("rejected.*"), batch_id
            )
        finally:
            batch_df.unpersist()

    return validated_df.writeStream.foreachBatch(write_batch)


def watch_traffic(
    responses: DataFrame,
    windows: BatchLog,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataStreamWriter:
    """Aggregate requests, throttling and errors by sliding window, writing the updated windows."""
    is_error = ~is_throttled() & expr("(status_code < 400) IS NOT TRUE")
    # Compute body sizes before each response is replicated across overlapping windows.
    metrics_df = responses.select(
        "requested_at",
        is_throttled().alias("throttled"),
        is_error.alias("failed"),
        coalesce(octet_length("body"), lit(0)).alias("bytes"),
    )
    totals_df = (
        metrics_df.groupBy(window("requested_at", length, slide))
        .agg(
            count("*").alias("requests"),
            count_if("throttled").alias("throttled"),
            count_if("failed").alias("errors"),
            F.sum("bytes").alias("body_bytes"),
        )
        .selectExpr(
            "window.start AS window_start",
            "requests",
            "throttled",
            "errors",
            "body_bytes",
        )
    )
    return totals_df.writeStream.outputMode("update").foreachBatch(windows.write)


def follow_runs(
    runs: DataFrame, responses: DataFrame, output_path: str, salts: int = 8
) -> DataStreamWriter:
    """Join runs to responses requested within 24 hours of their start, in any arrival order.

    Skew cannot be measured up front in a stream, so the join key is always salted: responses are
    spread over `salts` buckets and the small run row is replicated to each. Keep `salts` fixed
    across restarts.
    """
    salted_runs_df = runs.select(
        "run_id",
        "owner",
        "repo",
        "started_at",
        explode(sequence(lit(0), lit(salts - 1))).alias("salt"),
    )
    salted_responses_df = responses.select(
        "response_id",
        "run_id",
        "requested_at",
        "status_code",
        pmod(F.hash("response_id"), salts).alias("salt"),
    )
    joined_df = (
        salted_responses_df.join(salted_runs_df, ["run_id", "salt"])
        .filter(
            "requested_at >= started_at AND requested_at <= started_at + INTERVAL 24 HOURS"
        )
        .select(
            "response_id",
            "run_id",
            "owner",
            "repo",
            col("started_at").cast("date").alias(DAY),
            "status_code",
            micros_between(col("started_at"), col("requested_at")).alias(
                "elapsed_micros"
            ),
        )
    )
    return joined_df.writeStream.format("parquet").option("path", output_path)
