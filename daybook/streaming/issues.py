"""Streaming jobs for issue payloads and snapshots."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lag
from pyspark.sql.streaming import DataStreamWriter

from daybook.functions.times import utc_time_sql
from daybook.operators.partitioning import lookup_join, key_range_filter
from daybook.operators.validation import validate_records
from daybook.plans.staging.current_state import CurrentIssues
from daybook.records import ISSUE, STATES
from daybook.scratch import materialize, scratch_scope
from daybook.stores.batch_log import BATCH_COLUMN, BatchLog

VERSION_SCHEMA = "issue_id bigint, updated_at timestamp_ntz, payload_id bigint"
OBSERVATION_SCHEMA = "issue_id bigint, updated_at timestamp_ntz, closed boolean"
TRANSITION_SCHEMA = (
    "issue_id bigint, observations bigint, closings bigint, reopenings bigint, last_state string,"
    " last_change_at timestamp_ntz"
)

_VERSION_KEYS = ["issue_id", "updated_at"]


def upsert_current_issues(
    history: DataFrame, current: CurrentIssues
) -> DataStreamWriter:
    """Upsert each micro-batch into the current-state table. Retrying a batch is idempotent."""
    return history.writeStream.foreachBatch(lambda batch_df, _: current.merge(batch_df))


def pass_new_versions(payloads: DataFrame, output_path: str) -> DataStreamWriter:
    """Append issue versions from valid payloads, deduplicated by issue ID and update time."""
    versions_df = (
        validate_records(payloads, "payload", ISSUE)
        .filter("valid")
        .selectExpr("record.id", "record.updated_at", "payload_id")
        .selectExpr(
            "id AS issue_id",
            f"{utc_time_sql('updated_at')} AS updated_at",
            "payload_id",
        )
    )
    writer = _deduplicate_stream(versions_df, _VERSION_KEYS).writeStream
    return writer.format("parquet").option("path", output_path)


def track_transitions(
    history: DataFrame, seen: BatchLog, changes: BatchLog
) -> DataStreamWriter:
    """Write updated close and reopen counts for each issue with new observations in a batch.

    A late row can fall anywhere in an issue's history, so all observations must be retained. They
    are stored in the `seen` table to avoid holding a long history as one large state store value.
    The state store is only used for deduplication. Each batch's files are sorted by issue ID, so
    later batches scan only the ID range they affect.
    """
    observations_df = history.filter(
        isnotnull("id") & isnotnull("updated_at") & col("state").isin(*STATES)
    ).selectExpr("id AS issue_id", "updated_at", "state = 'closed' AS closed")

    @scratch_scope()
    def update_transitions(batch_df: DataFrame, batch_id: int) -> None:
        seen.write(batch_df.sortWithinPartitions("issue_id"), batch_id)
        changed_ids_df = (
            seen.read()
            .filter(col(BATCH_COLUMN) == batch_id)
            .select("issue_id")
            .distinct()
        )
        changed_ids_df = materialize(changed_ids_df)
        in_range_df = seen.read().filter(key_range_filter(changed_ids_df, "issue_id"))
        affected_df = lookup_join(
            in_range_df,
            changed_ids_df,
            ["issue_id"],
            "left_semi",
            split_by="updated_at",
        )
        changes.write(count_transitions(affected_df), batch_id)

    return _deduplicate_stream(
        observations_df, observations_df.columns
    ).writeStream.foreachBatch(update_transitions)


def count_transitions(observations_df: DataFrame) -> DataFrame:
    """Count state transitions per issue from its distinct observations.

    On timestamp ties, `open` sorts before `closed`. Observations are pre-aggregated by day so that
    a hot issue's full history is not sorted in a single task.
    """
    segments_df = observations_df.selectExpr(
        "issue_id",
        "cast(updated_at AS date) AS day",
        "struct(updated_at, closed) AS first",
        "struct(updated_at, closed) AS last",
        "1L AS observations",
        "0L AS closings",
        "0L AS reopenings",
        "cast(NULL AS timestamp_ntz) AS last_change_at",
    )
    return _merge_segments(
        _merge_segments(segments_df, "issue_id", "day"), "issue_id"
    ).selectExpr(
        "issue_id",
        "observations",
        "closings",
        "reopenings",
        "if(last.closed, 'closed', 'open') AS last_state",
        "last_change_at",
    )


def _merge_segments(segments_df: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive observation segments, counting state changes at their boundaries."""
    was_closed = lag("last.closed").over(Window.partitionBy(*keys).orderBy("first"))
    boundary_change_at = "if(was_closed <> first.closed, first.updated_at, NULL)"
    return (
        segments_df.withColumn("was_closed", was_closed)
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("observations").alias("observations"),
            expr(
                "sum(closings) + count_if(first.closed AND NOT was_closed) AS closings"
            ),
            expr(
                "sum(reopenings) + count_if(was_closed AND NOT first.closed) AS reopenings"
            ),
            expr(
                f"max(coalesce(last_change_at, {boundary_change_at})) AS last_change_at"
            ),
        )
    )


def _deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by `keys`, locally first since streaming deduplication has no map-side step."""
    columns = stream_df.columns
    value_columns = [name for name in columns if name not in keys]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            deduplicated = groups.aggregate([(name, "first") for name in value_columns])
            yield from deduplicated.rename_columns([*keys, *value_columns]).select(
                columns
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
