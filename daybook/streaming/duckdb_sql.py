"""DuckDB reference SQL for the final results of the streaming queries."""

from __future__ import annotations

from daybook.plans.duckdb_sql import (
    VALIDATED_ELEMENTS,
    VALIDATED_PAYLOADS,
    CURRENT_ROWS,
    THROTTLED,
    long_at,
    normalized_timestamp_at,
    text_at,
    utc_time,
)

LANDED_PAGE_RECORDS = f"""
WITH {VALIDATED_ELEMENTS}
SELECT response_id, position, requested_at::DATE AS ingestion_date, {long_at("doc", "id")} AS id,
       {text_at("doc", "state")} AS state, {long_at("doc", "comments")} AS comments,
       {long_at("doc", "reactions.+1")} AS thumbs_up,
       {normalized_timestamp_at("doc", "updated_at")} AS updated_at
FROM checked JOIN api_responses USING (response_id) WHERE status_code = 200
QUALIFY bool_and(valid) OVER (PARTITION BY response_id)"""

TRAFFIC_WINDOWS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, requested_at) - to_minutes(earlier) AS window_start,
       count(*) AS requests, count(*) FILTER ({THROTTLED}) AS throttled,
       count(*) FILTER (NOT {THROTTLED} AND coalesce(status_code, 400) >= 400) AS errors,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM api_responses) GROUP BY window_start"""

RUN_PROGRESS = """
SELECT response_id, run_id, owner, repo, started_at::DATE AS ingestion_date, status_code,
       epoch_us(requested_at) - epoch_us(started_at) AS elapsed_micros
FROM api_responses JOIN ingest_runs USING (run_id)
WHERE requested_at BETWEEN started_at AND started_at + INTERVAL 24 HOUR"""

UPSERTED_ISSUES = f"""
WITH {CURRENT_ROWS}
SELECT id AS issue_id, title, state, pull_request IS NOT NULL AS is_pull_request,
       comments AS comments_count, {text_at('"user"', "login")} AS author_login, updated_at,
       ingestion_date, _loaded_at
FROM current_rows"""

PAYLOADS_BY_VERSION = f"""
WITH {VALIDATED_PAYLOADS}
SELECT {long_at("doc", "id")} AS issue_id, {utc_time(text_at("doc", "updated_at"))} AS updated_at,
       list(payload_id) AS payload_ids
FROM checked WHERE valid GROUP BY ALL"""

STATE_TRANSITIONS = """
WITH observed AS (
    SELECT DISTINCT id, updated_at, state FROM issue_history
    WHERE id IS NOT NULL AND updated_at IS NOT NULL AND state IN ('open', 'closed')
),
steps AS (
    SELECT *, lag(state) OVER (PARTITION BY id ORDER BY updated_at, state DESC) <> state AS changed
    FROM observed
)
SELECT id AS issue_id, count(*) AS observations,
       count(*) FILTER (changed AND state = 'closed') AS closings,
       count(*) FILTER (changed AND state = 'open') AS reopenings,
       last(state ORDER BY updated_at, state DESC) AS last_state,
       max(updated_at) FILTER (changed) AS last_change_at
FROM steps GROUP BY id"""
