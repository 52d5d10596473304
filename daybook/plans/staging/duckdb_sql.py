"""DuckDB SQL equivalents of the staging queries."""

from __future__ import annotations

from daybook.plans.duckdb_sql import (
    CURRENT_ROWS,
    DAILY_ROWS,
    ROWS_WITH_ID,
    LATEST_FIRST,
    latest,
    long_at,
    text_at,
)

STAGED_ISSUES = f"""
SELECT id AS issue_id, node_id AS issue_node_id, number AS issue_number, title, body AS issue_body,
       state, state_reason, locked, draft AS is_draft, pull_request IS NOT NULL AS is_pull_request,
       author_association, active_lock_reason, comments AS comments_count,
       {long_at('"user"', "id")} AS author_id, {text_at('"user"', "login")} AS author_login,
       {long_at("assignee", "id")} AS assignee_id, {text_at("assignee", "login")} AS assignee_login,
       {long_at("closed_by", "id")} AS closed_by_id,
       {text_at("closed_by", "login")} AS closed_by_login,
       {long_at("milestone", "id")} AS milestone_id,
       {text_at("milestone", "title")} AS milestone_title,
       {long_at("reactions", "total_count")} AS reactions_total_count,
       {long_at("sub_issues_summary", "total")} AS sub_issues_total,
       labels AS labels_json, assignees AS assignees_json, created_at, updated_at, closed_at,
       ingestion_date, _loaded_at
{latest("issue_history")}"""

LATEST_EVENTS = "SELECT * " + latest(
    "events", "user_id, event_type", "ts DESC NULLS FIRST, event_id DESC"
)

MERGED_ISSUES = f"""
WITH {DAILY_ROWS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) AS place FROM daily_rows
),
written AS (FROM ranked QUALIFY place = min(place) OVER (PARTITION BY id ORDER BY ingestion_date))
SELECT id AS issue_id, title, state, comments AS comments_count,
       {text_at('"user"', "login")} AS author_login, updated_at, ingestion_date, _loaded_at,
       count(*) OVER (PARTITION BY id) AS writes
FROM written QUALIFY place = 1"""

ISSUES_AS_OF = f"""
WITH times(as_of) AS (
    VALUES (TIMESTAMP '2026-03-06 12:00:00'), ('2026-03-09 12:00:00'), ('2026-03-10 12:00:00')
),
visible AS (FROM {ROWS_WITH_ID} JOIN times ON _loaded_at <= as_of)
SELECT as_of, id AS issue_id, title, state, comments AS comments_count,
       {text_at("assignee", "login")} AS assignee_login, updated_at, ingestion_date
{latest("visible", "as_of, id")}"""

STALE_ROWS = f"""
WITH {CURRENT_ROWS},
freshest AS ({latest(ROWS_WITH_ID, "id", "updated_at DESC NULLS LAST, ingestion_date DESC")})
SELECT id AS issue_id, staged.ingestion_date AS staged_date, staged.state AS staged_state,
       staged.updated_at AS staged_updated_at, fresh.ingestion_date AS fresh_date,
       fresh.state AS fresh_state, fresh.updated_at AS fresh_updated_at,
       staged.state IS DISTINCT FROM fresh.state AS state_differs
FROM current_rows staged JOIN freshest fresh USING (id)
WHERE fresh.updated_at > coalesce(staged.updated_at, '-infinity')"""
