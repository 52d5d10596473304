"""DuckDB reference SQL for the ingest queries."""

from __future__ import annotations

from daybook.plans.duckdb_sql import (
    VALIDATED_ELEMENTS,
    VALIDATED_PAYLOADS,
    LOAD_TIME,
    THROTTLED,
    bool_at,
    latest,
    long_at,
    normalized_timestamp_at,
    text_at,
    utc_time,
)

_PAGINATION_CTES = f"""
attempts AS (
    SELECT *, {THROTTLED} AS throttled FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, request_url ORDER BY response_id) <= 6
),
answers AS (
    SELECT run_id, request_url AS url, response_id, body,
           CASE WHEN throttled THEN 'throttled' WHEN status_code IS NULL THEN 'no_response'
                WHEN status_code >= 400 THEN 'http_error' END AS trouble,
           nullif(regexp_extract(link_header, '<([^>]*)>; rel="next"', 1), '') AS next_url
    {latest("attempts", "run_id, request_url", "throttled, response_id")}
),
steps AS (
    SELECT run_id, 1 AS page, coalesce(max_pages, 1000) AS cap,
           format('https://api.forge.test/repos/{{}}/{{}}/issues?per_page={{}}',
                  owner, repo, coalesce(per_page, 100)) AS url
    FROM ingest_runs
    WHERE owner IS NOT NULL AND repo IS NOT NULL AND coalesce(per_page, 100) BETWEEN 1 AND 100
    UNION ALL
    SELECT run_id, page + 1, cap, next_url FROM steps JOIN answers USING (run_id, url)
    WHERE trouble IS NULL AND next_url IS NOT NULL AND page < cap
),
walk AS (
    SELECT run_id, page, response_id, body, page = cap AND next_url IS NOT NULL AS capped,
           if(response_id IS NULL, 'no_response', trouble) AS trouble
    FROM steps LEFT JOIN answers USING (run_id, url)
)"""

RUN_RECORDS = f"""
{_PAGINATION_CTES}, {VALIDATED_ELEMENTS},
checked_walk AS (
    SELECT run_id, page, response_id, capped,
           CASE WHEN trouble IS NOT NULL THEN trouble
                WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'ARRAY' THEN 'bad_page'
                WHEN response_id IN (SELECT response_id FROM checked WHERE NOT valid)
                THEN 'bad_record' END AS trouble
    FROM walk
),
records AS (
    SELECT run_id, page, position, doc FROM checked_walk JOIN checked USING (response_id)
    WHERE run_id NOT IN (SELECT run_id FROM checked_walk WHERE trouble IS NOT NULL)
)"""

DAILY_BATCHES = f"""
{RUN_RECORDS},
fruitful AS (
    SELECT *, started_at::DATE AS ingestion_date FROM ingest_runs SEMI JOIN records USING (run_id)
),
chosen AS ({latest("fruitful", "owner, repo, ingestion_date", "started_at DESC, run_id DESC")}),
batches AS (SELECT ingestion_date, doc FROM records JOIN chosen USING (run_id))"""

_HAS_INVALID_TIMESTAMP = " OR ".join(
    f"({column} IS NOT NULL AND {utc_time(column)} IS NULL)"
    for column in ("created_at", "updated_at", "closed_at")
)

_JSON_ENCODED_COLUMNS = ", ".join(
    f'to_json("{column}")::VARCHAR AS "{column}"'
    for column in (
        "user labels assignees milestone assignee type pull_request closed_by reactions"
        " pinned_comment sub_issues_summary issue_dependencies_summary"
    ).split()
)

WAREHOUSE_ROWS = f"""
SELECT * REPLACE ({_JSON_ENCODED_COLUMNS}, {utc_time("created_at")} AS created_at,
                  {utc_time("updated_at")} AS updated_at, {utc_time("closed_at")} AS closed_at)
FROM landed_issues"""

_LANDED_DAYS = f"""
landed_days AS (
    SELECT ingestion_date, NOT bool_or({_HAS_INVALID_TIMESTAMP}) AS readable,
           row_number() OVER (ORDER BY ingestion_date DESC) - 1 AS turn
    FROM landed_issues GROUP BY ingestion_date
)"""

_SUMMARY_COLUMNS = f"""
id AS issue_id, number AS issue_number, title, state, pull_request IS NOT NULL AS is_pull_request,
comments AS comments_count, {text_at('"user"', "login")} AS author_login,
{text_at("milestone", "title")} AS milestone_title, updated_at, closed_at, ingestion_date,
_loaded_at"""


def _loaded_warehouse(loaded_at_sql: str) -> str:
    return f"""{_LANDED_DAYS},
    warehouse AS (
        FROM issue_history
        WHERE ingestion_date NOT IN (SELECT ingestion_date FROM landed_days WHERE readable)
        UNION ALL
        SELECT loaded.*, {loaded_at_sql}
        FROM ({WAREHOUSE_ROWS}) loaded JOIN landed_days USING (ingestion_date) WHERE readable
    )"""


FETCHED_PAGES = f"""
WITH RECURSIVE {_PAGINATION_CTES}
SELECT run_id, owner, repo, page, response_id, body FROM walk JOIN ingest_runs USING (run_id)
WHERE run_id NOT IN (SELECT run_id FROM walk WHERE trouble IS NOT NULL)"""

THROTTLE_WAITS = rf"""
WITH attempts AS (
    SELECT *, coalesce(retry_after, ratelimit_reset) AS header,
           row_number() OVER (PARTITION BY run_id, request_url ORDER BY response_id)::INT AS attempt
    FROM api_responses WHERE {THROTTLED}
)
SELECT response_id, run_id, attempt,
       CASE WHEN attempt > 5 THEN 'gave_up' WHEN header IS NULL THEN 'backoff'
            WHEN NOT regexp_full_match(header, ' *\d+(\.\d+)? *') THEN 'unreadable'
            WHEN retry_after IS NOT NULL THEN 'retry_after' ELSE 'reset' END AS basis,
       CASE basis WHEN 'retry_after' THEN header::DOUBLE WHEN 'backoff' THEN pow(2, attempt)
            WHEN 'reset' THEN greatest((header::DOUBLE * 1e6 - epoch_us(requested_at)) / 1e6, 1)
       END AS wait_seconds
FROM attempts"""

RUN_OUTCOMES = f"""
WITH RECURSIVE {RUN_RECORDS},
ends AS (
    SELECT run_id,
           coalesce(arg_min(trouble, page), if(bool_or(capped), 'truncated', 'complete'))
               AS outcome,
           coalesce(min(page - 1) FILTER (trouble IS NOT NULL), max(page)) AS pages
    FROM checked_walk GROUP BY run_id
)
SELECT run_id, coalesce(outcome, 'bad_request') AS outcome, coalesce(pages, 0) AS pages,
       (SELECT count(*) FROM records WHERE records.run_id = ingest_runs.run_id) AS records
FROM ingest_runs LEFT JOIN ends USING (run_id)"""

RAW_EXTRACTED_RECORDS = f"""
WITH RECURSIVE {RUN_RECORDS}
SELECT run_id, page, position, {long_at("doc", "id")} AS issue_id,
       {normalized_timestamp_at("doc", "updated_at")} AS updated_at, doc::VARCHAR AS record
FROM records"""

LANDED_BATCHES = f"""
WITH RECURSIVE {DAILY_BATCHES}
SELECT ingestion_date, {long_at("doc", "id")} AS id, {long_at("doc", "number")} AS number,
       {text_at("doc", "title")} AS title, {text_at("doc", "state")} AS state,
       {bool_at("doc", "draft")} AS draft, {text_at("doc", "body")} AS body,
       {text_at("doc", "user.login")} AS author_login,
       json_extract_string(doc, '$.labels[*].name') AS label_names,
       {long_at("doc", "reactions.+1")} AS thumbs_up,
       {long_at("doc", "reactions.-1")} AS thumbs_down,
       {normalized_timestamp_at("doc", "created_at")} AS created_at,
       {normalized_timestamp_at("doc", "closed_at")} AS closed_at,
       {normalized_timestamp_at("doc", "pull_request.merged_at")} AS merged_at
FROM batches"""

LANDED_PAYLOADS = f"""
WITH {VALIDATED_PAYLOADS},
accepted AS (
    SELECT doc, fetched_at::DATE AS ingestion_date, hour(fetched_at) >= 12 AS is_rerun
    FROM checked QUALIFY bool_and(valid) OVER (PARTITION BY batch_id)
)
SELECT ingestion_date, {long_at("doc", "id")} AS id,
       {text_at("doc", "repository_url")} AS repository_url, {text_at("doc", "title")} AS title,
       {text_at("doc", "state")} AS state, {bool_at("doc", "locked")} AS locked,
       {long_at("doc", "comments")} AS comments, {long_at("doc", "reactions.+1")} AS thumbs_up,
       {normalized_timestamp_at("doc", "updated_at")} AS updated_at,
       {normalized_timestamp_at("doc", "milestone.due_on")} AS due_on
FROM accepted QUALIFY is_rerun = max(is_rerun) OVER (PARTITION BY ingestion_date)"""

LAST_LANDED_DAY = """
SELECT ingestion_date, id, repository_url, number, state, updated_at, "user".login AS author_login,
       milestone.title AS milestone_title, len(labels)::INT AS label_count, reactions.thumbs_up
FROM landed_issues WHERE ingestion_date = (SELECT max(ingestion_date) FROM landed_issues)"""

LOADED_WAREHOUSE = f"WITH {_loaded_warehouse(LOAD_TIME)} FROM warehouse"

LOADED_DATABASE_DAYS = f"""
WITH {_loaded_warehouse(LOAD_TIME)},
stored AS (
    SELECT ingestion_date, count(*) AS row_count, count(DISTINCT id) AS issues,
           count(pull_request) AS pull_requests, max(updated_at) AS last_updated_at,
           max(_loaded_at) AS loaded_at
    FROM warehouse GROUP BY ingestion_date
)
SELECT ingestion_date,
       CASE WHEN readable THEN 'loaded' WHEN NOT readable THEN 'rolled_back' ELSE 'untouched' END
           AS outcome,
       coalesce(row_count, 0) AS row_count, coalesce(issues, 0) AS issues,
       coalesce(pull_requests, 0) AS pull_requests, last_updated_at, loaded_at
FROM stored FULL JOIN landed_days USING (ingestion_date)"""

STAGED_AFTER_BACKFILL = f"""
WITH {_loaded_warehouse(f"{LOAD_TIME} + to_minutes(turn)")}
SELECT {_SUMMARY_COLUMNS} {latest("warehouse")}"""

STAGED_WITH_BODY = (
    f"SELECT {_SUMMARY_COLUMNS}, body AS issue_body {latest('issue_history')}"
)

REPLACED_SLICES = f"""
WITH offered AS (
    SELECT ingestion_date, repository_url, NOT bool_or({_HAS_INVALID_TIMESTAMP}) AS accepted,
           count(*) AS new_rows, max({utc_time("updated_at")}) AS new_time
    FROM landed_issues GROUP BY ALL
),
stored AS (
    SELECT ingestion_date, repository_url, count(*) AS old_rows, max(updated_at) AS old_time
    FROM issue_history GROUP BY ALL
)
SELECT ingestion_date, repository_url,
       CASE WHEN accepted IS NULL THEN 'kept' WHEN NOT accepted THEN 'rejected'
            WHEN old_rows IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome,
       coalesce(old_rows, 0) AS rows_before, if(accepted, new_rows, rows_before) AS rows_after,
       if(accepted, new_time, old_time) AS last_updated_at
FROM stored FULL JOIN offered USING (ingestion_date, repository_url)"""

_AFTER_INGEST = f"""
WITH RECURSIVE {DAILY_BATCHES},
warehouse AS (
    SELECT id, number, title, state, pull_request, comments, "user", milestone, updated_at,
           closed_at, ingestion_date, _loaded_at, body
    FROM issue_history ANTI JOIN batches USING (ingestion_date)
    UNION ALL
    SELECT {long_at("doc", "id")}, {long_at("doc", "number")}, {text_at("doc", "title")},
           {text_at("doc", "state")}, {text_at("doc", "pull_request")},
           {long_at("doc", "comments")}, {text_at("doc", "user")}, {text_at("doc", "milestone")},
           {utc_time(text_at("doc", "updated_at"))}, {utc_time(text_at("doc", "closed_at"))},
           ingestion_date, {LOAD_TIME}, {text_at("doc", "body")}
    FROM batches
)"""

STAGED_AFTER_INGEST = f"{_AFTER_INGEST} SELECT {_SUMMARY_COLUMNS} {latest('warehouse')}"

STAGED_FROM_DATABASE = f"""
{_AFTER_INGEST}
SELECT * EXCLUDE (issue_number) FROM (
    SELECT {_SUMMARY_COLUMNS.replace(" title,", " title, body AS issue_body,")} {latest("warehouse")}
)"""

TASK_LEDGER = f"""
WITH RECURSIVE {DAILY_BATCHES},
good AS (SELECT run_id FROM checked_walk GROUP BY run_id HAVING count(trouble) = 0),
fetched AS (SELECT ingestion_date, {long_at("doc", "id")} AS id FROM batches),
days AS (
    SELECT started_at::DATE AS day, count(*) - count(good.run_id) AS failed
    FROM ingest_runs LEFT JOIN good USING (run_id) GROUP BY ALL
),
counted AS (
    SELECT *, (SELECT count(*) FROM fetched WHERE ingestion_date = day) AS n,
           (SELECT count(*) FROM issue_history WHERE ingestion_date = day) AS before,
           (SELECT count(*) FROM (
                SELECT id FROM fetched WHERE ingestion_date <= day UNION
                SELECT id FROM issue_history
                WHERE ingestion_date > day
                   OR ingestion_date NOT IN (SELECT ingestion_date FROM fetched)
           )) AS staged
    FROM days
)
SELECT day AS ingestion_date, task,
       CASE WHEN task = 'fetch' AND failed > 0 THEN 'failed'
            WHEN task IN ('land', 'load') AND n = 0 THEN 'skipped' ELSE 'succeeded' END AS status,
       CASE WHEN task = 'stage' THEN staged WHEN task = 'load' AND n = 0 THEN before
            ELSE n END AS row_count,
       if(task = 'fetch', failed, 0) AS failed_runs
FROM counted, unnest(['fetch', 'land', 'load', 'stage']) AS tasks(task)"""

STAGED_EVENTS = f"""
WITH valid AS (
    SELECT event_id, ts, user_id, event_type, value, {long_at("props", "k")} AS k,
           ts::DATE AS ingestion_date, {LOAD_TIME} AS _loaded_at
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND k IS NOT NULL
      AND event_type IN ('view', 'click', 'signup', 'purchase', 'error')
)
{latest("valid", "event_id", "ts DESC")}"""
