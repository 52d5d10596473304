"""DuckDB reference SQL for the history queries."""

from __future__ import annotations

from daybook.plans.duckdb_sql import (
    DAILY_ROWS,
    LABEL_NAMES,
    LAST_DAY,
    LATEST_FIRST,
    elements_at,
    latest,
    long_at,
    text_at,
    value_at,
)
from daybook.plans.ingest.duckdb_sql import WAREHOUSE_ROWS

ISSUE_VERSIONS = f"""
WITH {DAILY_ROWS},
tracked AS (
    SELECT id AS issue_id, ingestion_date, state, title, locked,
           {long_at("assignee", "id")} AS assignee_id, {long_at("milestone", "id")} AS milestone_id,
           row(state, title, locked, assignee_id, milestone_id) AS content
    FROM daily_rows
),
marked AS (
    SELECT *, content IS DISTINCT FROM
              lag(content) OVER (PARTITION BY issue_id ORDER BY ingestion_date) AS starts
    FROM tracked
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY issue_id ORDER BY ingestion_date)::INT AS version
    FROM marked
)
SELECT issue_id, version, state, title, locked, assignee_id, milestone_id,
       min(ingestion_date) AS valid_from,
       lead(min(ingestion_date)) OVER (PARTITION BY issue_id ORDER BY version) AS valid_to,
       count(*) AS snapshots
FROM numbered GROUP BY issue_id, version, state, title, locked, assignee_id, milestone_id"""

SNAPSHOT_CHANGES = f"""
WITH {DAILY_ROWS},
snapshots AS (
    SELECT id AS issue_id, ingestion_date, {LABEL_NAMES} AS names,
           [state, title, comments::VARCHAR, ({long_at("assignee", "id")})::VARCHAR] AS fields
    FROM daily_rows
),
steps AS (
    SELECT *, lag(ingestion_date) OVER issue AS previous_date, lag(names) OVER issue AS old_names,
           lag(fields) OVER issue AS old_fields
    FROM snapshots WINDOW issue AS (PARTITION BY issue_id ORDER BY ingestion_date)
    QUALIFY previous_date IS NOT NULL
),
compared AS (
    SELECT issue_id, ingestion_date, previous_date,
           unnest(['state', 'title', 'comments', 'assignee']) AS field,
           unnest(old_fields) AS old_value, unnest(fields) AS new_value
    FROM steps
    UNION ALL
    SELECT issue_id, ingestion_date, previous_date, 'label', NULL, name
    FROM steps, unnest(names) AS added(name) WHERE NOT list_contains(old_names, name)
    UNION ALL
    SELECT issue_id, ingestion_date, previous_date, 'label', name, NULL
    FROM steps, unnest(old_names) AS removed(name) WHERE NOT list_contains(names, name)
)
FROM compared WHERE old_value IS DISTINCT FROM new_value"""

MISSING_ISSUES = f"""
WITH {DAILY_ROWS},
last_rows AS ({latest("daily_rows", "id", "ingestion_date DESC")}),
fetched AS (SELECT DISTINCT repository_url, ingestion_date AS later_date FROM issue_history)
SELECT id AS issue_id, repository_url, state AS last_state, ingestion_date AS last_seen,
       min(later_date) AS missing_since, count(*) AS missed_snapshots
FROM last_rows JOIN fetched USING (repository_url) WHERE later_date > ingestion_date GROUP BY ALL"""

RETAINED_DAYS = f"""
WITH marked AS (
    SELECT ingestion_date, id, ingestion_date > {LAST_DAY} - 3
           OR rank() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1 AS kept
    FROM issue_history
)
SELECT ingestion_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       count(DISTINCT id) FILTER (kept) AS issues_after
FROM marked GROUP BY ingestion_date"""


def _mask_if_erased(
    user_json: str, key: str = "login", placeholder: str = "erased"
) -> str:
    is_erased = f"list_contains(erased, {long_at(user_json, 'id')})"
    return f"if({is_erased}, '{placeholder}', {text_at(user_json, key)})"


USERS_AFTER_ERASURE = f"""
WITH layers AS (
    SELECT layer, ingestion_date, id, "user" AS author, assignee, closed_by,
           {value_at("milestone", "creator")}::VARCHAR AS creator,
           {elements_at("assignees")}::VARCHAR[] AS listed
    FROM (SELECT 'landing' AS layer, * FROM ({WAREHOUSE_ROWS})
          UNION ALL BY NAME SELECT 'warehouse' AS layer, * FROM issue_history)
),
inactive AS (
    SELECT {long_at("person", "id")} AS account
    FROM layers, unnest([author, assignee, closed_by, creator] || listed) AS people(person)
    GROUP BY ALL HAVING max(ingestion_date) < DATE '2026-03-10'
)
SELECT layer, ingestion_date, id,
       if(list_contains(erased, {long_at("author", "id")}), 0,
          {long_at("author", "id")}) AS author_id,
       {_mask_if_erased("author")} AS author_login,
       {_mask_if_erased("author", "url", "")} AS author_url,
       {_mask_if_erased("assignee")} AS assignee_login,
       {_mask_if_erased("closed_by")} AS closed_by_login,
       {_mask_if_erased("creator")} AS creator_login,
       list_transform(listed, lambda person: {_mask_if_erased("person")}) AS assignee_logins
FROM layers, (SELECT list(account) AS erased FROM inactive)"""
