"""DuckDB reference SQL for the quality queries, with exact versions of the approximate ones."""

from __future__ import annotations

from daybook.plans.duckdb_sql import (
    CURRENT_ROWS,
    DAILY_ROWS,
    LAST_DAY,
    elements_at,
    latest,
    long_at,
    text_at,
    utc_time,
)
from daybook.plans.ingest.duckdb_sql import RUN_RECORDS
from daybook.records import DAY, ISSUE

CHECK_REPORT = f"""
WITH staging AS ({latest("issue_history")}),
results(layer, column_name, rule, failures) AS (
    SELECT 'raw', 'id', 'not_null', count(*) - count(id) FROM issue_history
    UNION ALL
    SELECT 'raw', 'ingestion_date', 'not_null', count(*) - count(ingestion_date) FROM issue_history
    UNION ALL
    SELECT 'staging', 'issue_id', 'not_null', count(*) - count(id) FROM staging
    UNION ALL
    SELECT 'staging', 'issue_id', 'unique', count(id)
    FROM (SELECT id FROM staging GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'staging', 'state', 'accepted_values', count(DISTINCT state)
    FROM staging WHERE state NOT IN ('open', 'closed')
)
SELECT *, failures = 0 AS passed FROM results"""

NULL_CELLS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, id, url, ingestion_date
        FROM issue_history WHERE "{column}" IS NULL"""
    for column in [DAY, *(field.name for field in ISSUE.fields if field.required)]
)

DUPLICATE_ISSUE_DAYS = """
SELECT id, ingestion_date, count(*) AS row_count, count(DISTINCT updated_at) AS versions
FROM issue_history WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

UNEXPECTED_STATES = """
SELECT state, count(*) AS row_count, min(ingestion_date) AS first_date,
       max(ingestion_date) AS last_date
FROM issue_history WHERE state NOT IN ('open', 'closed') GROUP BY state"""

DAILY_COUNTS = """
SELECT ingestion_date, count(*) AS row_count, count(DISTINCT id) AS issues,
       count(DISTINCT repository_url) AS repositories, count(DISTINCT _loaded_at) AS loads,
       count(*) - lag(count(*)) OVER (ORDER BY ingestion_date) AS row_change
FROM issue_history GROUP BY ingestion_date"""

REPOSITORY_FRESHNESS = f"""
WITH days AS (
    SELECT repository_url, ingestion_date, count(*) AS day_rows,
           ingestion_date - lag(ingestion_date)
               OVER (PARTITION BY repository_url ORDER BY ingestion_date) - 1 AS gap
    FROM issue_history WHERE repository_url IS NOT NULL GROUP BY repository_url, ingestion_date
)
SELECT repository_url, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       count(*) AS days_present, last_date - first_date + 1 - days_present AS days_missing,
       coalesce(max(gap), 0) AS longest_gap, {LAST_DAY} - max(ingestion_date) AS days_behind,
       arg_max(day_rows, ingestion_date) AS last_rows
FROM days GROUP BY repository_url"""

_REACTION_SUM = " + ".join(
    long_at("reactions", name)
    for name in "thumbs_up thumbs_down laugh hooray confused heart rocket eyes".split()
)
_ASSIGNEE_IDS = (
    f"list_transform({elements_at('assignees')}, lambda a: {long_at('a', 'id')})"
)

INCONSISTENCIES = " UNION ALL ".join(
    f"""SELECT ingestion_date, '{rule}' AS rule, count(*) FILTER (fault) AS failing_rows,
               count(DISTINCT id) FILTER (fault) AS failing_issues
        FROM (SELECT *, {condition} AS fault FROM issue_history) GROUP BY ingestion_date"""
    for rule, condition in {
        "closed_without_time": "state = 'closed' AND closed_at IS NULL",
        "open_with_time": "state = 'open' AND closed_at IS NOT NULL",
        "closed_before_created": "closed_at < created_at",
        "updated_after_load": "updated_at > _loaded_at",
        "reaction_total": f"{long_at('reactions', 'total_count')} <> {_REACTION_SUM}",
        "assignee_not_listed": f"NOT list_contains({_ASSIGNEE_IDS}, {long_at('assignee', 'id')})",
    }.items()
)

LAYER_DIFFERENCES = f"""
WITH landed AS (
    SELECT ingestion_date, id, count(*) AS n, list_sort(list(DISTINCT
           row(title, state, comments, "user".login, {utc_time("updated_at")}))) AS contents
    FROM landed_issues WHERE id IS NOT NULL GROUP BY ALL
),
stored AS (
    SELECT ingestion_date, id, count(*) AS n, list_sort(list(DISTINCT
           row(title, state, comments, {text_at('"user"', "login")}, updated_at))) AS contents
    FROM issue_history SEMI JOIN landed_issues USING (ingestion_date)
    WHERE id IS NOT NULL GROUP BY ALL
)
SELECT ingestion_date, id, coalesce(landed.n, 0) AS landed_rows,
       coalesce(stored.n, 0) AS warehouse_rows,
       CASE WHEN stored.n IS NULL THEN 'only_landed' WHEN landed.n IS NULL THEN 'only_warehouse'
            WHEN landed.contents IS DISTINCT FROM stored.contents THEN 'content_differs'
            WHEN landed.n <> stored.n THEN 'count_differs' ELSE 'same' END AS status
FROM landed FULL JOIN stored USING (ingestion_date, id)"""

EXACT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT ingestion_date, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count("{column}") AS null_count,
               max(length("{column}"::VARCHAR)) FILTER (typeof("{column}") = 'VARCHAR')
                   AS max_length,
               count(DISTINCT "{column}") AS distinct_values
        FROM issue_history GROUP BY ingestion_date"""
    for column in ISSUE.warehouse_schema.names
    if column != DAY
)

_KEY_VALUES = f"""
key_values AS (
    SELECT ingestion_date, unnest(['issues', 'authors', 'repositories']) AS measure,
           unnest([id::VARCHAR, ({long_at('"user"', "id")})::VARCHAR, repository_url]) AS value
    FROM issue_history
)"""

EXACT_DISTINCT_COUNTS = f"""
WITH {_KEY_VALUES}
SELECT DISTINCT ingestion_date, measure,
       count(DISTINCT value) OVER (PARTITION BY measure, ingestion_date) AS on_day,
       count(DISTINCT value) OVER (PARTITION BY measure ORDER BY ingestion_date) AS to_date
FROM key_values"""

EXACT_KEY_COUNTS = f"""
WITH {_KEY_VALUES}
SELECT if(measure = 'authors', 'author', 'repository') AS dimension, value, count(*) AS key_rows,
       (sum(count(*)) OVER (PARTITION BY measure))::BIGINT AS total_rows
FROM key_values WHERE measure <> 'issues' AND value IS NOT NULL GROUP BY measure, value"""

NUMBER_GAPS = f"""
WITH {CURRENT_ROWS}
SELECT repository_url,
       lag(number, 1, 0) OVER (PARTITION BY repository_url ORDER BY number) + 1 AS first_missing,
       number - 1 AS last_missing, number - first_missing AS missing
FROM current_rows WHERE repository_url IS NOT NULL AND number >= 1 QUALIFY missing > 0"""

REPOSITORY_MOVES = f"""
WITH {DAILY_ROWS},
placed AS (FROM daily_rows WHERE repository_url IS NOT NULL)
SELECT earlier.repository_url AS old_url, later.repository_url AS new_url,
       min(later.ingestion_date) AS first_seen, count(*) AS moves
FROM placed later ASOF JOIN placed earlier
     ON later.id = earlier.id AND later.ingestion_date > earlier.ingestion_date
WHERE old_url <> new_url GROUP BY ALL"""

INVALID_LANDED_TIMESTAMPS = " UNION ALL ".join(
    f"""SELECT ingestion_date, id, url, '{column}' AS column_name, {column} AS value
        FROM landed_issues WHERE {column} IS NOT NULL AND {utc_time(column)} IS NULL"""
    for column in ("created_at", "updated_at", "closed_at")
)

_POLL_RUN_RECORDS = RUN_RECORDS.replace("api_responses", "poll_responses").replace(
    "ingest_runs", "poll_runs"
)

DRIFTED_ISSUES = f"""
WITH RECURSIVE {_POLL_RUN_RECORDS},
listed AS (
    SELECT run_id, owner, repo, row(started_at, run_id) AS turn, page,
           {long_at("doc", "id")} AS issue_id, {long_at("doc", "number")} AS number,
           lead(number) OVER in_run AS next_number, lead(page) OVER in_run AS next_page
    FROM records JOIN poll_runs USING (run_id)
    SEMI JOIN ({latest("walk", "run_id, response_id", "page")}) USING (run_id, page)
    WINDOW in_run AS (PARTITION BY run_id ORDER BY page, position)
),
issues AS (
    SELECT owner, repo, issue_id, min(number) AS least, min(turn) AS first, max(turn) AS last
    FROM listed GROUP BY ALL
),
lengths AS (SELECT run_id, count(DISTINCT response_id) AS pages FROM walk GROUP BY ALL),
missed AS (
    SELECT run_id, issues.issue_id, owner, repo, 'skipped' AS kind, min(page) AS page,
           0 AS pages_seen
    FROM listed JOIN lengths USING (run_id) JOIN issues USING (owner, repo)
    WHERE next_page IS DISTINCT FROM page AND page < pages AND first < turn AND turn < last
      AND least < number AND (least > next_number) IS NOT FALSE
    GROUP BY ALL
)
FROM missed ANTI JOIN listed USING (run_id, issue_id)
UNION ALL
SELECT run_id, issue_id, owner, repo, 'repeated', min(page), count(DISTINCT page)::INT
FROM listed GROUP BY ALL HAVING count(DISTINCT page) > 1"""
