"""DuckDB SQL equivalents of the mart queries."""

from __future__ import annotations

import string

from daybook.plans.duckdb_sql import (
    CURRENT_ROWS,
    DAILY_ROWS,
    LABEL_NAMES,
    LAST_DAY,
    bool_at,
    elements_at,
    long_at,
    text_at,
    utc_time,
    value_at,
)

_HAS_VALID_CLOSE_TIME = "state = 'closed' AND closed_at >= created_at"
_MICROS_TO_CLOSE = "(epoch_us(closed_at) - epoch_us(created_at))"

ACCOUNTS = f"""
WITH places(issue_id, ingestion_date, role, account) AS (
    SELECT id, ingestion_date, unnest(['author', 'assignee', 'closer', 'planner']),
           unnest(["user", assignee, closed_by, {value_at("milestone", "creator")}::VARCHAR])
    FROM issue_history
    UNION ALL
    SELECT id, ingestion_date, 'assignee', unnest({elements_at("assignees")})::VARCHAR
    FROM issue_history
),
sightings AS (
    SELECT *, {long_at("account", "id")} AS user_id, {text_at("account", "login")} AS name
    FROM places
)
SELECT user_id,
       first(name ORDER BY ingestion_date DESC, name DESC) FILTER (name IS NOT NULL) AS login,
       count(DISTINCT name) AS logins, min(ingestion_date) AS first_seen,
       max(ingestion_date) AS last_seen,
       count(DISTINCT issue_id) FILTER (role = 'author') AS authored,
       count(DISTINCT issue_id) FILTER (role = 'assignee') AS assigned,
       count(DISTINCT issue_id) FILTER (role = 'closer') AS closed
FROM sightings WHERE user_id IS NOT NULL GROUP BY user_id"""

ASSIGNEE_WORKLOAD = f"""
WITH {CURRENT_ROWS},
assigned AS (
    SELECT *, list_distinct(
        list_transform({elements_at("assignees")}, lambda a: {long_at("a", "id")})
        || [{long_at("assignee", "id")}]) AS ids
    FROM current_rows WHERE state = 'open'
)
SELECT assignee_id, count(*) - count(pull_request) AS open_issues,
       count(pull_request) AS open_pull_requests, count(DISTINCT repository_url) AS repositories,
       sum(1 / len(ids)) AS shared_load, min(created_at) AS oldest_created_at
FROM assigned, unnest(ids) AS each_of(assignee_id) GROUP BY assignee_id"""

AUTHOR_COHORTS = f"""
WITH {CURRENT_ROWS},
authored AS (
    SELECT {long_at('"user"', "id")} AS author, date_trunc('month', created_at)::DATE AS month
    FROM current_rows
    WHERE author IS NOT NULL AND created_at IS NOT NULL
      AND {text_at('"user"', "type")} IS DISTINCT FROM 'Bot'
),
joined AS (SELECT *, min(month) OVER (PARTITION BY author) AS cohort_month FROM authored),
sizes AS (SELECT cohort_month, count(DISTINCT author) AS cohort_size FROM joined GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(DISTINCT author) AS active_authors, count(*) AS items,
       active_authors / cohort_size AS retention
FROM joined JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""

ISSUE_LABELS = f"""
WITH {CURRENT_ROWS}
SELECT id AS issue_id, {long_at("label", "id")} AS label_id, repository_url,
       (n - 1)::INT AS position, {text_at("label", "name")} AS name,
       {text_at("label", "color")} AS color, {bool_at("label", "default")} AS is_default
FROM current_rows, unnest({elements_at("labels")}) WITH ORDINALITY AS elements(label, n)
WHERE label_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, label_id ORDER BY n) = 1"""

NORMALIZED_LABELS = f"""
WITH {CURRENT_ROWS}
SELECT DISTINCT id, created_at,
       translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS label
FROM current_rows, unnest({LABEL_NAMES}) AS names(name)"""

LABEL_PAIRS = f"""
WITH used AS (SELECT *, count(*) OVER (PARTITION BY label) AS uses FROM ({NORMALIZED_LABELS}))
SELECT a.label AS label_a, b.label AS label_b, count(*) AS together, a.uses AS count_a,
       b.uses AS count_b,
       count(*) * (SELECT count(DISTINCT id) FROM used) / (a.uses * b.uses) AS lift
FROM used a JOIN used b ON a.id = b.id AND a.label < b.label
GROUP BY a.label, b.label, a.uses, b.uses"""

DAILY_BACKLOG = f"""
WITH {DAILY_ROWS},
counted AS (
    SELECT repository_url, ingestion_date,
           count(*) FILTER (state = 'open' AND pull_request IS NULL) AS open_issues,
           count(pull_request) FILTER (state = 'open') AS open_pull_requests,
           count(*) FILTER (state = 'open' AND {long_at("assignee", "id")} IS NULL) AS unassigned,
           count(*) FILTER (state = 'open' AND updated_at < ingestion_date - 90) AS stale
    FROM daily_rows WHERE repository_url IS NOT NULL GROUP BY ALL
)
SELECT *, open_issues + open_pull_requests - lag(open_issues + open_pull_requests)
          OVER (PARTITION BY repository_url ORDER BY ingestion_date) AS open_change
FROM counted"""

ISSUE_ROLLUP = f"""
WITH {CURRENT_ROWS},
named AS (
    SELECT *, nullif(regexp_extract(repository_url, '/repos/([^/]+)/([^/]+)$', 1), '') AS owner,
           nullif(regexp_extract(repository_url, '/repos/([^/]+)/([^/]+)$', 2), '') AS repo
    FROM current_rows
)
SELECT CASE grouping(owner, repo) WHEN 0 THEN 'repository' WHEN 1 THEN 'owner' ELSE 'all' END
           AS level,
       owner, repo, count(*) AS items, count(*) FILTER (state = 'open') AS open_items,
       count(pull_request) AS pull_requests, count(DISTINCT {long_at('"user"', "id")}) AS authors,
       coalesce(sum(comments), 0)::BIGINT AS comments
FROM named GROUP BY ROLLUP (owner, repo)"""

TOP_REACTED_ISSUES = f"""
WITH {CURRENT_ROWS},
scored AS (
    SELECT *, coalesce({long_at("reactions", "thumbs_up")}, 0)
              - coalesce({long_at("reactions", "thumbs_down")}, 0) AS score
    FROM current_rows WHERE state = 'open' AND pull_request IS NULL AND repository_url IS NOT NULL
)
SELECT repository_url, row_number() OVER (
           PARTITION BY repository_url ORDER BY score DESC, comments DESC NULLS LAST, id
       )::INT AS rank,
       id AS issue_id, title, score, comments AS comments_count
FROM scored QUALIFY rank <= 10"""

MILESTONE_PROGRESS = f"""
WITH {CURRENT_ROWS},
counted AS (
    SELECT {long_at("milestone", "id")} AS milestone_id,
           first(milestone ORDER BY ingestion_date DESC, id DESC) AS newest, count(*) AS items,
           count(*) FILTER (state = 'open') AS open_items,
           count(*) FILTER (state = 'closed') AS closed_items
    FROM current_rows WHERE milestone_id IS NOT NULL GROUP BY milestone_id
)
SELECT milestone_id, {text_at("newest", "title")} AS title,
       {utc_time(text_at("newest", "due_on"))} AS due_on, items, open_items, closed_items,
       closed_items / items AS closed_share,
       coalesce(open_items > 0 AND due_on < {LAST_DAY}, false) AS overdue
FROM counted"""

WEEKLY_FLOW = f"""
WITH {CURRENT_ROWS},
plain AS (
    FROM current_rows
    WHERE pull_request IS NULL AND repository_url IS NOT NULL AND created_at IS NOT NULL
),
moves AS (
    SELECT repository_url, date_trunc('week', created_at)::DATE AS week_start, 1 AS change
    FROM plain
    UNION ALL
    SELECT repository_url, date_trunc('week', closed_at)::DATE, -1
    FROM plain WHERE {_HAS_VALID_CLOSE_TIME}
)
SELECT repository_url, week_start, count(*) FILTER (change = 1) AS opened,
       count(*) FILTER (change = -1) AS closed,
       (sum(sum(change)) OVER (PARTITION BY repository_url ORDER BY week_start))::BIGINT AS backlog
FROM moves GROUP BY repository_url, week_start"""

HOURS_TO_CLOSE = f"""
WITH {CURRENT_ROWS},
durations AS (
    SELECT *, {_MICROS_TO_CLOSE} / 3.6e9 AS hours FROM current_rows WHERE {_HAS_VALID_CLOSE_TIME}
)
SELECT repository_url, pull_request IS NOT NULL AS is_pull_request, count(*) AS closed,
       avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM durations GROUP BY ALL"""

SORTED_SECONDS_TO_CLOSE = f"""
WITH {CURRENT_ROWS}
SELECT date_trunc('month', closed_at)::DATE AS month, pull_request IS NOT NULL AS is_pull_request,
       list_sort(list({_MICROS_TO_CLOSE} // 1000000)) AS seconds
FROM current_rows WHERE {_HAS_VALID_CLOSE_TIME} GROUP BY ALL"""

PULL_REQUEST_OUTCOMES = f"""
WITH {CURRENT_ROWS},
pulls AS (
    SELECT *, {utc_time(text_at("pull_request", "merged_at"))} AS merged_at,
           (epoch_us(merged_at) - epoch_us(created_at)) / 3.6e9 AS hours,
           if(merged_at IS NULL, state, NULL) AS unmerged_state
    FROM current_rows WHERE pull_request IS NOT NULL AND created_at IS NOT NULL
)
SELECT date_trunc('month', created_at)::DATE AS month, author_association, count(*) AS total,
       count(merged_at) AS merged, count(*) FILTER (unmerged_state = 'closed') AS rejected,
       count(*) FILTER (unmerged_state = 'open') AS still_open,
       count(*) FILTER (unmerged_state = 'open' AND draft) AS drafts,
       merged / nullif(merged + rejected, 0) AS merge_rate,
       avg(hours) FILTER (hours >= 0) AS mean_merge_hours
FROM pulls GROUP BY month, author_association"""
