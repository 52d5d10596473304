"""DuckDB SQL equivalents of the mention queries."""

from __future__ import annotations

from daybook.plans.duckdb_sql import CURRENT_ROWS, latest, text_at, utc_time

_ISSUE_NUMBER_PATTERN = r"#([0-9]{1,18})\b"


def _links_sql(issue_numbers_sql: str, targets: str = "current_rows") -> str:
    return f"""
    {CURRENT_ROWS},
    mentions AS (
        SELECT id AS src, pull_request, repository_url, unnest({issue_numbers_sql})::BIGINT AS number
        FROM current_rows
    ),
    targets AS (
        SELECT repository_url, number, id AS dst, state
        {latest(targets, "repository_url, number", "id")}
    ),
    links AS MATERIALIZED (
        SELECT DISTINCT src, dst, pull_request, state
        FROM mentions JOIN targets USING (repository_url, number) WHERE src <> dst
    )"""


_ALL_LINKS = _links_sql(rf"regexp_extract_all(body, '\B{_ISSUE_NUMBER_PATTERN}', 1)")
_PARENT_LINKS = _links_sql(
    rf"regexp_extract_all(body, '(?i)duplicate of {_ISSUE_NUMBER_PATTERN}', 1)[:1]"
)
_FIXING_LINKS = _links_sql(
    rf"regexp_extract_all(body, '(?i)\b(?:fixes|closes|resolves) {_ISSUE_NUMBER_PATTERN}', 1)",
    targets="(FROM current_rows WHERE pull_request IS NULL)",
)

FIX_LINKS = f"""
WITH {_FIXING_LINKS}
SELECT src AS pull_request_id, dst AS issue_id,
       {utc_time(text_at("pull_request", "merged_at"))} IS NOT NULL AS merged,
       state AS issue_state, merged AND state IS NOT DISTINCT FROM 'open' AS left_open
FROM links WHERE pull_request IS NOT NULL"""

DUPLICATE_ROOTS = f"""
WITH RECURSIVE {_PARENT_LINKS},
rooted AS (
    SELECT src, dst AS root_id, 1 AS depth FROM links WHERE dst NOT IN (SELECT src FROM links)
    UNION ALL
    SELECT links.src, root_id, depth + 1 FROM links JOIN rooted ON links.dst = rooted.src
)
SELECT src AS issue_id, dst AS parent_id, root_id, depth, root_id IS NULL AS cyclic
FROM links LEFT JOIN rooted USING (src)"""

MENTION_COMPONENTS = f"""
WITH RECURSIVE {_ALL_LINKS},
both_ways AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reached AS (
    SELECT id, id AS origin FROM current_rows
    UNION
    SELECT dst, origin FROM reached JOIN both_ways ON src = id WHERE origin < dst
)
SELECT id AS issue_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY id"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""scores_{iteration + 1} AS MATERIALIZED (
        SELECT issue_id, in_links, out_links, 0.15 / count(*) OVER () + 0.85 * (
            coalesce(received, 0) + sum(if(out_links = 0, score, 0)) OVER () / count(*) OVER ()
        ) AS score
        FROM scores_{iteration} LEFT JOIN (
            SELECT dst AS issue_id, sum(score / out_links) AS received
            FROM links JOIN scores_{iteration} ON src = issue_id GROUP BY dst
        ) USING (issue_id)
    )""" for iteration in range(20))

MENTION_RANK = f"""
WITH {_ALL_LINKS},
scores_0 AS (
    SELECT id AS issue_id, (SELECT count(*) FROM links WHERE dst = id) AS in_links,
           (SELECT count(*) FROM links WHERE src = id) AS out_links, 1 / count(*) OVER () AS score
    FROM current_rows
),
{_PAGERANK_ITERATION_CTES}
FROM scores_20"""
