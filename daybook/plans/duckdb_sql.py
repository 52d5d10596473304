"""Shared fragments of the DuckDB reference SQL used to verify the jobs in tests.

The SQL favors readability over performance and references the input tables by name.
Upper-case constants hold common table expressions (CTEs) and other reusable SQL fragments.
"""

from __future__ import annotations

from daybook.records import ISSUE, Kind

LATEST_FIRST = (
    "_loaded_at DESC NULLS FIRST, ingestion_date DESC, updated_at DESC NULLS LAST"
)
LOAD_TIME = "TIMESTAMP '2026-03-16 00:00:00'"
THROTTLED = (
    "((status_code = 429 OR (status_code = 403 AND ratelimit_remaining = '0')) IS TRUE)"
)


def value_at(json: str, path: str) -> str:
    keys = "".join(f'."{key}"' for key in path.split(".") if key)
    return f"json_extract(try_cast({json} AS JSON), '${keys}')"


def text_at(json: str, path: str = "") -> str:
    return f"json_extract_string({value_at(json, path)}, '$')"


def long_at(json: str, path: str = "") -> str:
    text = text_at(json, path)
    return f"""CASE
        WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT)
        WHEN json_type({value_at(json, path)}) = 'DOUBLE' AND try_cast({text} AS DOUBLE) % 1 = 0
        THEN try_cast(try_cast({text} AS DOUBLE) AS BIGINT) END"""


def bool_at(json: str, path: str = "") -> str:
    return (
        f"CASE {text_at(json, path)} WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def elements_at(json: str, path: str = "") -> str:
    return f"coalesce(json_extract({value_at(json, path)}, '$[*]'), [])"


def json_kind(json: str) -> str:
    return f"""CASE
        WHEN json_type({json}) = 'VARCHAR' THEN 'string'
        WHEN json_type({json}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type({json})) END"""


def utc_time(text: str) -> str:
    pattern = (
        r"^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$"
    )
    offset = f"""CASE WHEN ({text})[-6] IN ('+', '-')
        THEN try_cast(({text})[-6:-4] AS INT) * 60 + try_cast(({text})[-6] || ({text})[-2:] AS INT)
        ELSE 0 END"""
    return f"(try_cast(regexp_extract({text}, '{pattern}', 1) AS TIMESTAMP) - to_minutes({offset}))"


def normalized_timestamp_at(json: str, path: str = "") -> str:
    formatted = f"strftime({utc_time(text_at(json, path))}, '%Y-%m-%dT%H:%M:%S.%fZ')"
    return f"replace({formatted}, '.000000', '')"


def latest(table: str, keys: str = "id", order_by: str = LATEST_FIRST) -> str:
    return f"FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


ROWS_WITH_ID = "(FROM issue_history WHERE id IS NOT NULL)"
CURRENT_ROWS = f"current_rows AS ({latest(ROWS_WITH_ID)})"
DAILY_ROWS = f"daily_rows AS ({latest(ROWS_WITH_ID, 'id, ingestion_date')})"
LAST_DAY = "(SELECT max(ingestion_date) FROM issue_history)"
LABEL_NAMES = f"list_distinct(list_transform({elements_at('labels')}, lambda l: {text_at('l', 'name')}))"

_RECORDS_BY_PATH = {
    "": ISSUE,
    "milestone.creator": ISSUE["milestone"].record["creator"].record,
    **{field.name: field.record for field in ISSUE.fields if field.record is not None},
}
_ARRAY_FIELDS = [
    field.name for field in ISSUE.fields if field.record and field.kind is Kind.ARRAY
]
_FIELDS = ", ".join(
    f"('{path}', '{field.wire_name}', '{field.kind}', {field.required}, {bool(field.allowed)})"
    for path, record in _RECORDS_BY_PATH.items()
    for field in record.fields
)
_NESTED_RECORDS = " UNION ALL ".join(
    (
        f"""SELECT doc_id, '{path}', '{path}[' || (n - 1) || '].', part, true
        FROM docs, unnest({elements_at("doc", path)}) WITH ORDINALITY AS elements(part, n)"""
        if path in _ARRAY_FIELDS
        else f"""SELECT doc_id, '{path}', ltrim('{path}.', '.'), {value_at("doc", path)}, false
        FROM docs"""
    )
    for path in _RECORDS_BY_PATH
)

# Requires a `docs(doc_id, doc)` relation, where `doc` is JSON or null.
VIOLATIONS = f"""
fields(place, name, expected, required, is_state) AS (VALUES {_FIELDS}),
parts(doc_id, place, prefix, part, is_element) AS ({_NESTED_RECORDS}),
slots AS (
    SELECT doc_id, prefix || name AS path, expected, required, is_state,
           json_extract(part, '$."' || name || '"') AS content
    FROM parts JOIN fields USING (place) WHERE json_type(part) = 'OBJECT'
    UNION ALL
    SELECT doc_id, rtrim(prefix, '.'), 'object', true, false, part FROM parts WHERE is_element
),
judged AS (
    SELECT doc_id, path, expected, coalesce({json_kind("content")}, 'absent') AS found,
           {text_at("content")} AS value,
           CASE WHEN found IN ('absent', 'null') THEN if(required, 'required', NULL)
                WHEN CASE expected WHEN 'text' THEN found <> 'string'
                                   WHEN 'long' THEN {long_at("content")} IS NULL
                                   WHEN 'bool' THEN {bool_at("content")} IS NULL
                                   WHEN 'ts' THEN {utc_time("value")} IS NULL
                                   ELSE found <> expected END THEN 'type'
                WHEN is_state AND value NOT IN ('open', 'closed') THEN 'enum' END AS rule
    FROM slots
),
violations AS (
    FROM judged WHERE rule IS NOT NULL
    UNION ALL
    SELECT doc_id, '$', 'object', coalesce({json_kind("doc")}, 'malformed'), NULL, 'type'
    FROM docs WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
),
checked AS (SELECT *, doc_id NOT IN (SELECT doc_id FROM violations) AS valid FROM docs)"""

VALIDATED_PAYLOADS = f"""
docs AS (SELECT *, payload_id AS doc_id, try_cast(payload AS JSON) AS doc FROM issue_payloads),
{VIOLATIONS}"""

VALIDATED_ELEMENTS = f"""
docs AS (
    SELECT response_id, (n - 1)::INT AS position, response_id || '/' || n AS doc_id, doc
    FROM api_responses, unnest({elements_at("body")}) WITH ORDINALITY AS elements(doc, n)
),
{VIOLATIONS}"""
