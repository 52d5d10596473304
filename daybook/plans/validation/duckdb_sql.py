"""DuckDB SQL equivalents of the validation queries."""

from __future__ import annotations

from daybook.plans.duckdb_sql import (
    VALIDATED_PAYLOADS,
    elements_at,
    json_kind,
    long_at,
    normalized_timestamp_at,
    text_at,
    utc_time,
)

PAGE_ELEMENTS = f"""
WITH pages AS (
    SELECT response_id, json_type(try_cast(body AS JSON)) AS kind, {elements_at("body")} AS elements
    FROM api_responses WHERE status_code = 200
)
SELECT response_id, (n - 1)::INT AS position, 'record' AS status,
       {long_at("doc", "id")} AS issue_id, doc::VARCHAR AS record
FROM pages, unnest(elements) WITH ORDINALITY AS numbered(doc, n)
UNION ALL
SELECT response_id, NULL,
       CASE WHEN kind = 'ARRAY' THEN 'empty' WHEN kind IS NULL THEN 'malformed'
            ELSE 'not_array' END,
       NULL, NULL
FROM pages WHERE len(elements) = 0"""

MISSING_FIELDS = f"""
WITH {VALIDATED_PAYLOADS}
SELECT doc_id AS payload_id, path, found AS problem FROM violations WHERE rule = 'required'"""

MISTYPED_VALUES = f"""
WITH {VALIDATED_PAYLOADS}
SELECT doc_id AS payload_id, path, expected, found FROM violations WHERE rule = 'type'"""

UNKNOWN_STATES = f"""
WITH {VALIDATED_PAYLOADS}
SELECT doc_id AS payload_id, path, value FROM violations WHERE rule = 'enum'"""

NORMALISED_TIMES = f"""
WITH {VALIDATED_PAYLOADS}
SELECT payload_id, path, {normalized_timestamp_at("content")} AS iso_text,
       {utc_time(text_at("content"))} AS utc_time
FROM slots JOIN checked USING (doc_id)
WHERE valid AND expected = 'ts' AND {text_at("content")} IS NOT NULL"""

UNKNOWN_KEYS = rf"""
WITH {VALIDATED_PAYLOADS},
sent AS (
    SELECT doc_id, place, prefix, part, unnest(json_keys(part)) AS name
    FROM parts WHERE json_type(part) = 'OBJECT'
),
unknown AS (
    SELECT doc_id, regexp_replace(prefix, '\d+', '') || name AS path,
           json_extract(part, '$."' || name || '"') AS content
    FROM sent ANTI JOIN fields USING (place, name)
)
SELECT path, {json_kind("content")} AS kind, count(DISTINCT doc_id) AS payloads,
       count(DISTINCT repository) AS repositories, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM unknown JOIN docs USING (doc_id) GROUP BY ALL"""

BATCH_VALIDATION_RESULTS = f"""
WITH {VALIDATED_PAYLOADS}
SELECT batch_id, count(*) AS records, count(*) FILTER (NOT valid) AS invalid_records,
       min(payload_id) FILTER (NOT valid) AS first_bad_payload_id, bool_and(valid) AS accepted,
       if(accepted, records, 0) AS rows_written
FROM checked GROUP BY batch_id"""

PAYLOAD_DESTINATIONS = f"""
WITH {VALIDATED_PAYLOADS},
listed AS (
    SELECT doc_id, list_sort(list(path || ':' || rule)) AS broken FROM violations GROUP BY ALL
)
SELECT payload_id, fetched_at::DATE AS ingestion_date,
       if(valid, 'landed', 'quarantined') AS destination, {long_at("doc", "id")} AS issue_id,
       coalesce(broken, []) AS violations
FROM checked LEFT JOIN listed USING (doc_id)"""
