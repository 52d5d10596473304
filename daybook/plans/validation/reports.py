"""Reports over a table of JSON payloads, for any record schema."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from daybook.functions.json_numbers import restore_numbers_sql
from daybook.functions.json_values import (
    VARIANT_ARRAY_TYPE,
    key_path,
    parse_json_sql,
    scalar_sql,
)
from daybook.functions.sql_text import let_sql, name_sql, string_sql
from daybook.functions.times import utc_time_sql
from daybook.operators.rules import unknown_keys_sql
from daybook.operators.validation import validate_records
from daybook.records import Kind, Record


def find_violations(payloads_df: DataFrame, schema: Record, rule: str) -> DataFrame:
    """Return one row `(payload_id, path, expected, found, value)` per violation of `rule`."""
    return (
        validate_records(
            payloads_df,
            "payload",
            _prune_to_enum_fields(schema) if rule == "enum" else schema,
        )
        .selectExpr("payload_id", "inline(violations)")
        .filter(col("rule") == rule)
        .drop("rule")
    )


def extract_timestamps(payloads_df: DataFrame, schema: Record) -> DataFrame:
    """Extract timestamps from valid payloads as ISO strings and UTC values, skipping arrays."""
    map_entries = ", ".join(
        f"{string_sql('.'.join(path))}, record.{'.'.join(map(name_sql, path))}"
        for path in _timestamp_paths(schema)
    )
    return (
        validate_records(payloads_df, "payload", schema)
        .selectExpr("payload_id", f"explode(map({map_entries})) AS (path, iso_text)")
        .filter("iso_text IS NOT NULL")
        .selectExpr("*", f"{utc_time_sql('iso_text')} AS utc_time")
    )


def find_unknown_keys(payloads_df: DataFrame, schema: Record) -> DataFrame:
    """Summarize payload keys that are not in the schema, which validation silently drops."""
    keys = let_sql(
        "_document", parse_json_sql("payload"), unknown_keys_sql("_document", schema)
    )
    return (
        payloads_df.selectExpr("repository", "fetched_at", f"inline({keys})")
        .groupBy("path", "kind")
        .agg(
            count("*").alias("payloads"),
            count_distinct("repository").alias("repositories"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def explode_pages(pages_df: DataFrame, id_key: str) -> DataFrame:
    """Explode each page's `body` into one row per element, valid or not, with `id_key` as a long.

    A page without elements produces a single row whose `status` gives the reason.
    """
    empty_reason_sql = f"""
        CASE WHEN elements IS NOT NULL THEN 'empty'
             WHEN {parse_json_sql("body")} IS NULL THEN 'malformed'
             ELSE 'not_array' END
    """
    record_id_sql = let_sql(
        "_id",
        f"try_variant_get(element, {key_path(id_key)})",
        scalar_sql("_id", Kind.LONG),
    )
    return (
        pages_df.selectExpr(
            "response_id",
            "body",
            f"{parse_json_sql('body', VARIANT_ARRAY_TYPE)} AS elements",
        )
        .selectExpr("response_id", "elements", f"{empty_reason_sql} AS why_none")
        .selectExpr(
            "response_id",
            "why_none",
            "posexplode_outer(elements) AS (position, element)",
        )
        .selectExpr(
            "response_id",
            "position",
            "if(position IS NULL, why_none, 'record') AS status",
            f"{record_id_sql} AS record_id",
            f"{restore_numbers_sql('to_json(element)')} AS record",
        )
    )


def _prune_to_enum_fields(schema: Record) -> Record:
    """Prune a schema to the fields that can violate the enum rule, so the parser skips the rest."""
    fields = [
        replace(
            field,
            required=False,
            record=field.record and _prune_to_enum_fields(field.record),
        )
        for field in schema.fields
    ]
    return Record.of(
        *(f for f in fields if f.allowed or (f.record and f.record.fields))
    )


def _timestamp_paths(schema: Record) -> Iterator[tuple[str, ...]]:
    for field in schema.fields:
        if field.kind is Kind.TIMESTAMP:
            yield (field.name,)
        elif field.kind is Kind.OBJECT and field.record is not None:
            yield from ((field.name, *path) for path in _timestamp_paths(field.record))
