"""Validate JSON strings against a record schema, without shuffles or Python UDFs.

Nearly all records are valid, so each is first parsed directly into its typed struct. Only records
that this fast path cannot prove valid are parsed again as variants, and only the parts that failed
the pre-check are then validated rule by rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, sort_array, transform
from pyspark.sql.types import ArrayType

from daybook.functions.json_values import VARIANT_ARRAY_TYPE, parse_json_sql
from daybook.functions.sql_text import let_sql, name_sql, string_sql, struct_sql
from daybook.functions.times import iso_text_sql
from daybook.operators.forms import json_text_sql, landed_sql, require_columns
from daybook.operators.rules import violations_sql
from daybook.operators.screening import valid_parts_sql
from daybook.records import Kind, Record


def validate_records(df: DataFrame, column: str, schema: Record) -> DataFrame:
    """Validate a column that contains one JSON record per row.

    Adds `violations` (see `violations_sql`), `valid`, and `record`: the record in landed form,
    null unless it is valid.
    """
    json_col = name_sql(column)
    typed = parse_json_sql(json_col, schema.wire_type, exact=False)
    return _add_validation_columns(df, typed, parse_json_sql(json_col), schema)


def validate_columns(df: DataFrame, schema: Record) -> DataFrame:
    """Validate a table with one typed column per field; the output matches `validate_records`.

    Nested fields are wire-format JSON string columns. Malformed JSON is a `type` violation.
    """
    require_columns(df, schema.names)
    typed, untyped, parse_checks = {}, {}, ["true"]
    for field in schema.fields:
        column = name_sql(field.name)
        key = field.wire_name
        typed[key] = untyped[key] = (
            iso_text_sql(column) if field.kind is Kind.TIMESTAMP else column
        )
        if field.kind in (Kind.OBJECT, Kind.ARRAY):
            typed[key] = parse_json_sql(
                column, field.nested_type(wire=True), exact=False
            )
            untyped[key] = (
                f"coalesce({parse_json_sql(column)}, cast({column} AS variant))"
            )
            parse_checks.append(
                f"({column} IS NULL OR _row.{name_sql(key)} IS NOT NULL)"
            )
    struct = let_sql(
        "_row", struct_sql(typed), f"if({' AND '.join(parse_checks)}, _row, NULL)"
    )
    return _add_validation_columns(
        df, struct, parse_json_sql(json_text_sql(struct_sql(untyped))), schema
    )


def validate_pages(pages_df: DataFrame, column: str, schema: Record) -> DataFrame:
    """Validate a column that contains a JSON array of records per row.

    Adds `is_array`, the `violations` of all elements, `valid`, and `records`: the elements in
    landed form, null unless the whole page is valid.
    """
    json_col = name_sql(column)
    typed = parse_json_sql(json_col, ArrayType(schema.wire_type), exact=False)
    results = _validation_results_sql(
        typed, parse_json_sql(json_col, VARIANT_ARRAY_TYPE), schema
    )
    is_valid = "size(flatten(_verdicts.violations)) <=> 0"
    records = f"transform(_verdicts, _verdict -> {landed_sql('_verdict.wire', schema)})"
    return (
        pages_df.selectExpr("*", f"inline(array(struct({results}))) AS _verdicts")
        .selectExpr(
            "*",
            "_verdicts IS NOT NULL AS is_array",
            "coalesce(flatten(_verdicts.violations), array()) AS violations",
            f"{is_valid} AS valid",
            f"if({is_valid}, {records}, NULL) AS records",
        )
        .drop("_verdicts")
    )


def format_violations(column: str = "violations") -> Column:
    """Format violations as sorted `path:rule` strings, such as `labels[0].id:type`."""
    return sort_array(transform(column, lambda v: concat_ws(":", v["path"], v["rule"])))


def _add_validation_columns(
    df: DataFrame, typed: str, variant: str, schema: Record
) -> DataFrame:
    results = _validation_results_sql(f"array({typed})", f"array({variant})", schema)
    # A generator runs once per row, whereas a projection is inlined into every downstream filter.
    return (
        df.selectExpr("*", f"inline({results}) AS (_wire, violations)")
        .selectExpr(
            "*",
            "size(violations) = 0 AS valid",
            f"if(size(violations) = 0, {landed_sql('_wire', schema)}, NULL) AS record",
        )
        .drop("_wire")
    )


def _validation_results_sql(
    typed_items: str, variant_items: str, schema: Record
) -> str:
    """Build SQL for one `struct<wire, violations>` per item.

    `typed_items` and `variant_items` are the same JSON array, parsed as structs and as variants.
    """
    valid_template = "named_struct('wire', {}, 'violations', array())"
    coerced = f"try_variant_get(_document, '$', {string_sql(schema.wire_type.json())})"
    full_validation = let_sql(
        "_broken",
        violations_sql("_document", schema, sound_parts="_sound[_at]"),
        struct_sql(
            {"wire": f"if(size(_broken) = 0, {coerced}, NULL)", "violations": "_broken"}
        ),
    )
    results = (
        "if(forall(_sound, _parts -> array_min(_parts)),"
        f" transform(_typed, _struct -> {valid_template.format('_struct')}),"
        f" transform({variant_items}, (_document, _at) ->"
        f" if(array_min(_sound[_at]), {valid_template.format('_typed[_at]')}, {full_validation})))"
    )
    valid_parts = f"transform(_typed, _struct -> {valid_parts_sql('_struct', schema)})"
    return let_sql("_typed", typed_items, let_sql("_sound", valid_parts, results))
