"""A fast pre-check on typed structs that proves most records, or most parts of a record, valid.

Typed JSON parsing rejects mistyped numbers, booleans and containers, so only nulls, timestamps,
enums and strings remain to be checked. A failed pre-check is inconclusive: the record may be valid.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from daybook.functions.json_values import matches_kind_sql
from daybook.functions.sql_text import name_sql, string_sql
from daybook.functions.times import utc_time_sql
from daybook.records import Kind, Record

# Matches strings that typed parsing may have coerced from a non-string JSON value.
_AMBIGUOUS_STRING_PATTERN = (
    r'(?s)^(?:\{.*\}|\[.*\]|true|false|-?\d+(?:\.\d+(?:E-?\d+)?)?|"-?Infinity")\z'
)


def valid_parts_sql(wire_struct: str, schema: Record) -> str:
    """Build SQL that flags each of `schema.parts` whose objects are all provably valid.

    The expression evaluates to an array of booleans, or null for a null struct.
    """
    occurrences = defaultdict(list)
    for part, structs in _find_nested_records(wire_struct, schema):
        occurrences[part].append(structs)
    checks = [
        f"forall(concat({', '.join(occurrences[part])}), _part -> _part IS NULL OR {_sound(part)})"
        for part in schema.parts
    ]
    return f"if({wire_struct} IS NULL, NULL, array({', '.join(checks)}))"


def _find_nested_records(
    value: str, schema: Record, in_array: bool = False
) -> Iterator[tuple[Record, str]]:
    """Yield `schema` and each nested schema, with SQL for the array of its structs in `value`."""
    yield schema, value if in_array else f"array({value})"
    for field in schema.fields:
        if field.record is not None:
            child = f"{value}.{name_sql(field.wire_name)}"
            is_array = field.kind is Kind.ARRAY
            if is_array:
                child = (
                    f"flatten(array_compact({child}))"
                    if in_array
                    else f"nvl({child}, array())"
                )
            yield from _find_nested_records(child, field.record, in_array or is_array)


def _sound(schema: Record) -> str:
    """Build a SQL predicate for whether the direct fields of struct `_part` are provably valid."""
    checks = []
    string_fields = []
    timestamp_fields = []
    for field in schema.fields:
        value = f"_part.{name_sql(field.wire_name)}"
        if field.required:
            checks.append(f"{value} IS NOT NULL")
        if field.fallback:
            checks.append(f"_part.{name_sql(field.fallback)} IS NULL")
        if field.untyped:
            is_allowed_null = (
                "false"
                if field.required
                else f"{value} IS NULL OR is_variant_null({value})"
            )
            checks.append(
                f"({is_allowed_null} OR {matches_kind_sql(value, field.kind)})"
            )
            # Typed parsing may have rounded a number, including inside a mixed-type array.
            checks.append(
                f"(schema_of_variant({value}) RLIKE 'DOUBLE|VARIANT') IS NOT TRUE"
            )
        elif field.kind is Kind.ARRAY:
            checks.append(f"exists({value}, _item -> _item IS NULL) IS NOT TRUE")
        elif field.allowed:
            enum_checks = [
                f"{value} = {string_sql(choice)}" for choice in field.allowed
            ]
            checks.append(f"({value} IS NULL OR {' OR '.join(enum_checks)})")
        elif field.kind is Kind.TEXT:
            string_fields.append(value)
        elif field.kind is Kind.TIMESTAMP:
            timestamp_fields.append(value)
    for values, needs_validation in (
        (string_fields, f"_text RLIKE {string_sql(_AMBIGUOUS_STRING_PATTERN)}"),
        (timestamp_fields, f"{utc_time_sql('_text')} IS NULL"),
    ):
        if values:
            checks.append(
                f"NOT exists(array({', '.join(values)}), _text -> _text IS NOT NULL AND {needs_validation})"
            )
    return " AND ".join(checks) or "true"
