"""Pure-Python reference implementation of the validation rules, applied value by value."""

from __future__ import annotations

import json
import re
from datetime import UTC, datetime
from decimal import Decimal

from daybook.records import Field, Kind, Record

MALFORMED = object()
_ABSENT = object()
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?", re.ASCII
)
_JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def parse(text: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def check(document: object, schema: Record) -> tuple[dict | None, set[tuple]]:
    """Return the normalized wire-format record (None if invalid) and its violations.

    Each violation is a `(path, rule, expected, found)` tuple.
    """
    if not isinstance(document, dict):
        return None, {("$", "type", "object", _get_json_type(document))}
    violations: set[tuple] = set()
    normalized = _check_object(document, schema, "", violations)
    return (None if violations else normalized), violations


def _check_object(
    obj: dict, schema: Record, prefix: str, violations: set[tuple]
) -> dict:
    def get_field_value(field: Field) -> object:
        value = obj.get(field.wire_name, _ABSENT)
        return (
            obj.get(field.fallback, value)
            if value is None or value is _ABSENT
            else value
        )

    return {
        field.wire_name: _check_value(
            get_field_value(field), field, prefix + field.wire_name, violations
        )
        for field in schema.fields
    }


def _check_value(
    value: object, field: Field, path: str, violations: set[tuple]
) -> object:
    if value is None or value is _ABSENT:
        if field.required:
            violations.add((path, "required", field.kind, _get_json_type(value)))
        return None
    converted = _convert(value, field.kind)
    if converted is None:
        violations.add((path, "type", field.kind, _get_json_type(value)))
    elif field.allowed and converted not in field.allowed:
        violations.add((path, "enum", field.kind, "string"))
    elif field.record and field.kind is Kind.OBJECT:
        return _check_object(converted, field.record, f"{path}.", violations)
    elif field.record:
        element = Field("element", Kind.OBJECT, field.record)
        return [
            _check_value(item, element, f"{path}[{n}]", violations)
            for n, item in enumerate(converted)
        ]
    return converted


def _convert(value: object, kind: Kind) -> object:
    json_type = _get_json_type(value)
    if kind is Kind.LONG:
        integer_match = json_type == "string" and re.fullmatch("-?[0-9]+", value)
        is_integer = integer_match or (json_type == "number" and value == int(value))
        return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None
    if kind is Kind.BOOL:
        parsed_bool = (
            {"true": True, "false": False}.get(value) if json_type == "string" else None
        )
        return value if json_type == "boolean" else parsed_bool
    if kind is Kind.TIMESTAMP:
        return (
            _normalize_timestamp(value)
            if json_type == "string" and _TIMESTAMP_PATTERN.fullmatch(value)
            else None
        )
    return value if json_type == {Kind.TEXT: "string"}.get(kind, kind) else None


def _normalize_timestamp(text: str) -> str | None:
    try:
        parsed = datetime.fromisoformat(text)
        utc = parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
    except (ValueError, OverflowError):
        return None
    return f"{utc.isoformat()}Z"


def _get_json_type(value: object) -> str:
    if value is MALFORMED:
        return "malformed"
    return "absent" if value is _ABSENT else _JSON_TYPE_NAMES.get(type(value), "number")
