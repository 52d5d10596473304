"""Synthetic issue records in wire format. All names, addresses and text are fictitious."""

from __future__ import annotations

from daybook.records import ISSUE, Field, Kind, Record

SAMPLE_TIMESTAMP = "2026-01-15T12:00:00Z"


def make_issue(issue_id: int = 1, **changes: object) -> dict:
    """Build a valid issue with only the required fields."""
    return sample(ISSUE) | {"id": issue_id, "number": issue_id} | changes


def make_full_issue(issue_id: int = 1, **changes: object) -> dict:
    """Build a valid issue with all fields populated, including nested fields."""
    return sample(ISSUE, full=True) | {"id": issue_id, "number": issue_id} | changes


def sample(schema: Record, *, full: bool = False) -> dict:
    fields = [field for field in schema.fields if field.required or full]
    return {field.wire_name: _sample_value(field, full) for field in fields}


def _sample_value(field: Field, full: bool) -> object:
    if field.record is not None and field.kind is Kind.ARRAY:
        return [sample(field.record, full=True) for _ in range(2 if full else 0)]
    if field.record is not None:
        return sample(field.record, full=full)
    return {
        Kind.TEXT: field.allowed[0] if field.allowed else f"some {field.name}",
        Kind.LONG: 7,
        Kind.DOUBLE: 0.5,
        Kind.BOOL: False,
        Kind.TIMESTAMP: SAMPLE_TIMESTAMP,
        Kind.ARRAY: [3, "three", None, {"deep": [0.25]}] if full else [],
        Kind.OBJECT: {"slug": "helper", "events": ["push"]},
    }[field.kind]
