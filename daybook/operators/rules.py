"""The validation rules of a record schema, generated as Spark SQL expressions over a variant.

There are three rules, applied at every nesting level:

* `required`: a required field, or an element of an array of records, is missing or null;
* `type`: a non-null value does not match its field's type;
* `enum`: a string is not among its field's allowed values.

Nothing is reported inside a missing, null or wrongly typed value, and unknown keys are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from daybook.functions.json_values import matches_kind_sql, key_path, kind_sql
from daybook.functions.sql_text import let_sql, string_sql, struct_sql
from daybook.records import Kind, Record

_FIELD_MAP_TYPE = (
    "map<string, struct<kind: string, required: boolean, allowed: array<string>>>"
)
_NULL_STRING_SQL = "cast(NULL AS string)"


def violations_sql(document: str, schema: Record, sound_parts: str) -> str:
    """Build SQL for a variant's violations, as `array<struct<path, rule, expected, found, value>>`.

    `found` is the value's JSON kind, `absent`, or `malformed` for a document that did not parse.
    `value` is set for the `enum` rule only. Parts flagged as valid in `sound_parts` are skipped.
    """
    root_violation = _violation_sql(
        "'$'", "'type'", "'object'", f"coalesce({kind_sql(document)}, 'malformed')"
    )
    element_violation = _violation_sql(
        "rtrim('.', _object.prefix)",
        "if(is_variant_null(_object.stray), 'required', 'type')",
        "'object'",
        kind_sql("_object.stray"),
    )
    object_violations = (
        f"CASE WHEN _object.members IS NOT NULL THEN {_field_violations_sql()}"
        f" WHEN _object.stray IS NOT NULL THEN array({element_violation}) ELSE array() END"
    )
    objects = _expected_objects_sql(document, schema, sound_parts)
    return (
        f"if({matches_kind_sql(document, Kind.OBJECT)},"
        f" flatten(transform({objects}, _object -> {object_violations})), array({root_violation}))"
    )


def unknown_keys_sql(document: str, schema: Record) -> str:
    """Build SQL for a variant's distinct keys not in the schema, as `array<struct<path, kind>>`."""
    unknown_keys = "array_except(map_keys(_object.members), map_keys(_object.fields))"
    key_struct = struct_sql(
        {
            "path": r"concat(regexp_replace(_object.prefix, r'\[\d+\]', '[]'), _key)",
            "kind": kind_sql("_object.members[_key]"),
        }
    )
    return (
        f"array_distinct(flatten(transform({_expected_objects_sql(document, schema)},"
        f" _object -> coalesce(transform({unknown_keys}, _key -> {key_struct}), array()))))"
    )


def _expected_objects_sql(
    document: str, schema: Record, skipped_parts: str | None = None
) -> str:
    """Build SQL that lists every path in a variant where the schema expects an object.

    Each entry has the path `prefix`, the expected `fields`, the actual `members` (null if there is
    no object) and, for a non-object array element, its value in `stray`. The rules are then
    generated once for all entries, which keeps the plan small however large the schema is.
    """
    parts = schema.parts

    def walk_objects(
        root: str, root_prefix: str, keys: Sequence[str], part: Record, depth: int
    ) -> Iterator[str]:
        """Yield entry arrays for the object at `keys` in `root`, whose path is `root_prefix`."""
        path = "".join(f"{key}." for key in keys)
        members = f"try_variant_get({root}, {key_path(*keys)}, 'map<string, variant>')"
        is_skipped = (
            f"{skipped_parts}[{parts.index(part)}]" if skipped_parts else "false"
        )
        is_invalid_element = (
            f"NOT {matches_kind_sql(root, Kind.OBJECT)}"
            if depth > 0 and not keys
            else "false"
        )
        entry = {
            "prefix": f"concat({root_prefix}, {string_sql(path)})",
            "fields": _field_map_sql(part),
            "members": f"if({is_skipped}, NULL, {_with_fallbacks_sql(members, part)})",
            "stray": f"if({is_invalid_element}, {root}, NULL)",
        }
        yield f"array({struct_sql(entry)})"
        for field in part.fields:
            child_keys = (*keys, field.wire_name)
            if field.record is not None and field.kind is Kind.OBJECT:
                yield from walk_objects(
                    root, root_prefix, child_keys, field.record, depth
                )
            elif field.record is not None:
                element = f"_element{depth}"
                index = f"_index{depth}"
                prefix = f"concat({root_prefix}, {string_sql(path + field.wire_name)}, '[', {index}, '].')"
                child_entries = ", ".join(
                    walk_objects(element, prefix, (), field.record, depth + 1)
                )
                elements = f"try_variant_get({root}, {key_path(*child_keys)}, 'array<variant>')"
                yield (
                    f"flatten(transform(coalesce({elements}, array()),"
                    f" ({element}, {index}) -> concat({child_entries})))"
                )

    entries = walk_objects(document, string_sql(""), (), schema, depth=0)
    return f"concat({', '.join(entries)})"


def _with_fallbacks_sql(members: str, schema: Record) -> str:
    """Build SQL that fills an object's missing or null members from their fallback keys."""
    for field in schema.fields:
        if field.fallback:
            key = string_sql(field.wire_name)
            fallback = f"_sent[{string_sql(field.fallback)}]"
            needs_fallback = f"_sent[{key}] IS NULL OR is_variant_null(_sent[{key}])"
            filled = f"map_concat(map_filter(_sent, (_k, _v) -> _k <> {key}), map({key}, {fallback}))"
            members = let_sql(
                "_sent",
                members,
                f"if(({needs_fallback}) AND {fallback} IS NOT NULL, {filled}, _sent)",
            )
    return members


def _field_map_sql(schema: Record) -> str:
    fields = {
        field.wire_name: {
            "kind": field.kind,
            "required": field.required,
            "allowed": field.allowed or None,
        }
        for field in schema.fields
    }
    return f"from_json({string_sql(json.dumps(fields))}, '{_FIELD_MAP_TYPE}')"


def _field_violations_sql() -> str:
    """Build SQL for the violations among the members of `_object`."""
    type_checks = " ".join(
        f"WHEN '{kind}' THEN {matches_kind_sql('_value', kind)}" for kind in Kind
    )

    def build_violation(rule: str, value: str = _NULL_STRING_SQL) -> str:
        found = f"coalesce({kind_sql('_value')}, 'absent')"
        return _violation_sql(
            "concat(_object.prefix, _key)", f"'{rule}'", "_field.kind", found, value
        )

    field_result = (
        "CASE WHEN _field IS NULL OR _value IS NULL OR is_variant_null(_value)"
        f" THEN if(_field.required, {build_violation('required')}, NULL)"
        f" WHEN NOT CASE _field.kind {type_checks} END THEN {build_violation('type')}"
        " WHEN NOT array_contains(_field.allowed, cast(_value AS string))"
        f" THEN {build_violation('enum', 'cast(_value AS string)')} END"
    )
    results = f"map_zip_with(_object.fields, _object.members, (_key, _field, _value) -> {field_result})"
    return f"array_compact(map_values({results}))"


def _violation_sql(
    path: str, rule: str, expected: str, found: str, value: str = _NULL_STRING_SQL
) -> str:
    return struct_sql(
        {
            "path": path,
            "rule": rule,
            "expected": expected,
            "found": found,
            "value": value,
        }
    )
