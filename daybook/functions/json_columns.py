"""Typed access to nested records stored as JSON strings in the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructField, StructType

from daybook.functions.json_values import VARIANT_TYPE, parse_json_sql, scalar_sql
from daybook.functions.sql_text import let_sql, name_sql, string_sql, struct_sql
from daybook.records import Record


def raw_keys_sql(path: str, keys: Sequence[str]) -> str:
    """Extract `keys` from the object at `path` as a struct of variants; null if there is no object.

    `path` is a JSON column name or a dotted path into one, such as `milestone.creator`.
    """
    column, *nested_keys = path.split(".")
    schema = _variant_schema(keys)
    for key in reversed(nested_keys):
        schema = StructType([StructField(key, schema)])
    return ".".join(
        [parse_json_sql(name_sql(column), schema), *map(name_sql, nested_keys)]
    )


def json_keys(path: str, record: Record, keys: Sequence[str]) -> Column:
    """Parse the object at `path` once and return `keys` as a struct typed according to `record`.

    A field is null if there is no object, or if its value is missing, null or invalid for its type.
    """
    return expr(
        let_sql("_keys", raw_keys_sql(path, keys), _typed_struct_sql(record, keys))
    )


def parse_json_array(column: str, record: Record, keys: Sequence[str]) -> Column:
    """Parse each element of a JSON array as `json_keys` does. Non-arrays yield an empty array."""
    schema = ArrayType(_variant_schema(keys))
    quoted_column = name_sql(column)
    # The slower fallback is only evaluated for arrays that contain a non-object element.
    fallback = f"try_variant_get({parse_json_sql(quoted_column)}, '$', {string_sql(schema.json())})"
    elements = f"coalesce({parse_json_sql(quoted_column, schema)}, {fallback}, array())"
    return expr(f"transform({elements}, _keys -> {_typed_struct_sql(record, keys)})")


def _variant_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(key, VARIANT_TYPE) for key in keys])


def _typed_struct_sql(record: Record, keys: Sequence[str]) -> str:
    return struct_sql(
        {key: scalar_sql(f"_keys.{name_sql(key)}", record[key].kind) for key in keys}
    )
