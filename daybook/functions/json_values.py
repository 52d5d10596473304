"""Strict JSON parsing and type conversion for individual JSON values.

Spark's built-in readers are lenient: they ignore trailing content after the first value, and
variant casts coerce `1.5` and `true` to the integer 1. These expressions return null instead.
"""

from __future__ import annotations

import secrets

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from daybook.functions.json_numbers import (
    TAG_PATTERN,
    protect_numbers_sql,
    restore_numbers_sql,
)
from daybook.functions.sql_text import let_sql, string_sql
from daybook.functions.times import utc_time_sql
from daybook.records import Kind

VARIANT_TYPE = VariantType()
VARIANT_ARRAY_TYPE = ArrayType(VARIANT_TYPE)

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'unreadable')"
)
# Random so that input cannot forge the end of the envelope.
_SENTINEL_KEY = secrets.token_hex(16)


def parse_json_sql(
    text: str, data_type: DataType = VARIANT_TYPE, *, exact: bool = True
) -> str:
    """Parse `text` as exactly one RFC 8259 value of `data_type`; null if it is anything else.

    The text is wrapped in an envelope whose trailing sentinel parses correctly only if the text is
    a single complete value. With `exact`, numeric precision is preserved by `json_numbers`, so read
    the resulting variants with the functions below, which handle its encoding. Otherwise, unsafe
    numbers become doubles, which saves a pass over the text.
    """
    envelope_schema = StructType(
        [
            StructField("parts", MapType(StringType(), ArrayType(data_type))),
            StructField("unreadable", StringType()),
        ]
    )
    wrapped = (
        f"""concat('{{"parts":{{"value":[', {text}, '],"{_SENTINEL_KEY}":[]}}}}')"""
    )
    if exact:
        wrapped = protect_numbers_sql(wrapped)
    return let_sql(
        "_envelope",
        f"from_json({wrapped}, {string_sql(envelope_schema.json())}, {_STRICT_OPTIONS})",
        "if(_envelope.unreadable IS NULL"
        f" AND map_keys(_envelope.parts) = array('value', '{_SENTINEL_KEY}')"
        " AND size(_envelope.parts['value']) = 1, _envelope.parts['value'][0], NULL)",
    )


def key_path(*keys: str) -> str:
    """Build a JSON path literal for the nested object `keys` of a variant."""
    return string_sql("$" + "".join(f'["{key}"]' for key in keys))


def kind_sql(value: str) -> str:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    return (
        f"if({_is_tagged_sql(value)}, 'number',"
        " map('VOI', 'null', 'BOO', 'boolean', 'BIG', 'number', 'DEC', 'number', 'STR', 'string',"
        f" 'ARR', 'array', 'OBJ', 'object')[left(schema_of_variant({value}), 3)])"
    )


def _is_tagged_sql(value: str) -> str:
    return f"{_text_sql(value)} RLIKE {string_sql(TAG_PATTERN)}"


def _text_sql(value: str) -> str:
    return f"try_cast({value} AS string)"


def _long_sql(value: str) -> str:
    # Integer-valued decimals are formatted without a fractional part, so they match too.
    return rf"try_cast(regexp_extract({_text_sql(value)}, r'^-?[0-9]+\z', 0) AS bigint)"


def _double_sql(value: str) -> str:
    # JSON has no literals for NaN, Infinity or -Infinity, so they are encoded as strings.
    return (
        f"if({kind_sql(value)} = 'number'"
        f" OR {_text_sql(value)} IN ('NaN', 'Infinity', '-Infinity'),"
        f" try_cast({value} AS double), NULL)"
    )


def _bool_sql(value: str) -> str:
    return f"map('true', true, 'false', false)[{_text_sql(value)}]"


def _timestamp_sql(value: str) -> str:
    return utc_time_sql(_text_sql(value))


_SCALAR_READERS = {
    Kind.TEXT: lambda value: restore_numbers_sql(_text_sql(value)),
    Kind.LONG: _long_sql,
    Kind.DOUBLE: _double_sql,
    Kind.BOOL: _bool_sql,
    Kind.TIMESTAMP: _timestamp_sql,
}


def scalar_sql(value: str, kind: Kind) -> str:
    """Cast a variant to a scalar of `kind`, returning null if it is incompatible.

    LONG accepts integers and digit strings. BOOL accepts booleans, `"true"` and `"false"`. TEXT
    accepts any value and returns non-strings as JSON text.
    """
    return _SCALAR_READERS[kind](value)


def matches_kind_sql(value: str, kind: Kind) -> str:
    """Check whether a variant is valid for a field of `kind`. Here, TEXT accepts only strings."""
    if kind is Kind.TEXT:
        return (
            f"(schema_of_variant({value}) <=> 'STRING' AND NOT {_is_tagged_sql(value)})"
        )
    # Casting to an empty struct is much cheaper than inferring an object's or array's schema.
    if kind is Kind.OBJECT:
        return f"try_cast({value} AS struct<>) IS NOT NULL"
    if kind is Kind.ARRAY:
        return f"try_cast({value} AS array<struct<>>) IS NOT NULL"
    return f"{scalar_sql(value, kind)} IS NOT NULL"
