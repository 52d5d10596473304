"""Convert records between wire, landed and warehouse form. All conversions are projections."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from daybook.functions.json_numbers import restore_numbers_sql
from daybook.functions.json_values import parse_json_sql, scalar_sql
from daybook.functions.sql_text import name_sql, struct_sql
from daybook.functions.times import normalize_timestamp_sql, time_literal, utc_time_sql
from daybook.records import DAY, LOADED_AT, Field, Kind, Record

_WIRE_KINDS = {Kind.TIMESTAMP: Kind.TEXT}


def json_text_sql(value: str) -> str:
    """Build SQL that serializes `value` to JSON, keeping null fields. A null input stays null."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def landed_sql(wire_struct: str, record: Record) -> str:
    """Build SQL that converts a valid wire-form struct to landed form.

    The result uses stored field names, UTC timestamp strings and JSON for untyped values.
    """

    def convert_field(field: Field, value: str) -> str:
        if field.record is not None:
            return _convert_nested(field, value, landed_sql)
        if field.fallback:
            fallback = f"{wire_struct}.{name_sql(field.fallback)}"
            value = f"coalesce({value}, {scalar_sql(fallback, _WIRE_KINDS.get(field.kind, field.kind))})"
        if field.kind is Kind.TIMESTAMP:
            return normalize_timestamp_sql(value)
        return scalar_sql(value, Kind.TEXT) if field.untyped else value

    return struct_sql(
        {
            field.name: convert_field(
                field, f"{wire_struct}.{name_sql(field.wire_name)}"
            )
            for field in record.fields
        }
    )


def to_wire_json(landed_struct: str, record: Record) -> Column:
    """Serialize a landed-form struct column to the wire-form JSON that validation accepts."""
    return expr(
        restore_numbers_sql(json_text_sql(_wire_sql(name_sql(landed_struct), record)))
    )


def to_warehouse_form(
    landed: DataFrame, record: Record, loaded_at: datetime
) -> DataFrame:
    """Parse top-level timestamps, encode nested values as JSON and add the load timestamp.

    Unparseable timestamps become null; find those rows first with `has_invalid_timestamp`.
    """
    require_columns(landed, [*record.names, DAY])
    columns = [
        f"{_warehouse_sql(field)} AS {name_sql(field.name)}" for field in record.fields
    ]
    return landed.selectExpr(*columns, DAY).withColumn(
        LOADED_AT, time_literal(loaded_at)
    )


def has_invalid_timestamp(record: Record) -> Column:
    """Return whether a landed row has a non-null top-level timestamp that cannot be parsed."""
    columns = [
        name_sql(field.name) for field in record.fields if field.kind is Kind.TIMESTAMP
    ]
    conditions = [
        f"({col} IS NOT NULL AND {utc_time_sql(col)} IS NULL)" for col in columns
    ]
    return expr(" OR ".join(conditions) or "false")


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Raise on missing columns. Spark would resolve a missing `user` to the session's user name."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def _wire_sql(landed_struct: str, record: Record) -> str:
    def convert_field(field: Field, value: str) -> str:
        if field.record is not None:
            return _convert_nested(field, value, _wire_sql)
        return parse_json_sql(value) if field.untyped else value

    return struct_sql(
        {
            field.wire_name: convert_field(
                field, f"{landed_struct}.{name_sql(field.name)}"
            )
            for field in record.fields
        }
    )


def _convert_nested(
    field: Field, value: str, convert: Callable[[str, Record], str]
) -> str:
    if _same_in_both_forms(field.record):
        return value
    if field.kind is Kind.ARRAY:
        element = f"if(_item IS NULL, NULL, {convert('_item', field.record)})"
        return f"transform({value}, _item -> {element})"
    return f"if({value} IS NULL, NULL, {convert(value, field.record)})"


def _same_in_both_forms(record: Record) -> bool:
    return all(
        field.alias is None
        and field.fallback is None
        and not field.untyped
        and field.kind is not Kind.TIMESTAMP
        and (field.record is None or _same_in_both_forms(field.record))
        for field in record.fields
    )


def _warehouse_sql(field: Field) -> str:
    column = name_sql(field.name)
    if field.kind is Kind.TIMESTAMP:
        return utc_time_sql(column)
    if field.quoted:
        return json_text_sql(f"cast({column} AS variant)")
    return json_text_sql(column) if field.record is not None else column
