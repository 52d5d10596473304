"""Erase accounts from every nested user field in stored issue snapshots.

User fields are discovered from the record schema. They may be stored as structs (landing layer)
or as JSON strings (warehouse).
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode
from pyspark.sql.types import StringType, StructType

from daybook.functions.json_numbers import restore_numbers_sql
from daybook.functions.json_values import key_path, parse_json_sql, scalar_sql
from daybook.functions.sql_text import let_sql, name_sql, string_sql, struct_sql
from daybook.operators.partitioning import lookup_join, row_identity
from daybook.records import DAY, ISSUE, Field, Kind, Record
from daybook.records.issue import USER
from daybook.scratch import materialize, scratch_scope
from daybook.stores.daily import DailyPartitionedTable, collect_distinct_dates

log = logging.getLogger(__name__)

PLACEHOLDER = dict.fromkeys(USER.names, "") | {
    "id": 0,
    "login": "erased",
    "site_admin": False,
}
_PLACEHOLDER_JSON = string_sql(json.dumps(PLACEHOLDER))


def extract_account_ids(schema: StructType) -> Column:
    """Return a sorted array of the distinct user IDs in each row of a layer with this `schema`."""
    id_arrays = [
        _column_user_ids_sql(field, schema) for field in _get_user_fields(ISSUE)
    ]
    return F.expr(
        f"sort_array(array_distinct(array_compact(concat({', '.join(id_arrays)}))))"
    )


@scratch_scope()
def erase_accounts(accounts: DataFrame, *layers: DailyPartitionedTable) -> None:
    """Replace every user whose ID matches an `account_id` in `accounts` with `PLACEHOLDER`.

    All other values are preserved, including free text and malformed JSON. Only affected daily
    partitions are rewritten, each atomically, so an interrupted job is safe to rerun.
    """
    accounts = materialize(accounts.select("account_id").distinct())
    for layer in layers:
        layer.finish_rewrites()
        _erase_from_layer(layer, accounts)
        for entry in layer.journal_entries():
            log.warning(
                "An interrupted job left rows in %s; delete that folder", entry.path
            )


def _erase_from_layer(layer: DailyPartitionedTable, accounts: DataFrame) -> None:
    """Find affected partitions using only user IDs, then read and rewrite their full rows."""
    account_ids = extract_account_ids(layer.schema)
    id_sets_df = materialize(
        layer.read().select(DAY, account_ids.alias("_ids")).distinct()
    )
    exploded_ids_df = id_sets_df.select("*", explode("_ids").alias("account_id"))
    matches_df = materialize(
        lookup_join(
            exploded_ids_df, accounts, ["account_id"], "left_semi", split_by="_ids"
        )
        .groupBy(DAY, "_ids")
        .agg(collect_list("account_id").alias("_erased"))
    )
    affected_days = collect_distinct_dates(matches_df)
    log.info("Erasing accounts from %d days of %s", len(affected_days), layer.path)
    if affected_days:
        stored_df = layer.read(affected_days)
        keyed_df = stored_df.withColumns(
            {"_ids": account_ids, "_row": row_identity(stored_df)}
        )
        joined_df = lookup_join(
            keyed_df, matches_df, [DAY, "_ids"], "left", split_by="_row", wide=True
        )
        anonymized_columns = {
            f.name: F.expr(_anonymize_column_sql(f, layer.schema))
            for f in _get_user_fields(ISSUE)
        }
        layer.rewrite_days(joined_df.withColumns(anonymized_columns))


def _get_user_fields(record: Record) -> list[Field]:
    return [
        field for field in record.fields if field.record and USER in field.record.parts
    ]


def _is_json(field: Field, schema: StructType) -> bool:
    return isinstance(schema[field.name].dataType, StringType)


def _column_user_ids_sql(field: Field, schema: StructType) -> str:
    column = name_sql(field.name)
    if _is_json(field, schema):
        return let_sql(
            "_value", parse_json_sql(column), _ids("_value", field, in_json=True)
        )
    return _ids(column, field, in_json=False)


def _ids(expr: str, field: Field, *, in_json: bool) -> str:
    """Build SQL for the array of user IDs in a field, with null for users without an ID."""
    if field.kind is Kind.ARRAY:
        array_sql = f"try_cast({expr} AS array<variant>)" if in_json else expr
        element_ids_sql = _ids("_item", _get_element_field(field), in_json=in_json)
        return (
            f"nvl(flatten(transform({array_sql}, _item -> {element_ids_sql})), array())"
        )

    def get_field_sql(name: str) -> str:
        if in_json:
            return f"try_variant_get({expr}, {key_path(name)})"
        return f"{expr}.{name_sql(name)}"

    if field.record == USER:
        return f"array({scalar_sql(get_field_sql('id'), Kind.LONG) if in_json else get_field_sql('id')})"
    id_arrays = [
        _ids(get_field_sql(f.name), f, in_json=in_json)
        for f in _get_user_fields(field.record)
    ]
    return f"concat({', '.join(id_arrays)})"


def _anonymize_column_sql(field: Field, schema: StructType) -> str:
    column = name_sql(field.name)
    if _is_json(field, schema):
        variant_sql = let_sql(
            "_value", parse_json_sql(column), _anonymize_variant_sql("_value", field)
        )
        anonymized_sql = restore_numbers_sql(f"to_json({variant_sql})")
    else:
        anonymized_sql = _anonymize_struct_sql(column, field)
    return f"if(arrays_overlap(_erased, {_column_user_ids_sql(field, schema)}), {anonymized_sql}, {column})"


def _anonymize_struct_sql(expr: str, field: Field) -> str:
    if field.kind is Kind.ARRAY:
        return f"transform({expr}, _item -> {_anonymize_struct_sql('_item', _get_element_field(field))})"
    if field.record == USER:
        placeholder_sql = (
            f"from_json({_PLACEHOLDER_JSON}, {string_sql(USER.landed_type.json())})"
        )
        return f"if(array_contains(_erased, {expr}.id), {placeholder_sql}, {expr})"
    field_exprs = {name: f"{expr}.{name_sql(name)}" for name in field.record.names}
    field_exprs |= {
        f.name: _anonymize_struct_sql(field_exprs[f.name], f)
        for f in _get_user_fields(field.record)
    }
    return f"if({expr} IS NULL, NULL, {struct_sql(field_exprs)})"


def _anonymize_variant_sql(expr: str, field: Field) -> str:
    if field.kind is Kind.ARRAY:
        element_sql = _anonymize_variant_sql("_item", _get_element_field(field))
        anonymized_sql = (
            f"transform(try_cast({expr} AS array<variant>), _item -> {element_sql})"
        )
    elif field.record == USER:
        is_erased = f"arrays_overlap(_erased, {_ids(expr, field, in_json=True)})"
        return f"if({is_erased}, parse_json({_PLACEHOLDER_JSON}), {expr})"
    else:
        when_clauses = " ".join(
            f"WHEN {string_sql(subfield.name)} THEN {_anonymize_variant_sql('_member', subfield)}"
            for subfield in _get_user_fields(field.record)
        )
        map_sql = f"try_cast({expr} AS map<string, variant>)"
        element_sql = f"CASE _key {when_clauses} ELSE _member END"
        anonymized_sql = (
            f"transform_values({map_sql}, (_key, _member) -> {element_sql})"
        )
    return f"nvl(to_variant_object({anonymized_sql}), {expr})"


def _get_element_field(field: Field) -> Field:
    return Field(field.name, Kind.OBJECT, field.record)
