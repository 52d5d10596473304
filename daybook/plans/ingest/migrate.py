"""Migrate legacy landing partitions with per-batch inferred schemas to the declared schema.

In these partitions, all-null columns have no concrete type, empty arrays have no element type, and
untyped JSON was inferred as a batch-specific struct. They cannot be read as a single table.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from daybook.functions.sql_text import name_sql, string_sql, struct_sql
from daybook.operators.forms import json_text_sql
from daybook.records import DAY, Field, Kind, Record
from daybook.stores.daily import DailyPartitionedTable

log = logging.getLogger(__name__)


def migrate_landing(
    source_paths: Sequence[str], target: DailyPartitionedTable, record: Record
) -> None:
    """Copy all daily partitions under `source_paths` to `target`, leaving the sources unchanged.

    Fields are matched by name at every nesting level; missing fields become null and unknown fields
    are dropped. If a value is incompatible with its declared type, the job fails without writing.
    Partitions with the same source schema are read in one scan, and no shuffle is required.
    """
    spark, migrated_dfs = target.spark, []
    for path in source_paths:
        source_table = DailyPartitionedTable(spark, path, record.landing_schema)
        days_by_schema = defaultdict(list)
        for day in source_table.days():
            days_by_schema[spark.read.parquet(source_table.folder(day)).schema].append(
                day
            )
        for schema, days in days_by_schema.items():
            log.info("Migrating %d days of %s that share a schema", len(days), path)
            schema_with_day = StructType([*schema, StructField(DAY, DateType())])
            column_exprs = _migrate_fields_sql("", schema, record)
            migrated_dfs.append(
                DailyPartitionedTable(spark, path, schema_with_day)
                .read(days)
                .selectExpr(
                    *(
                        f"{sql} AS {name_sql(name)}"
                        for name, sql in column_exprs.items()
                    ),
                    DAY,
                )
                .to(record.landing_schema)
            )
    if migrated_dfs:
        target.replace_days(reduce(DataFrame.union, migrated_dfs))


def _migrate_fields_sql(
    prefix: str, source_schema: StructType, record: Record
) -> dict[str, str]:
    return {
        field.name: (
            _migrate_value_sql(
                prefix + name_sql(field.name), source_schema[field.name].dataType, field
            )
            if field.name in source_schema.names
            else "NULL"
        )
        for field in record.fields
    }


def _migrate_value_sql(value_sql: str, source_type: DataType, field: Field) -> str:
    is_integer = field.kind is Kind.LONG and isinstance(source_type, IntegralType)
    if is_integer or source_type == field.nested_type(wire=False):
        return value_sql
    if field.untyped and isinstance(source_type, StructType | ArrayType | MapType):
        return json_text_sql(value_sql)
    if field.kind is Kind.ARRAY and isinstance(source_type, ArrayType):
        element = Field(field.name, Kind.OBJECT, field.record)
        return f"transform({value_sql}, _item -> {_migrate_value_sql('_item', source_type.elementType, element)})"
    if field.kind is Kind.OBJECT and isinstance(source_type, StructType):
        fields_sql = struct_sql(
            _migrate_fields_sql(f"{value_sql}.", source_type, field.record)
        )
        return f"if({value_sql} IS NULL, NULL, {fields_sql})"
    error_message = string_sql(
        f"{field.name} holds {source_type.simpleString()} values, not {field.kind}"
    )
    target_type = field.nested_type(wire=False).simpleString()
    return f"if({value_sql} IS NULL, cast(NULL AS {target_type}), raise_error({error_message}))"
