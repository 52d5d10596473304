"""Declare a nested record schema once and derive its Spark types for each layer.

A record has three representations in the pipeline:

* **wire form**, as sent by the source: JSON with the original key names;
* **landed form**, in Parquet: stored names, structs and arrays, timestamps as UTC strings;
* **warehouse form**, flat: typed top-level timestamps, nested values as JSON strings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

DAY = "ingestion_date"
LOADED_AT = "_loaded_at"


class Kind(StrEnum):
    """The logical type of a field. The value is the name used in violation reports."""

    TEXT = "text"
    LONG = "long"
    DOUBLE = "double"
    BOOL = "bool"
    TIMESTAMP = "ts"
    OBJECT = "object"
    ARRAY = "array"


_SCALAR_TYPES = {
    Kind.TEXT: StringType(),
    Kind.LONG: LongType(),
    Kind.DOUBLE: DoubleType(),
    Kind.BOOL: BooleanType(),
    Kind.TIMESTAMP: StringType(),
}


@dataclass(frozen=True)
class Field:
    """A field in a record schema.

    Attributes:
        name: the stored name.
        kind: the logical type.
        record: the schema of an object, or of an array's elements. If omitted, the object or
            array is untyped: its content is not validated and is stored as a JSON string.
        required: whether a missing or null value is a violation.
        alias: the source JSON key, if it differs from the stored name.
        allowed: the enum values that a text field accepts; empty means unrestricted.
        quoted: whether this text is JSON-encoded in the warehouse.
        fallback: an alternative source JSON key, used when a scalar is missing or null.
    """

    name: str
    kind: Kind = Kind.TEXT
    record: Record | None = None
    required: bool = True
    alias: str | None = None
    allowed: tuple[str, ...] = ()
    quoted: bool = False
    fallback: str | None = None

    def __post_init__(self) -> None:
        if self.record is not None and self.kind in _SCALAR_TYPES:
            raise ValueError(
                f"{self.name}: only an object or an array can hold a record"
            )
        if (self.allowed or self.quoted) and self.kind is not Kind.TEXT:
            raise ValueError(f"{self.name}: `allowed` and `quoted` apply to text only")
        if self.fallback and self.kind not in _SCALAR_TYPES:
            raise ValueError(f"{self.name}: only a scalar can have a fallback")

    @property
    def wire_name(self) -> str:
        return self.alias or self.name

    @property
    def untyped(self) -> bool:
        return self.kind not in _SCALAR_TYPES and self.record is None

    @property
    def json_in_warehouse(self) -> bool:
        return self.quoted or self.kind not in _SCALAR_TYPES

    def nested_type(self, *, wire: bool) -> DataType:
        """Return the field's Spark type in wire form or landed form."""
        if self.untyped:
            return VariantType() if wire else StringType()
        if self.record is None:
            return _SCALAR_TYPES[self.kind]
        struct = self.record.wire_type if wire else self.record.landed_type
        return ArrayType(struct) if self.kind is Kind.ARRAY else struct

    @property
    def warehouse_type(self) -> DataType:
        if self.kind is Kind.TIMESTAMP:
            return TimestampNTZType()
        return _SCALAR_TYPES.get(self.kind, StringType())


@dataclass(frozen=True)
class Record:
    """A record schema, defined as an ordered set of fields."""

    fields: tuple[Field, ...]

    @classmethod
    def of(cls, *fields: Field | str) -> Record:
        """Build a schema; a plain string is shorthand for a required text field."""
        return cls(
            tuple(Field(item) if isinstance(item, str) else item for item in fields)
        )

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def changed(self, name: str, **changes: object) -> Record:
        """Return a copy of this schema with `changes` applied to the field `name`."""
        updated = replace(self[name], **changes)
        return Record(
            tuple(updated if field.name == name else field for field in self.fields)
        )

    def with_part(self, old: Record, new: Record) -> Record:
        """Return a copy with every occurrence of the schema `old` replaced by `new`."""
        if self == old:
            return new
        fields = (
            replace(f, record=f.record and f.record.with_part(old, new))
            for f in self.fields
        )
        return Record(tuple(fields))

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def parts(self) -> list[Record]:
        """This schema and its distinct nested schemas, at any depth."""
        nested = [
            part for field in self.fields if field.record for part in field.record.parts
        ]
        return list(dict.fromkeys([self, *nested]))

    @property
    def wire_type(self) -> StructType:
        return StructType(
            [
                StructField(field.wire_name, field.nested_type(wire=True))
                for field in self.fields
            ]
            + [
                StructField(f.fallback, VariantType())
                for f in self.fields
                if f.fallback
            ]
        )

    @property
    def landed_type(self) -> StructType:
        return StructType(
            [
                StructField(field.name, field.nested_type(wire=False))
                for field in self.fields
            ]
        )

    @property
    def landing_schema(self) -> StructType:
        """The landing layer schema: the landed form plus the ingestion date."""
        return self.landed_type.add(DAY, DateType())

    @property
    def warehouse_schema(self) -> StructType:
        """The history table schema: the warehouse form plus ingestion date and load timestamp."""
        columns = [
            StructField(field.name, field.warehouse_type) for field in self.fields
        ]
        return (
            StructType(columns).add(DAY, DateType()).add(LOADED_AT, TimestampNTZType())
        )
