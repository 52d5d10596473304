"""Quoting and small helpers for generated Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping


def name_sql(name: str) -> str:
    """Quote a column or field identifier."""
    return "`" + name.replace("`", "``") + "`"


def table_sql(name: str) -> str:
    """Quote each part of a qualified table name such as `raw.issue_history`."""
    return ".".join(name_sql(part) for part in name.split("."))


def string_sql(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def struct_sql(fields: Mapping[str, str]) -> str:
    """Build a `named_struct` from a mapping of field names to expressions."""
    pairs = ", ".join(f"{string_sql(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def let_sql(variable: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `variable` in `body`.

    Spark does not eliminate common subexpressions across conditional branches, which is
    expensive when the expression parses JSON.
    """
    return f"transform(array({value}), {variable} -> {body})[0]"
