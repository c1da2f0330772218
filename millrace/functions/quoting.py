"""Quoting and escaping of identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

Constant = str | int | float | datetime


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def constant(value: Constant) -> str:
    """Format ``value`` as a SQL literal of the matching type. Naive datetimes are treated as UTC."""
    if isinstance(value, str):
        return literal(value)
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.replace(tzinfo=value.tzinfo or timezone.utc).isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return f"{value:d}L"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def bind(body: str, /, **bindings: str) -> str:
    """Evaluate each binding once and expose it to ``body`` by name. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
