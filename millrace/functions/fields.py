"""Filter predicates and sort keys for typed documents, addressed by dotted field paths."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from millrace.functions import tokens
from millrace.functions.coercion import coerce
from millrace.functions.quoting import Constant, constant, identifier
from millrace.mapping import SCALAR_TYPES, Field


@dataclass(frozen=True)
class FieldValues:
    """The SQL expression for a field path: a single value, or an array if the path includes a list field."""

    field: Field
    sql: str
    is_array: bool
    is_sub_field: bool = False

    def map(self, convert: Callable[[str], str]) -> str:
        return (
            f"transform({self.sql}, v -> {convert('v')})"
            if self.is_array
            else convert(self.sql)
        )

    @property
    def present(self) -> str:
        """The non-null values in document order, as an array that is never null."""
        return f"coalesce(array_compact({self.sql if self.is_array else f'array({self.sql})'}), array())"


class DocumentFields:
    """SQL expressions for the fields of a document table, or of one element of a nested list.

    Paths such as ``albums.songs.title.keyword`` traverse objects, lists and sub-fields.
    """

    def __init__(self, fields: Sequence[Field], element: str | None = None):
        self._element = element
        self.paths: dict[str, FieldValues] = {}
        for field in fields:
            column = (
                f"{element}.{identifier(field.column)}"
                if element
                else identifier(field.column)
            )
            self.paths.update(
                _walk_fields(field.name, FieldValues(field, column, field.is_list))
            )

    def __getitem__(self, path: str) -> FieldValues:
        if path not in self.paths:
            raise KeyError(f"the mapping declares no field {path!r}")
        return self.paths[path]

    def in_range(
        self, path: str, gte: Constant | None = None, lte: Constant | None = None
    ) -> str:
        """Check whether any single value at ``path`` is within the inclusive bounds. Nulls never match."""
        values = self[path]
        if values.is_array:
            return f"exists({values.present}, v -> {_between('v', values.field, gte, lte)})"
        return _between(values.sql, values.field, gte, lte)

    def values_in_range(
        self, path: str, gte: Constant | None = None, lte: Constant | None = None
    ) -> str:
        values = self[path]
        return f"filter({values.present}, v -> {_between('v', values.field, gte, lte)})"

    def elements_where(
        self, path: str, *conditions: Callable[[DocumentFields], str]
    ) -> str:
        """Filter a nested list to elements matching all conditions. Each condition receives the element's fields."""
        element = self._element_of(path)
        predicate = " AND ".join(f"({condition(element)})" for condition in conditions)
        return f"filter({self[path].present}, {element._element} -> {predicate})"

    def sort_value(self, path: str, descending: bool = False) -> str:
        """Return the sort key for ``path``. Arrays use their minimum, or their maximum when descending."""
        values = self[path]
        return (
            f"array_{'max' if descending else 'min'}({values.sql})"
            if values.is_array
            else values.sql
        )

    def _element_of(self, path: str) -> DocumentFields:
        return DocumentFields(
            self[path].field.fields, element=f"{self._element or ''}_element"
        )


def _walk_fields(path: str, values: FieldValues) -> Iterator[tuple[str, FieldValues]]:
    yield path, values
    for sub_field in values.field.sub_fields:
        yield f"{path}.{sub_field.name}", _resolve_sub_field(values, sub_field)
    for member in values.field.fields:
        yield from _walk_fields(
            f"{path}.{member.name}", _resolve_member(values, member)
        )


def _resolve_sub_field(parent: FieldValues, sub_field: Field) -> FieldValues:
    sql = parent.sql
    if SCALAR_TYPES.get(sub_field.type) != SCALAR_TYPES.get(parent.field.type):
        sql = parent.map(
            lambda value: coerce(
                tokens.string_token(f"string({value})"), sub_field.type
            )
        )
    return FieldValues(sub_field, sql, parent.is_array, is_sub_field=True)


def _resolve_member(parent: FieldValues, member: Field) -> FieldValues:
    sql = f"{parent.sql}.{identifier(member.column)}"
    if parent.is_array and member.is_list:
        sql = f"flatten(array_compact({sql}))"
    return FieldValues(member, sql, parent.is_array or member.is_list)


def _between(
    value: str, field: Field, gte: Constant | None, lte: Constant | None
) -> str:
    """Build a range predicate. Bounds on float fields are cast to float, so a stored 0.1 matches [0.1, 0.1]."""
    template = "float({})" if field.type == "float" else "{}"
    bounds = [(">=", gte), ("<=", lte)]
    predicates = [
        f"{value} {op} {template.format(constant(bound))}"
        for op, bound in bounds
        if bound is not None
    ]
    return f"({' AND '.join([f'{value} IS NOT NULL', *predicates])})"
