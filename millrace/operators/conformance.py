"""Typing parsed JSON by a mapping, with built-in expressions only.

Three projections follow the mapping's tree:

1. *shape*: every scalar stays a token, and every list or object becomes an array of its present
   elements, in which a null stands for an element that should have been an object;
2. *type*: tokens become values, and whatever does not fit becomes null or leaves its list;
3. *compare*: a path is a misfit where the shaped tree has something that the typed tree lacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions import tokens
from millrace.functions.coercion import coerce
from millrace.functions.quoting import identifier, literal, named_struct
from millrace.mapping import Field, IndexSpec
from millrace.operators.frames import with_columns, with_columns_no_pushdown
from millrace.operators.parsing import member_expr


def conform_to_mapping(parsed: DataFrame, spec: IndexSpec) -> DataFrame:
    """Add ``doc``, the typed document, ``has_misfits``, and ``mapping_errors``, the sorted paths of those.

    Missing and null values are null and no error. A lone value stands for a list of one, null
    list elements are dropped, and undeclared keys are ignored.
    """
    shaped = named_struct(
        {
            field.column: _shape_expr(field, member_expr(field.name))
            for field in spec.fields
        }
    )
    rows = with_columns(
        with_columns_no_pushdown(parsed, _shaped=shaped),
        doc=_cast_members_expr(spec.fields, "_shaped"),
    )
    rows = with_columns_no_pushdown(
        rows,
        _misfits=_mapping_errors_expr(spec.fields, "_shaped", "doc", prefix=""),
        doc="doc",
    )
    paths = f"sort_array(array_distinct(array_remove(split(_misfits, {literal(tokens.SEPARATOR)}), '')))"
    return with_columns(rows, has_misfits="_misfits != ''", mapping_errors=paths).drop(
        "_shaped", "_misfits"
    )


def _get_struct_field(struct: str, field: Field) -> str:
    return f"{struct}.{identifier(field.column)}"


def _shape_expr(field: Field, token: str) -> str:
    if not field.is_container:
        return token
    shaped = (
        _object_elements_expr(field, token)
        if field.fields
        else tokens.extract_elements(token)
    )
    if any(inner.is_container for inner in field.fields):
        members = named_struct(
            {
                inner.column: _shape_expr(inner, _get_struct_field("o", inner))
                for inner in field.fields
            }
        )
        shaped = f"transform({shaped}, o -> if(o IS NULL, NULL, {members}))"
    return f"if({token} IS NULL, NULL, {shaped})"


def _object_elements_expr(field: Field, token: str) -> str:
    """The field's elements as structs of their declared members' tokens."""
    keys = _token_struct_type([inner.name for inner in field.fields])
    columns = _token_struct_type([inner.column for inner in field.fields])

    def one_object(element: str) -> str:
        return f"if({tokens.is_object(element)}, {tokens.read_struct(element, keys)}, NULL)"

    if field.is_list:
        # A list is read in one go, and element by element only if something in it is no object.
        one_by_one = (
            f"transform({tokens.extract_elements(token)}, e -> {one_object('e')})"
        )
        objects = f"coalesce(array_compact({tokens.read_struct(token, f'array<{keys}>')}), {one_by_one})"
    else:
        objects = f"array({one_object(token)})"
    return objects if keys == columns else f"CAST({objects} AS array<{columns}>)"


def _token_struct_type(names: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{identifier(name)}: string' for name in names)}>"


def _cast_members_expr(fields: Sequence[Field], shaped: str) -> str:
    return named_struct(
        {
            field.column: _cast_field_expr(field, _get_struct_field(shaped, field))
            for field in fields
        }
    )


def _cast_field_expr(field: Field, shaped: str) -> str:
    if field.fields:
        objects = f"transform(array_compact({shaped}), s -> {_cast_members_expr(field.fields, 's')})"
        return objects if field.is_list else f"get({objects}, 0)"
    if field.is_list:
        return f"array_compact(transform({shaped}, s -> {coerce('s', field.type)}))"
    return tokens.string_value(shaped) if field.lenient else coerce(shaped, field.type)


def _mapping_errors_expr(
    fields: Sequence[Field], shaped: str, typed: str, prefix: str
) -> str:
    """The path of each misfit at or below ``fields``, in one string, which for most documents stays empty."""
    paths = []
    for field in fields:
        if field.lenient:
            continue
        path = prefix + field.name
        sent = _get_struct_field(shaped, field)
        kept = _get_struct_field(typed, field)
        lost = (
            f"array_size({kept}) < array_size({sent})"
            if field.is_list
            else f"{kept} IS NULL AND {sent} IS NOT NULL"
        )
        paths.append(f"if({lost}, {literal(path + tokens.SEPARATOR)}, NULL)")
        if field.fields:
            pairs = (
                f"array_compact({sent}), {kept if field.is_list else f'array({kept})'}"
            )
            paths.append(
                f"zip_with({pairs}, (s, t) -> {_mapping_errors_expr(field.fields, 's', 't', f'{path}.')})"
            )
    return f"concat_ws({', '.join([literal(''), *paths])})"
