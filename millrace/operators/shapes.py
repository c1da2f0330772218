"""Extract the shapes of JSON objects: their keys, nesting and value types.

Producers send few distinct shapes, so each message is reduced to a shape signature with a single regex (see
:mod:`millrace.functions.outlines`). Type inference and flattening then run only on the distinct signatures.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.functions import outlines, tokens
from millrace.functions.coercion import coerce, iso_to_epoch_millis
from millrace.functions.flatten import flatten_skeleton
from millrace.functions.quoting import string_array
from millrace.operators.frames import with_columns, with_columns_no_pushdown

TYPES = ("text", "long", "float", "date", "boolean", "object")

# A kind packs the inferred type's index in TYPES into its low bits, and a bitmask of compatible types above them.
_TYPE_BITS = 3
_COMPATIBILITY_MASKS = {
    name: 1 << _TYPE_BITS + index for index, name in enumerate(TYPES)
}
_TYPE_CODES = {name: index for index, name in enumerate(TYPES)}

# Approximate number of path characters per Arrow output batch. Deeply nested objects have long paths.
_BATCH_CHARS = 1 << 20

# Spark map lookups are linear scans, so cap the number of distinct values in a signature's lookup map.
_MAX_LOOKUP_SIZE = 64


def with_shape(parsed_df: DataFrame) -> DataFrame:
    """Add the ``shape`` signature and its hash, ``shape_id``, to parsed messages. Both are null for non-objects."""
    df = with_columns_no_pushdown(
        parsed_df,
        shape=f"if(json IS NULL, NULL, {outlines.shape_signature('message_text')})",
    )
    return with_columns(df, shape_id="unhex(sha2(shape, 256))")


def explode_shapes(shapes_df: DataFrame, with_fits: bool) -> DataFrame:
    """Explode ``shape`` into one row per value, with ``field_path``, ``place``, ``type`` and ``fits``.

    ``place`` is the value's position in the document and ``type`` is an index into ``TYPES``.
    ``fits`` is a bitmask of the ``TYPES`` the value can be coerced to, or 0 if ``with_fits`` is false.
    """

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in _iter_entry_batches(batch["shape"].to_pylist()):
                row_indices, *columns = zip(*entries)
                new_arrays = map(
                    pa.array, columns, (pa.string(), pa.int32(), pa.int32())
                )
                yield pa.record_batch(
                    [
                        *batch.drop_columns("shape").take(list(row_indices)).columns,
                        *new_arrays,
                    ],
                    schema.names,
                )

    schema = StructType(
        [
            *shapes_df.drop("shape").schema,
            *StructType.fromDDL("field_path string, place int, kind int"),
        ]
    )
    # Repartition explicitly: Spark sizes tasks by bytes, and these rows are small but expensive to process.
    repartitioned_df = shapes_df.repartition(
        shapes_df.sparkSession.sparkContext.defaultParallelism
    )
    entries_df = _with_kinds(repartitioned_df, with_fits).mapInArrow(
        flatten_batches, schema
    )
    return with_columns(
        entries_df,
        type=f"kind & {2**_TYPE_BITS - 1}",
        fits=f"shiftright(kind, {_TYPE_BITS})",
    ).drop("kind")


def type_name_expr(type_code: str) -> str:
    return f"{string_array(TYPES)}[{type_code}]"


def _with_kinds(shapes_df: DataFrame, with_fits: bool) -> DataFrame:
    """Replace each signature with a struct of its skeleton (``frame``) and the ``kinds`` of its scalars."""
    kind_expr = (
        f"{_inferred_type_expr('v')} + {_compatible_types_expr('v')}"
        if with_fits
        else _inferred_type_expr("v")
    )
    df = with_columns_no_pushdown(shapes_df, shape=outlines.build_example_json("shape"))
    df = with_columns_no_pushdown(
        df, shape=tokens.object_token(tokens.members(tokens.encode_tokens("shape")))
    )
    df = with_columns_no_pushdown(df, _scalars=tokens.extract_scalars("shape"))
    # A signature repeats a few example values, so infer the type of each distinct value only once.
    lookup_entries = f"transform(array_distinct(array_compact(_scalars)), v -> struct(v, {kind_expr}))"
    use_lookup = f"size(array_distinct(_scalars)) <= {_MAX_LOOKUP_SIZE}"
    df = with_columns_no_pushdown(
        df, _kinds=f"if({use_lookup}, map_from_entries({lookup_entries}), NULL)"
    )
    kinds_expr = f"transform(_scalars, v -> if(v IS NULL, NULL, coalesce(_kinds[v], {kind_expr})))"
    return with_columns(
        df,
        shape=f"struct({tokens.extract_skeleton('shape')} AS frame, {kinds_expr} AS kinds)",
    ).drop("_scalars", "_kinds")


def _iter_entry_batches(
    shapes: list[dict],
) -> Iterator[list[tuple[int, str, int, int]]]:
    """Yield batches of (row index, path, position, kind).

    Each batch is deduplicated on (row index, path, kind), keeping the first occurrence.
    """
    entries, batch_chars = {}, 0
    for row_index, shape in enumerate(shapes):
        values = flatten_skeleton(
            shape["frame"],
            shape["kinds"],
            _TYPE_CODES["object"] + _COMPATIBILITY_MASKS["object"],
        )
        for position, (path, kind) in enumerate(values):
            if batch_chars > _BATCH_CHARS:
                yield list(entries.values())
                entries, batch_chars = {}, 0
            entries.setdefault(
                (row_index, path, kind), (row_index, path, position, kind)
            )
            batch_chars += len(path) + 1
    if entries:
        yield list(entries.values())


def _inferred_type_expr(token: str) -> str:
    """Build SQL for the type code inferred for a field whose first value is ``token``."""
    return f"""CASE
        WHEN startswith({token}, '|') THEN if({iso_to_epoch_millis(token)} IS NULL, {_TYPE_CODES["text"]}, {_TYPE_CODES["date"]})
        WHEN endswith({token}, '|') THEN if({token} RLIKE '[.eE]', {_TYPE_CODES["float"]}, {_TYPE_CODES["long"]})
        ELSE {_TYPE_CODES["boolean"]} END"""


def _compatible_types_expr(token: str) -> str:
    """Build SQL for the bitmask of types compatible with ``token``, using the coercion rules of declared mappings."""
    mask_exprs = (
        f"if({coerce(token, name)} IS NULL, 0, {_COMPATIBILITY_MASKS[name]})"
        for name in ("long", "float", "date")
    )
    return f"""{_COMPATIBILITY_MASKS["text"]} + CASE
        WHEN {token} RLIKE '^[|]?[-0-9]' THEN {" + ".join(mask_exprs)}
        WHEN {token} IN ('true', 'false', '|true', '|false') THEN {_COMPATIBILITY_MASKS["boolean"]}
        ELSE 0 END"""
