"""Infer field types from messages for indices that declare no fields.

Messages are first grouped by shape (see :mod:`millrace.operators.shapes`), and later steps operate
on those groups. Inputs must be parsed and have an ``index_name``. Each index is inferred independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.joins import LookupTable
from millrace.operators.shapes import explode_shapes, type_name_expr, with_shape
from millrace.operators.versions import RECENCY
from millrace.storage import checkpoint, stage

_FIELD_KEY = ("index_name", "field_path")
_SHAPE_KEY = ("index_name", "shape_id")
_ORIGIN_KEY = ("index_name", "origin")
_TYPE_CANDIDATES_AGG = "collect_list(struct(field_path, type, fits))"

# Up to this many type candidates are resolved sequentially; a parallel pass would cost more than it saves.
MAX_CLAIMS_WITHOUT_PASS = 200_000


class InferredMapping(NamedTuple):
    """The result of :func:`infer_mapping`.

    Attributes:
        fields: The ``field_type`` for each index and ``field_path``, and the message that determined it.
        verdicts: The input rows, with reason 'mapping_error' and ``mapping_errors`` set on rejected messages.
    """

    fields: DataFrame
    verdicts: DataFrame


def infer_field_types(parsed: DataFrame) -> DataFrame:
    """Return the first value's type per index and path, with counts of messages that have a value or a type conflict."""
    shaped = with_shape(parsed.where("json IS NOT NULL"))
    # Shuffle only each message's position and shape ID. The full shape goes in a separate row, deduplicated per task.
    stacked = shaped.selectExpr(
        *_SHAPE_KEY, f"stack(2, {RECENCY}, NULL, NULL, shape) AS (origin, shape)"
    ).distinct()
    shapes = aggregate(
        stacked,
        *_SHAPE_KEY,
        shape="first(shape, true)",
        origin="min(origin)",
        messages="count(origin)",
    )
    per_shape = aggregate(
        explode_shapes(shapes, with_fits=False),
        *_SHAPE_KEY,
        "field_path",
        "origin",
        "messages",
        first_type="min_by(type, place)",
        is_mixed="min(type) < max(type)",
    )
    per_type = aggregate(
        per_shape,
        *_FIELD_KEY,
        "first_type",
        origin="min(origin)",
        total="sum(messages)",
        unmixed="sum(if(is_mixed, 0, messages))",
    )
    return aggregate(
        per_type,
        *_FIELD_KEY,
        inferred_type=type_name_expr("min_by(first_type, origin)"),
        messages="sum(total)",
        conflicting="sum(total) - min_by(unmixed, origin)",
    )


def infer_mapping(messages: DataFrame) -> InferredMapping:
    """Simulate dynamic mapping: infer each new field's type from its first value and reject conflicting messages.

    ``messages`` come from :func:`millrace.operators.validation.validate_ids` and are evaluated in order.
    A message is rejected if any value is incompatible with its field's type; otherwise it sets the types
    of its new fields. Rejected messages do not affect the mapping.
    """
    shaped = stage(with_shape(messages).drop("json", "message_text"))
    eligible = with_columns(shaped.where("reason IS NULL"), origin=RECENCY)
    shapes = aggregate(
        eligible, *_SHAPE_KEY, shape="first(shape)", origin="min(origin)"
    )
    path_aggs = {"type": "min_by(type, place)", "fits": "bit_and(fits)"}
    entries = stage(
        aggregate(
            explode_shapes(shapes, with_fits=True),
            *_SHAPE_KEY,
            "origin",
            "field_path",
            **path_aggs,
        )
    )
    resolved = _resolve_types(_get_type_candidates(entries, eligible)).selectExpr(
        *_FIELD_KEY, "type AS field_type", "origin AS fixed_by"
    )
    type_lookup = LookupTable(resolved, *_FIELD_KEY)
    fields = type_lookup.rows.selectExpr(
        *_FIELD_KEY, f"{type_name_expr('field_type')} AS field_type", "fixed_by.*"
    )
    return InferredMapping(
        fields, _check_type_conflicts(shaped, type_lookup.attach(entries))
    )


def _is_compatible_expr(field_type: str, fits: str = "fits") -> str:
    return f"(getbit({fits}, {field_type}) = 1)"


def _get_type_candidates(entries: DataFrame, eligible: DataFrame) -> DataFrame:
    """Return a candidate ``type`` and compatibility bitmask (``fits``) per path for each message that could set a type.

    Only the earliest message per shape is needed, since the rest have the same outcome. The exception is a shape
    whose values conflict with the first value at their path: it is rejected only until another message sets a wider type.
    """
    per_shape = aggregate(
        entries,
        *_SHAPE_KEY,
        claims=_TYPE_CANDIDATES_AGG,
        whole=f"every({_is_compatible_expr('type')})",
    )
    mixed_type_messages = LookupTable(
        per_shape.where("NOT whole").drop("whole"), *_SHAPE_KEY
    ).attach(eligible.select(*_SHAPE_KEY, "origin"))
    extra_candidates = mixed_type_messages.selectExpr(*_ORIGIN_KEY, "inline(claims)")
    return checkpoint(
        extra_candidates.unionByName(
            entries.select(*extra_candidates.columns)
        ).distinct()
    )


def _resolve_types(claims: DataFrame) -> DataFrame:
    """Return the type candidates in ``claims`` that determine each field's type.

    Parallel passes resolve conflict-free candidates as long as each pass at least halves the candidate count.
    The rest form order-dependent chains, which are resolved in one sequential pass regardless of length.
    """
    resolved_dfs, prev_count = [], math.inf
    while MAX_CLAIMS_WITHOUT_PASS < (count := claims.count()) <= prev_count / 2:
        resolved, claims = _settle_in_parallel(claims)
        resolved_dfs.append(resolved)
        prev_count = count
    return union_all([*resolved_dfs, _resolve_types_sequentially(claims)])


def _settle_in_parallel(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve paths whose earliest message is guaranteed to be accepted. Return (resolved, unresolved) candidates.

    Acceptance is guaranteed if a message is compatible with its own and all earlier candidate types for its paths.
    """
    first_seen = aggregate(claims, *_FIELD_KEY, "type", origin="min(origin)")
    candidate_lookup = LookupTable(
        aggregate(
            first_seen,
            *_FIELD_KEY,
            rivals="sort_array(collect_list(struct(origin, type)))",
        ),
        *_FIELD_KEY,
    )
    has_conflict = f"exists(rivals, rival -> rival.origin <= origin AND NOT {_is_compatible_expr('rival.type')})"
    conflicting = (
        candidate_lookup.attach(claims).where(has_conflict).select(*_ORIGIN_KEY)
    )
    earliest = candidate_lookup.rows.selectExpr(
        *_FIELD_KEY, "rivals[0].origin AS origin", "rivals[0].type AS field_type"
    )
    resolved = checkpoint(earliest.join(conflicting, list(_ORIGIN_KEY), "left_anti"))

    typed = LookupTable(resolved.drop("origin"), *_FIELD_KEY).attach(claims)
    rejected = typed.where(f"NOT {_is_compatible_expr('field_type')}").select(
        *_ORIGIN_KEY
    )
    unresolved = (
        typed.where("field_type IS NULL")
        .join(rejected, list(_ORIGIN_KEY), "left_anti")
        .drop("field_type")
    )
    return resolved.withColumnRenamed("field_type", "type"), checkpoint(unresolved)


def _resolve_types_sequentially(claims: DataFrame) -> DataFrame:
    """Resolve each index's remaining candidates in message order. Tasks stream them and retain only resolved types."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        types = {}
        for batch in batches:
            defining_rows = []
            for row_idx, (index, candidates) in enumerate(
                zip(batch["index_name"].to_pylist(), batch["claims"].to_pylist())
            ):
                new_types = {
                    (index, c["field_path"]): c["type"]
                    for c in candidates
                    if (index, c["field_path"]) not in types
                }
                if new_types and all(
                    c["fits"] >> types.get((index, c["field_path"]), c["type"]) & 1
                    for c in candidates
                ):
                    types.update(new_types)
                    defining_rows.append(row_idx)
            yield batch.take(pa.array(defining_rows, pa.int32()))

    per_message = aggregate(claims, *_ORIGIN_KEY, claims=_TYPE_CANDIDATES_AGG)
    defining_messages = (
        per_message.repartition("index_name")
        .sortWithinPartitions(*_ORIGIN_KEY)
        .mapInArrow(resolve_partition, per_message.schema)
    )
    accepted = defining_messages.selectExpr(*_ORIGIN_KEY, "inline(claims)")
    return aggregate(
        accepted, *_FIELD_KEY, type="min_by(type, origin)", origin="min(origin)"
    )


def _check_type_conflicts(shaped: DataFrame, typed_entries: DataFrame) -> DataFrame:
    """Flag messages with mapping errors, checking only shape entries that conflict with their own or the resolved type."""
    potential_conflicts = aggregate(
        typed_entries.where(
            f"NOT {_is_compatible_expr('type')} OR NOT {_is_compatible_expr('field_type')}"
        ),
        *_SHAPE_KEY,
        suspects="collect_list(struct(field_path, fits, type, field_type, fixed_by))",
    )
    effective_type = f"if(s.fixed_by < {RECENCY}, s.field_type, s.type)"
    error_paths = f"sort_array(filter(suspects, s -> NOT {_is_compatible_expr(effective_type, 's.fits')}).field_path)"
    validated = with_columns(
        LookupTable(potential_conflicts, *_SHAPE_KEY).attach(shaped.drop("shape")),
        mapping_errors=error_paths,
    )
    is_rejected = "reason IS NULL AND size(mapping_errors) > 0"
    return with_columns(
        validated.drop("shape_id", "suspects"),
        status=f"if({is_rejected}, 'unstorable', status)",
        detail=f"if({is_rejected}, array_join(mapping_errors, ', '), detail)",
        reason=f"if({is_rejected}, 'mapping_error', reason)",
    )
