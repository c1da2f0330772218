"""Validate messages against an index spec and report rejection reasons.

The first failed check determines a message's ``status``, ``reason`` and ``detail``:

==============  ==============  ===================================================
status          reason          detail
==============  ==============  ===================================================
invalid_json    malformed
invalid_json    not_object
invalid_schema  unknown_fields  the keys outside the allow-list, in document order
invalid_schema  required_field  the first field that is missing or of the wrong type
unstorable      empty_id
unstorable      id_too_long
unstorable      mapping_error   the paths whose values fail type coercion
==============  ==============  ===================================================

A message that passes has status ``valid`` and a null reason. All checks are row-level and
support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import tokens
from millrace.functions.quoting import literal, string_array
from millrace.mapping import IndexSpec
from millrace.operators.conformance import conform_to_mapping
from millrace.operators.frames import aggregate, with_columns, with_columns_no_pushdown
from millrace.operators.parsing import (
    JSON_FAILURE_REASON,
    parse_json_objects,
    member_expr,
    parse_messages,
)

MAX_ID_BYTES = 512

# True if a message passed the JSON and schema checks, even if the index cannot store it.
IS_VALID = "status IN ('valid', 'unstorable')"

_ID_FAILURE_REASON = f"CASE WHEN doc_id = '' THEN 'empty_id' WHEN octet_length(doc_id) > {MAX_ID_BYTES} THEN 'id_too_long' END"

_STATUS = """CASE
    WHEN reason IS NULL THEN 'valid'
    WHEN reason IN ('malformed', 'not_object') THEN 'invalid_json'
    WHEN reason IN ('unknown_fields', 'required_field') THEN 'invalid_schema'
    ELSE 'unstorable' END"""

_COUNTERS = {
    "received": "count(*)",
    "processed": f"count_if({IS_VALID})",
    "invalid_json": "count_if(status = 'invalid_json')",
    "invalid_schema": "count_if(status = 'invalid_schema')",
    "unstorable": "count_if(status = 'unstorable')",
}


def validate(messages_df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Run the JSON and schema checks without type coercion. Add the validation result and ``doc_id``."""
    return _with_validation_result(
        parse_messages(messages_df, spec),
        spec,
        _failure_reason_expr(spec),
        _failure_detail_expr(spec),
    )


def classify(messages_df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Run all checks. Add the validation result, ``doc_id``, the typed ``doc`` and its ``mapping_errors``."""
    reason_expr = f"coalesce({_failure_reason_expr(spec)}, {_ID_FAILURE_REASON}, if(has_misfits, 'mapping_error', NULL))"
    detail_expr = f"if(reason = 'mapping_error', array_join(mapping_errors, ', '), {_failure_detail_expr(spec)})"
    return _with_validation_result(
        conform_to_mapping(parse_messages(messages_df, spec), spec),
        spec,
        reason_expr,
        detail_expr,
    )


def validate_ids(messages_df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Check only that each message is a JSON object with a valid id, as an index with no declared fields does."""
    reason_expr = f"if(json IS NULL, {JSON_FAILURE_REASON}, if(doc_id IS NULL, 'required_field', {_ID_FAILURE_REASON}))"
    detail_expr = f"if(reason = 'required_field', {literal(spec.id_field)}, NULL)"
    return _with_validation_result(
        parse_messages(messages_df, spec), spec, reason_expr, detail_expr
    )


def keep_valid(messages_df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Return messages that pass :func:`validate`, even if the index would reject their id or a value."""
    return validate(messages_df, spec).where("reason IS NULL")


def filter_storable(messages_df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Return messages that pass :func:`classify`."""
    return classify(messages_df, spec).where("reason IS NULL")


def count_outcomes(validated_df: DataFrame, *by: str, **extra_aggs: str) -> DataFrame:
    """Count outcomes grouped by ``by``. ``received`` is the sum of ``processed`` and the two invalid counts."""
    return aggregate(validated_df, *by, **_COUNTERS, **extra_aggs)


def summarize_rejects(validated_df: DataFrame, *by: str) -> DataFrame:
    """Count distinct rejected messages per ``by``, reason and detail, with their first and last timestamps."""
    group_cols = (*by, "status", "reason", "detail")
    rejected_df = (
        validated_df.where("reason IS NOT NULL")
        .select(*group_cols, "partition_id", "msg_offset", "msg_ts")
        .distinct()
    )
    return aggregate(
        rejected_df,
        *group_cols,
        messages="count(*)",
        first_seen="min(msg_ts)",
        last_seen="max(msg_ts)",
    )


def find_unknown_fields(messages_df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Return objects with keys outside the allow-list, listed in document order in ``unknown_keys``."""
    return with_columns(
        parse_json_objects(messages_df, spec), unknown_keys=_unknown_keys_expr(spec)
    ).where("size(unknown_keys) > 0")


def check_requirements(messages_df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Check required fields on objects with no unknown keys. Add the first ``failed_field`` and its ``found_type``."""
    allowed_df = parse_json_objects(messages_df, spec).where(
        f"size({_unknown_keys_expr(spec)}) = 0"
    )
    found_type_expr = f"""CASE WHEN map_contains_key(json, failed_field) THEN {tokens.json_type("json[failed_field]")}
        WHEN failed_field IS NOT NULL THEN 'missing' END"""
    return with_columns(
        with_columns(allowed_df, failed_field=_failed_field_expr(spec)),
        found_type=found_type_expr,
    )


def _with_validation_result(
    parsed_df: DataFrame, spec: IndexSpec, reason_expr: str, detail_expr: str
) -> DataFrame:
    """Add ``doc_id``, ``reason``, ``status`` and ``detail``.

    ``doc_id`` is the lowercased id field, neither trimmed nor normalized, or null if the field is not a string.
    """
    with_id_df = with_columns(
        parsed_df, doc_id=f"lower({tokens.string_value(member_expr(spec.id_field))})"
    )
    return with_columns(
        with_columns_no_pushdown(with_id_df, reason=reason_expr),
        status=_STATUS,
        detail=detail_expr,
    )


def _failure_reason_expr(spec: IndexSpec) -> str:
    return f"""CASE
        WHEN json IS NULL THEN {JSON_FAILURE_REASON}
        WHEN size({_unknown_keys_expr(spec)}) > 0 THEN 'unknown_fields'
        WHEN {_failed_field_expr(spec)} IS NOT NULL THEN 'required_field' END"""


def _failure_detail_expr(spec: IndexSpec) -> str:
    return f"""CASE reason
        WHEN 'unknown_fields' THEN array_join({_unknown_keys_expr(spec)}, ', ')
        WHEN 'required_field' THEN {_failed_field_expr(spec)} END"""


def _unknown_keys_expr(spec: IndexSpec) -> str:
    return f"array_except(map_keys(json), {string_array(spec.allowed_keys)})"


def _failed_field_expr(spec: IndexSpec) -> str:
    when_clauses = []
    for key, expected_type in spec.requirements:
        when_clauses.append(
            f"WHEN {tokens.json_type(member_expr(key))} != {literal(expected_type)} THEN {literal(key)}"
        )
    return f"CASE {' '.join(when_clauses)} END"
