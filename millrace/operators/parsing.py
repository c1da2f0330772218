"""Decode payload bytes and parse them as JSON. Malformed payloads never raise an error."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import tokens
from millrace.functions.quoting import literal, string_array
from millrace.mapping import IndexSpec
from millrace.operators.frames import with_columns, with_columns_no_pushdown

# The failure reason for a parsed message whose ``json`` is null.
JSON_FAILURE_REASON = f"if({tokens.non_object_root_type('message_text')} IS NULL, 'malformed', 'not_object')"


def decode(messages: DataFrame) -> DataFrame:
    """Add ``message_text``: the payload as UTF-8, with U+FFFD for invalid bytes and null for a null payload."""
    return with_columns(messages, message_text=tokens.decode("payload"))


def parse_messages(messages: DataFrame, spec: IndexSpec | None = None) -> DataFrame:
    """Add ``message_text`` and ``json``, which is null unless the payload starts with a strict JSON object.

    ``json`` maps the object's keys, in their original order, to tokens (see :mod:`millrace.functions.tokens`).

    ``spec`` only affects performance. If all its fields are scalar, objects with plain values in the
    declared order take a fast path through a single regex, and the rest fall back to the JSON parser.
    """
    full_parse_expr = tokens.members(tokens.encode_tokens("message_text"))
    if spec is None or not spec.is_flat:
        return with_columns_no_pushdown(decode(messages), json=full_parse_expr)
    keys = spec.allowed_keys
    fast_path_expr = f"map_from_arrays({string_array(keys)}, split(json, {literal(tokens.SEPARATOR)}))"
    extracted_df = with_columns(
        decode(messages), json=tokens.extract_plain_values("message_text", keys)
    )
    return with_columns_no_pushdown(
        extracted_df,
        json=f"if(json = message_text, {full_parse_expr}, {fast_path_expr})",
    )


def parse_json_objects(messages: DataFrame, spec: IndexSpec | None = None) -> DataFrame:
    """Parse messages and keep those whose payload is a JSON object, whether or not it is a valid document."""
    return parse_messages(messages, spec).where("json IS NOT NULL")


def member_expr(key: str) -> str:
    """Return SQL for the token at a top-level key of a parsed message; null if the value is missing or null."""
    return f"json[{literal(key)}]"


def with_parse_outcome(parsed_df: DataFrame) -> DataFrame:
    """Add ``root_type`` and ``outcome``, which is 'object', 'not_object' or 'malformed'."""
    typed_df = with_columns(
        parsed_df,
        root_type=f"if(json IS NULL, {tokens.non_object_root_type('message_text')}, 'object')",
    )
    return with_columns(
        typed_df,
        outcome="if(json IS NULL, if(root_type IS NULL, 'malformed', 'not_object'), 'object')",
    )
