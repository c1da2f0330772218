"""Serialize parsed objects as compact JSON, preserving key order and optionally adding ingestion metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import tokens
from millrace.functions.quoting import literal, named_struct, string_array
from millrace.mapping import METADATA_KEYS
from millrace.operators.frames import with_columns
from millrace.operators.parsing import member_expr


def _compact_json_expr(escape: bool) -> str:
    pair = f"concat({tokens.json_string('e.key', escape)}, ':', {tokens.json_text('e.value', escape)})"
    return f"concat('{{', array_join(transform(map_entries(json), e -> {pair}), ','), '}}')"


# SQL that serializes a parsed message as compact JSON. Input without escape sequences needs no escaping.
COMPACT_JSON = f"if(contains(message_text, {literal('\\')}), {_compact_json_expr(escape=True)}, {_compact_json_expr(escape=False)})"


def normalize(objects: DataFrame) -> DataFrame:
    """Add ``document``, the object as compact JSON, and ``top_keys``, its keys in order.

    Key order and number formatting are preserved. Duplicate top-level keys are collapsed, keeping the
    first position and the last value; keys in nested objects are left unchanged.
    """
    return with_columns(objects, top_keys="map_keys(json)", document=COMPACT_JSON)


def stamp(objects: DataFrame) -> DataFrame:
    """Like :func:`normalize`, but also write ``topic``, ``batch_id`` and ``processed_time`` into the document.

    The values are stored under ``METADATA_KEYS``. Existing keys are overwritten in place and missing keys are appended.
    """
    values = (
        tokens.string_token("topic"),
        tokens.string_token("batch_id"),
        tokens.number_token("processed_time"),
    )
    overrides = " ".join(
        f"WHEN {literal(key)} THEN {token}" for key, token in zip(METADATA_KEYS, values)
    )
    keys = f"array_union(map_keys(json), {string_array(METADATA_KEYS)})"
    entries = f"zip_with({keys}, map_values(json), (key, sent) -> (key, CASE key {overrides} ELSE sent END))"
    rows = with_columns(objects, json=f"map_from_entries({entries})")
    return with_columns(
        rows, top_keys="map_keys(json)", document=_compact_json_expr(escape=True)
    )


def append_metadata_expr(document: str, topic: str = "topic") -> str:
    """Return SQL that adds metadata like :func:`stamp`, without reparsing. ``document`` must have no metadata keys."""
    metadata = f"to_json({named_struct(dict(zip(METADATA_KEYS, (topic, 'batch_id', 'processed_time'))))})"
    return f"concat(left({document}, length({document}) - 1), ',', substring({metadata}, 2))"


def assign_ids(objects: DataFrame, id_field: str = "name") -> DataFrame:
    """Add ``id_value`` (the ID field if it is a string) and ``doc_id`` (the lowercased value, or a fallback).

    The fallback uses the topic, partition and offset, so a replay overwrites the document instead of
    duplicating it. Its uppercase prefix prevents collisions with lowercased IDs.
    """
    rows = with_columns(objects, id_value=tokens.string_value(member_expr(id_field)))
    return with_columns(
        rows,
        doc_id="coalesce(lower(id_value), concat_ws(':', 'MSG', topic, partition_id, msg_offset))",
    )
