"""Row-by-row Python reference implementation of message processing. The Spark jobs must match its results."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict, deque
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from millrace.catalog import MESSAGE_TABLES

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MILLISECOND = timedelta(milliseconds=1)
MALFORMED = object()

_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_ISO = re.compile(
    r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)


@dataclass(frozen=True)
class Number:
    """A JSON number stored as its original literal text."""

    text: str

    @property
    def is_integer(self):
        return not set(self.text) & set(".eE")


class TypeMismatch(Exception):
    pass


def _reject_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_int=Number, parse_float=Number, parse_constant=_reject_constant
)


def parse(text):
    text = (text or "").lstrip(" \t\r\n")
    try:
        return (
            MALFORMED if re.match(r"-?0[0-9]", text) else _DECODER.raw_decode(text)[0]
        )
    except ValueError:
        return MALFORMED


def json_type(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        Number: "number",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value))


def to_epoch_ms(timestamp):
    return (timestamp - EPOCH) // MILLISECOND


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def parse_iso_date(text):
    if not _ISO.fullmatch(text):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def scalar(value, field_type):
    if isinstance(value, (dict, list)):
        raise TypeMismatch
    text = (
        value.text
        if isinstance(value, Number)
        else json.dumps(value) if isinstance(value, bool) else value
    )
    if field_type in ("text", "keyword"):
        return text
    if field_type == "date":
        is_epoch = (
            value.is_integer
            if isinstance(value, Number)
            else re.fullmatch("[0-9]+", text)
        )
        if not is_epoch and not parse_iso_date(text):
            raise TypeMismatch
        try:
            return EPOCH + MILLISECOND * (
                int(text) if is_epoch else to_epoch_ms(parse_iso_date(text))
            )
        except OverflowError:
            raise TypeMismatch from None
    if not _NUMBER.fullmatch(text):
        raise TypeMismatch
    if field_type in ("integer", "long"):
        limit = 2 ** (31 if field_type == "integer" else 63)
        if not -limit - 1 < Decimal(text) < limit:
            raise TypeMismatch
        return int(Decimal(text))
    with np.errstate(over="ignore"):
        number = float(np.float32(text)) if field_type == "float" else float(text)
    if not math.isfinite(number):
        raise TypeMismatch
    return number


def cast_members(raw_object, fields, errors, prefix=""):
    return {
        f.column: _cast_value(raw_object.get(f.name), f, prefix + f.name, errors)
        for f in fields
    }


def _cast_value(value, field_spec, path, errors):
    def cast_element(element):
        try:
            if field_spec.type not in ("object", "nested"):
                return scalar(element, field_spec.type)
            if not isinstance(element, dict):
                raise TypeMismatch
            return (
                cast_members(element, field_spec.fields, errors, path + ".")
                if field_spec.fields
                else element
            )
        except TypeMismatch:
            errors.add(path)
            return None

    if field_spec.lenient:
        return value if isinstance(value, str) else None
    if value is None:
        return None
    if field_spec.is_list:
        return [
            typed_value
            for typed_value in map(cast_element, as_list(value))
            if typed_value is not None
        ]
    return cast_element(value)


def as_list(value):
    return [
        element
        for element in (value if isinstance(value, list) else [value])
        if element is not None
    ]


@dataclass
class Message:
    msg_offset: int
    partition_id: int
    topic: str
    msg_ts: datetime
    msg_key: str | None
    payload: bytes | None
    text: str | None = None
    value: object = MALFORMED
    doc_id: str | None = None
    doc: dict | None = None
    errors: set = field(default_factory=set)
    status: str = "valid"
    reason: str | None = None
    detail: str | None = None

    @property
    def position(self):
        return self.partition_id, self.msg_offset

    @property
    def order(self):
        return self.msg_ts, self.partition_id, self.msg_offset

    @property
    def is_object(self):
        return isinstance(self.value, dict)

    @property
    def is_valid(self):
        return self.status in ("valid", "unstorable")

    @property
    def is_storable(self):
        return self.status == "valid"


def classify_message(row, spec):
    message = Message(**row)
    message.text = (
        None if message.payload is None else message.payload.decode(errors="replace")
    )
    message.value = parse(message.text)
    if message.is_object:
        message.doc = cast_members(message.value, spec.fields, message.errors)
        raw_id = message.value.get(spec.id_field)
        message.doc_id = raw_id.lower() if isinstance(raw_id, str) else None
    message.status, message.reason, message.detail = _validate_message(message, spec)
    return message


def _validate_message(message, spec):
    if not message.is_object:
        return (
            "invalid_json",
            "malformed" if message.value is MALFORMED else "not_object",
            None,
        )
    field_types = {f.name: f.type for f in spec.fields}
    if unknown_fields := [key for key in message.value if key not in field_types]:
        return "invalid_schema", "unknown_fields", ", ".join(unknown_fields)
    if message.doc_id is None:
        return "invalid_schema", "required_field", spec.id_field
    for key in spec.required:
        is_numeric = field_types.get(key) in ("integer", "long", "float", "double")
        if not isinstance(message.value.get(key), Number if is_numeric else str):
            return "invalid_schema", "required_field", key
    if not 1 <= len(message.doc_id.encode()) <= 512:
        return "unstorable", "id_too_long" if message.doc_id else "empty_id", None
    if message.errors:
        return "unstorable", "mapping_error", ", ".join(sorted(message.errors))
    return "valid", None, None


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def deduplicate(rows):
    """Deduplicate and sort messages by partition and offset."""
    return sorted(
        {row.position: row for row in rows}.values(), key=lambda row: row.position
    )


def group_versions_by_id(messages):
    """Group storable messages by document ID, oldest first."""
    return group_by(
        sorted(
            (m for m in deduplicate(messages) if m.is_storable), key=lambda m: m.order
        ),
        lambda m: m.doc_id,
    )


def current(messages):
    return {
        doc_id: versions[-1]
        for doc_id, versions in group_versions_by_id(messages).items()
    }


def group_by_partition(messages):
    return group_by(deduplicate(messages), lambda m: m.partition_id)


def build_count_batches(messages, batch_size=5):
    """Return (batch number, messages) for each count-based batch in each partition."""
    return [
        (start // batch_size, partition_messages[start : start + batch_size])
        for partition_messages in group_by_partition(messages).values()
        for start in range(0, len(partition_messages), batch_size)
    ]


def build_timed_batches(messages, batch_size=5, timeout_ms=3000):
    """Simulate the buffer and timers, yielding (trigger, flush time, [(message, arrival time)]) per batch."""
    for partition_messages in group_by_partition(messages).values():
        buffer, timers, now_ms = [], deque(), -math.inf
        for message in partition_messages:
            now_ms = max(now_ms, to_epoch_ms(message.msg_ts))
            while timers and timers[0] <= now_ms:
                deadline_ms = timers.popleft()
                if buffer:
                    yield "timer", deadline_ms, buffer
                    buffer = []
            buffer.append((message, now_ms))
            timers.append(now_ms + timeout_ms)
            if len(buffer) == batch_size:
                yield "count", now_ms, buffer
                buffer = []
        if buffer:
            yield "timer", timers[0], buffer


def chains(parents):
    """Traverse each ID's ancestors, yielding (ID, termination reason, last ID reached, depth)."""
    for start_id in parents:
        node_id, visited = start_id, {start_id}
        while parents[node_id] in parents and parents[node_id] not in visited:
            node_id = parents[node_id]
            visited.add(node_id)
        if parents[node_id] in visited:
            yield start_id, "loop", None, None
        else:
            yield start_id, (
                "top" if parents[node_id] is None else "missing"
            ), node_id, len(visited) - 1


def values_at(value, path):
    """Return the non-null typed values at `path`, given as a list of keys."""
    elements = as_list(value)
    return (
        [leaf for element in elements for leaf in values_at(element[path[0]], path[1:])]
        if path
        else elements
    )


def flatten(value, path=None):
    """Yield (path, value) for each non-null value in a parsed object, in document order, exploding arrays."""
    if isinstance(value, list):
        for element in value:
            yield from flatten(element, path)
        return
    if value is not None and path is not None:
        yield path, value
    if isinstance(value, dict):
        for key, member in value.items():
            yield from flatten(member, key if path is None else f"{path}.{key}")


def inferred_type(value):
    if isinstance(value, Number):
        return "long" if value.is_integer else "float"
    if isinstance(value, str):
        return "date" if parse_iso_date(value) else "text"
    return json_type(value)


class Tables:
    """Read and cache the Parquet tables in a data directory without Spark."""

    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)

    @cache
    def table(self, name):
        return pq.read_table(f"{self.dir}/{name}.parquet").to_pylist()

    @cache
    def rows(self, spec, assessed_by=None):
        return [
            classify_message(row, assessed_by or spec)
            for row in self.table(MESSAGE_TABLES[spec.name])
        ]

    @cache
    def messages(self, spec):
        return deduplicate(self.rows(spec))

    @cache
    def current(self, spec):
        return current(self.rows(spec))
