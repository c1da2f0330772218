"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
TIMESTAMP = pa.timestamp("us", "UTC")
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "partition_id": pa.int64(),
        "topic": pa.string(),
        "msg_ts": TIMESTAMP,
        "msg_key": pa.string(),
        "payload": pa.binary(),
    }
)


def make_message(payload, offset, partition=0, at_ms=None):
    """Build a topic row, encoding dicts as JSON and strings as UTF-8. `at_ms` defaults to the offset."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    return {
        "msg_offset": offset,
        "partition_id": partition,
        "topic": "feed.test",
        "msg_ts": START + timedelta(milliseconds=offset if at_ms is None else at_ms),
        "msg_key": None,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def country(name, population=1, capital="Capital"):
    return {"name": name, "capital": capital, "population": population}


def numbered(payloads):
    return [make_message(payload, offset) for offset, payload in enumerate(payloads)]


def make_topic_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, MESSAGE_ARROW_SCHEMA))


def publish(topic_dir: Path, rows):
    """Append a Parquet file to a recorded topic via a hidden temp file, so streams never read a partial write."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(topic_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, MESSAGE_ARROW_SCHEMA), topic_dir / f".{filename}"
    )
    (topic_dir / f".{filename}").rename(topic_dir / filename)


def records(frame: DataFrame):
    return frame.toArrow().to_pylist()


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def assert_rows(actual, expected):
    """Assert that rows match in any order, including duplicates. Structs and dicts are compared by position."""
    actual_counts = Counter(
        map(_to_hashable, records(actual) if isinstance(actual, DataFrame) else actual)
    )
    expected_counts = Counter(map(_to_hashable, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
