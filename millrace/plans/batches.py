"""Jobs that batch valid country messages from a recorded topic or a live stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import COUNTRIES
from millrace.operators import batching
from millrace.operators.batching import BATCH_SIZE, FLUSH_TIMEOUT_MS
from millrace.operators.frames import aggregate
from millrace.operators.validation import keep_valid
from millrace.plans.inputs import read_messages, get_topic
from millrace.sinks.store import Store
from millrace.sources.replay import replay
from millrace.streaming.batching import (
    read_count_batches,
    start_count_batching,
    start_timed_batching,
    read_timed_batches,
)
from millrace.streaming.buffers import FlushTrigger


def batch_by_count(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Split each partition into batches of ``size`` and return each message's batch and position within it."""
    offsets_df = _read_valid_countries(spark, data_dir).select(
        "partition_id", "msg_offset"
    )
    return batching.batch_by_count(offsets_df, size).drop("batch_first_offset")


def batch_by_count_or_timeout(
    spark: SparkSession,
    data_dir: str,
    size: int = BATCH_SIZE,
    timeout_ms: int = FLUSH_TIMEOUT_MS,
) -> DataFrame:
    """Simulate flushing by count or timeout on the recorded topic and return the resulting batches."""
    return batching.batch_by_count_or_timeout(
        _read_valid_countries(spark, data_dir), [size], timeout_ms
    ).drop("batch_size", "wait_ms")


def batch_flush_profile(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (5, 100, 10_000),
    timeout_ms: int = FLUSH_TIMEOUT_MS,
) -> DataFrame:
    """Report simulated request counts and message wait times for each candidate batch size."""
    return aggregate(
        batching.batch_by_count_or_timeout(
            _read_valid_countries(spark, data_dir), sizes, timeout_ms
        ),
        "batch_size",
        "flushed_by",
        batches="count(*)",
        messages="sum(messages)",
        largest_batch="max(messages)",
        mean_wait_ms="sum(wait_ms) / sum(messages)",
    )


def batch_by_count_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, portions: int = 3
) -> DataFrame:
    """Replay the topic in ``portions`` chunks, restarting the stream for each, and return the full batches emitted."""
    store = Store.at(spark, output_dir)
    for topic in replay(get_topic(data_dir, COUNTRIES).read(spark), store, portions):
        start_count_batching(topic, COUNTRIES, store).awaitTermination()
    return read_count_batches(store).selectExpr(
        "partition_id",
        "batch_no",
        "array_min(items.msg_offset) AS first_offset",
        "array_max(items.msg_offset) AS last_offset",
        "items.doc_id AS doc_ids",
    )


def batch_by_timeout_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeout_ms: int = FLUSH_TIMEOUT_MS,
) -> DataFrame:
    """Batch the stream by count or processing-time timeout until all buffers are flushed, and return the batches."""
    store = Store.at(spark, output_dir)
    topic = get_topic(data_dir, COUNTRIES)
    trigger = FlushTrigger(timeout_ms=timeout_ms)
    start_timed_batching(topic, COUNTRIES, store, trigger).stop_when_flushed()
    return read_timed_batches(store).selectExpr(
        "partition_id",
        "array_min(items.msg_offset) AS first_offset",
        "array_max(items.msg_offset) AS last_offset",
        "size(items) AS messages",
        "items.msg_offset AS offsets",
        "items.doc_id AS doc_ids",
        "flushed_by",
        "timestamp_millis(flushed_ms) AS flushed_at",
        "flushed_ms - items[0].arrived_ms AS longest_wait_ms",
    )


def _read_valid_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_valid(read_messages(spark, data_dir, COUNTRIES), COUNTRIES)
