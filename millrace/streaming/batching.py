"""Streaming batching by count, with an optional processing-time timeout to flush low-traffic partitions."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.mapping import IndexSpec
from millrace.operators.batching import BATCH_SIZE
from millrace.operators.frames import cached, ensure_parallelism
from millrace.operators.validation import keep_valid
from millrace.runs import now_ms
from millrace.sinks.store import Store
from millrace.sources.topics import Topic
from millrace.streaming.buffers import MessageBuffers, FlushTrigger
from millrace.streaming.runner import start_micro_batches, with_heartbeat

# How often a timed query checks for expired timers and new input.
TIMER_POLL_INTERVAL = "200 milliseconds"

_ITEM_SCHEMA = "msg_offset bigint, doc_id string"
_BY_COUNT, _BY_TIMER = "count-batching", "timed-batching"


@dataclass(frozen=True)
class TimedQuery:
    """A streaming query with flush timers. Runs until explicitly stopped."""

    query: StreamingQuery
    _is_idle: threading.Event

    def stop_when_flushed(self) -> None:
        """Wait until all input is consumed and all buffers are empty, then stop. Raises if the query fails first."""
        self._is_idle.clear()
        try:
            while not self.query.awaitTermination(0.05):
                if self._is_idle.is_set() and self._has_caught_up():
                    return
        finally:
            self.query.stop()

    def _has_caught_up(self) -> bool:
        """Check that the source offset did not advance. An empty micro-batch may just have read an empty file."""
        source_progress = self.query.lastProgress.sources[0]
        return source_progress.startOffset == source_progress.endOffset


def start_count_batching(
    topic: Topic,
    spec: IndexSpec,
    store: Store,
    interval: str | None = None,
    size: int = BATCH_SIZE,
) -> StreamingQuery:
    """Append a batch for every ``size`` valid messages in a partition, dropping redeliveries."""
    buffers = MessageBuffers(
        store, _BY_COUNT, _ITEM_SCHEMA, FlushTrigger(size, timeout_ms=None)
    )

    def buffer_messages(messages: DataFrame, batch_name: str) -> None:
        with cached(_select_valid_ids(messages, spec)) as valid_df:
            buffers.advance(valid_df, batch_name, now_ms())

    return start_micro_batches(
        topic.stream(store.spark),
        store.checkpoint(_BY_COUNT),
        buffer_messages,
        interval,
    )


def read_count_batches(store: Store) -> DataFrame:
    """Read the batches emitted by :func:`start_count_batching`."""
    return MessageBuffers(store, _BY_COUNT, _ITEM_SCHEMA).flushed()


def start_timed_batching(
    topic: Topic, spec: IndexSpec, store: Store, trigger: FlushTrigger = FlushTrigger()
) -> TimedQuery:
    """Batch like :func:`start_count_batching`, but also flush partial buffers on a timeout."""
    buffers = MessageBuffers(store, _BY_TIMER, _ITEM_SCHEMA, trigger)

    def buffer_messages(messages: DataFrame, batch_name: str, now: int) -> None:
        with cached(_select_valid_ids(messages, spec)) as valid_df:
            buffers.advance(valid_df, batch_name, now)

    return start_with_timers(
        topic.stream(store.spark), store.checkpoint(_BY_TIMER), buffers, buffer_messages
    )


def read_timed_batches(store: Store) -> DataFrame:
    """Read the batches emitted by :func:`start_timed_batching`."""
    return MessageBuffers(store, _BY_TIMER, _ITEM_SCHEMA).flushed()


def start_with_timers(
    stream: DataFrame,
    checkpoint: str,
    buffers: MessageBuffers,
    handler: Callable[[DataFrame, str, int], None],
) -> TimedQuery:
    """Call ``handler(df, batch_name, now)`` on new input or timer expiry. The handler must advance ``buffers``."""
    is_idle, deadline = threading.Event(), None
    is_first_batch = True

    def process_batch(messages: DataFrame, batch_name: str) -> None:
        nonlocal deadline, is_first_batch
        now = now_ms()
        # The first micro-batch may be a replay of one that failed after a timer flush.
        if (
            is_first_batch
            or (deadline is not None and deadline <= now)
            or not messages.isEmpty()
        ):
            is_idle.clear()
            handler(messages, batch_name, now)
            deadline, is_first_batch = buffers.next_deadline(), False
        elif deadline is None:
            is_idle.set()

    return TimedQuery(
        start_micro_batches(
            with_heartbeat(stream), checkpoint, process_batch, TIMER_POLL_INTERVAL
        ),
        is_idle,
    )


def _select_valid_ids(messages: DataFrame, spec: IndexSpec) -> DataFrame:
    return keep_valid(ensure_parallelism(messages), spec).select(
        "partition_id", "msg_offset", "doc_id"
    )
