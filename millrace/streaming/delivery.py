"""At-least-once delivery from a topic to a bulk endpoint. Rejected rows, counts and receipts go to the store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.ingestion import screened
from millrace.mapping import IndexSpec, struct_type
from millrace.operators.batching import collect_unordered_batches, collect_batches
from millrace.operators.documents import COMPACT_JSON
from millrace.operators.frames import with_columns
from millrace.operators.validation import IS_VALID
from millrace.runs import Run, now_ms
from millrace.sinks import bulk
from millrace.sinks.actions import Action
from millrace.sinks.bulk import DeliveryFailed, RetryPolicy
from millrace.sinks.endpoints import Endpoint
from millrace.sinks.store import Store
from millrace.sources.topics import Topic
from millrace.streaming.batching import TimedQuery, start_with_timers
from millrace.streaming.buffers import MessageBuffers, FlushTrigger
from millrace.streaming.runner import start_micro_batches

_ITEM_SCHEMA = (
    "msg_offset bigint, msg_ts timestamp, topic string, doc_id string, document string"
)
_RECEIPT_SCHEMA = """partition_id bigint, msg_offset bigint, index_name string, doc_id string, topic string,
    batch_id string, processed_time bigint, arrived_ms bigint, flushed_by string, attempts int, batch_ok boolean,
    error string, request_error string, request_bytes bigint, sent_at timestamp, took_ms bigint"""

# Callback that batches and sends a micro-batch's messages after validation.
_Sender = Callable[[DataFrame, Run], None]


@dataclass(frozen=True)
class Delivery:
    """Sends messages from ``topic`` to the ``spec`` index at ``endpoint``, creating the index if needed.

    Attributes:
        connections: Maximum number of concurrent requests. Defaults to one per core.
        after_write: Called after a micro-batch is sent, before its progress is committed.
    """

    topic: Topic
    spec: IndexSpec
    endpoint: Endpoint
    store: Store
    trigger: FlushTrigger = FlushTrigger()
    retry: RetryPolicy = RetryPolicy()
    connections: int | None = None
    after_write: Callable[[Run], None] | None = None

    def start(
        self, interval: str | None = None, action: Action = Action.VERSIONED_INDEX
    ) -> StreamingQuery:
        """Send each micro-batch's indexable messages immediately, so a partition's last batch may be partial.

        A batch that exhausts its retries fails the query before progress is committed, so a restart
        resends that micro-batch.
        """

        def send(validated_df: DataFrame, run: Run) -> None:
            batches = collect_batches(
                self._items(validated_df.where("reason IS NULL")),
                run.batch_size,
                self._tasks,
            )
            self._send(run.stamp(batches, self.spec), run, action)

        return self._start(send, interval)

    def start_timed(self, action: Action = Action.KEEP_LATEST) -> TimedQuery:
        """Buffer indexable messages until a partition's batch is full or a timer fires. Redeliveries are dropped.

        Buffers and timers persist across restarts. Failures are handled as in :meth:`start`.
        """
        job = f"deliver-timed-{self.spec.name}"
        buffers = MessageBuffers(self.store, job, self._item_schema, self.trigger)

        def send(validated_df: DataFrame, run: Run) -> None:
            flushed_df = buffers.advance(
                self._items(validated_df.where("reason IS NULL")),
                run.name,
                run.processed_time,
            )
            enriched_df = run.stamp(
                with_columns(flushed_df, batch_first_offset="items[0].msg_offset"),
                self.spec,
            )
            batches = with_columns(
                enriched_df, processed_time="flushed_ms"
            ).repartition(self._tasks, "batch_id")
            self._send(batches, run, action, keep=["flushed_by"])

        self.endpoint.create_index(self.spec)
        stream = self.topic.stream(self.store.spark)
        checkpoint = self.store.checkpoint(job)
        return start_with_timers(
            stream, checkpoint, buffers, partial(self._handle, send)
        )

    def start_unchecked(
        self, interval: str | None = None, action: Action = Action.VERSIONED_INDEX
    ) -> StreamingQuery:
        """Send all valid rows, including duplicates, and rely on the endpoint to reject bad ids and values.

        A batch that exhausts its retries is recorded in the counts and receipts, but does not fail the query.
        """

        def send(validated_df: DataFrame, run: Run) -> None:
            batches = collect_unordered_batches(
                self._items(validated_df.where(IS_VALID)), run.batch_size, self._tasks
            )
            with suppress(DeliveryFailed):
                self._send(run.stamp(batches, self.spec), run, action, fail_fast=False)

        return self._start(send, interval)

    def receipts(self) -> DataFrame:
        """Return the latest receipt for each message, with its typed ``doc``.

        ``arrived_ms`` and ``flushed_by`` are populated only for timed delivery.
        """
        schema = StructType.fromDDL(_RECEIPT_SCHEMA).add(
            "doc", struct_type(self.spec.fields)
        )
        return bulk.get_receipts_table(self.store, self.spec.name, schema).read()

    @property
    def _tasks(self) -> int:
        return self.connections or self.store.spark.sparkContext.defaultParallelism

    @property
    def _item_schema(self) -> StructType:
        return StructType.fromDDL(_ITEM_SCHEMA).add(
            "doc", struct_type(self.spec.fields)
        )

    def _items(self, validated_df: DataFrame) -> DataFrame:
        return validated_df.select("partition_id", *self._item_schema.names)

    def _start(self, send: _Sender, interval: str | None) -> StreamingQuery:
        self.endpoint.create_index(self.spec)
        stream = self.topic.stream(self.store.spark)
        checkpoint = self.store.checkpoint(f"deliver-{self.spec.name}")
        return start_micro_batches(
            stream, checkpoint, partial(self._handle, send), interval
        )

    def _handle(
        self,
        send: _Sender,
        messages: DataFrame,
        batch_name: str,
        now: int | None = None,
    ) -> None:
        run = Run(batch_name, now or now_ms(), self.trigger.size)
        document_expr = f"if({IS_VALID}, {COMPACT_JSON}, NULL)"
        with screened(
            messages, self.spec, self.store, run, document=document_expr
        ) as validated_df:
            send(validated_df, run)
        if self.after_write:
            self.after_write(run)

    def _send(
        self,
        batches: DataFrame,
        run: Run,
        action: Action,
        keep: Sequence[str] = (),
        fail_fast: bool = True,
    ) -> None:
        requests = bulk.build_requests(batches, self.spec.name, action, keep).coalesce(
            self._tasks
        )
        results = bulk.send_requests(requests, self.endpoint, self.retry, fail_fast)
        bulk.record_receipts(results, self.store, self.spec.name, run.label(self.spec))
