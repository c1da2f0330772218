"""Delivering documents to a bulk endpoint: build one request per batch, send with retries, keep receipts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timezone
from time import monotonic, sleep
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from millrace.functions.quoting import literal
from millrace.operators.delivery_log import MAX_ATTEMPTS
from millrace.operators.documents import append_metadata_expr
from millrace.operators.frames import aggregate, with_columns
from millrace.sinks.actions import Action
from millrace.sinks.endpoints import Endpoint, Request, Send
from millrace.sinks.layers import LayeredTable
from millrace.sinks.store import Store

UNREACHABLE = "unreachable"
NOT_SENT = "not_sent"

_OUTCOME_SCHEMA = "attempts int, errors array<string>, request_error string, sent_at timestamp, took_ms bigint"


class DeliveryOutcome(NamedTuple):
    """The number of attempts made for a batch, and how the last one went."""

    attempts: int
    errors: list[str | None]
    request_error: str | None
    sent_at: datetime
    took_ms: int | None

    @classmethod
    def not_sent(cls, request: Request) -> DeliveryOutcome:
        return cls(
            0,
            [NOT_SENT] * request.documents,
            "an earlier batch failed",
            datetime.now(timezone.utc),
            None,
        )


class DeliveryFailed(RuntimeError):
    """Some batch used up its attempts. ``receipts`` holds the outcome of every document, delivered or not."""

    def __init__(self, failed: int, receipts: DataFrame):
        super().__init__(
            f"{failed} documents are in batches that could not be delivered"
        )
        self.failed = failed
        self.receipts = receipts


@dataclass(frozen=True)
class RetryPolicy:
    """A batch is resent whole until an attempt has no error. The n-th wait lasts n times ``delay_ms``."""

    max_attempts: int = MAX_ATTEMPTS
    delay_ms: float = 1_000

    def send(self, send: Send, request: Request) -> DeliveryOutcome:
        while True:
            sent_at = datetime.now(timezone.utc)
            started = monotonic()
            try:
                errors = send(request)
                if len(errors) != request.documents:
                    raise ConnectionError(
                        f"{len(errors)} answers to {request.documents} documents"
                    )
                outcome = DeliveryOutcome(
                    request.attempt,
                    errors,
                    None,
                    sent_at,
                    int(1000 * (monotonic() - started)),
                )
            except OSError as error:
                outcome = DeliveryOutcome(
                    request.attempt,
                    [UNREACHABLE] * request.documents,
                    str(error),
                    sent_at,
                    None,
                )
            if not any(outcome.errors) or request.attempt >= self.max_attempts:
                return outcome
            sleep(request.attempt * self.delay_ms / 1000)
            request = request._replace(attempt=request.attempt + 1)


def build_requests(
    batches: DataFrame,
    index_name: str,
    action: Action = Action.INDEX,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Give each stamped batch its ``body``, with two lines for each of its ``items``, and keep the columns ``keep``.

    An item is a valid message with its ``topic``, ``doc_id`` and normalised ``document``, which moves into the body.
    """
    lines = action.lines(
        index_name, "item", append_metadata_expr("item.document", "item.topic")
    )
    others = (
        f"item.{name}"
        for name in batches.schema["items"].dataType.elementType.names
        if name != "document"
    )
    return batches.selectExpr(
        f"{literal(index_name)} AS index_name",
        "partition_id",
        "batch_first_offset",
        "batch_id",
        "processed_time",
        *keep,
        f"transform(items, item -> struct({', '.join(others)})) AS items",
        f"array_join(transform(items, item -> {lines}), '') AS body",
    )


def send_requests(
    requests: DataFrame,
    endpoint: Endpoint,
    retry: RetryPolicy = RetryPolicy(),
    fail_fast: bool = False,
) -> DataFrame:
    """Send from the executors and give one receipt per item, with ``attempts``, ``batch_ok`` and ``error``.

    With ``fail_fast``, a task leaves its remaining batches unsent once one has failed for good,
    rather than waiting out the retries of each against a server that is down.

    Every action on the result sends again, so write it once and read that. A retried task also
    resends, which is harmless because indexing a document twice gives the same document.
    """
    outcome_type = StructType.fromDDL(_OUTCOME_SCHEMA)
    arrow_type = to_arrow_type(outcome_type)

    def send_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            send, has_given_up = None, False
            for batch in batches:
                send = send or stack.enter_context(endpoint.connect())
                outcomes = []
                for request in _iter_requests(batch):
                    outcome = (
                        DeliveryOutcome.not_sent(request)
                        if has_given_up
                        else retry.send(send, request)
                    )
                    has_given_up = fail_fast and any(outcome.errors)
                    outcomes.append(outcome)
                yield batch.drop_columns("body").append_column(
                    "outcome", pa.array(outcomes, arrow_type)
                )

    sized = with_columns(requests, request_bytes="bigint(octet_length(body))")
    schema = StructType(
        [*sized.drop("body").schema, StructField("outcome", outcome_type)]
    )
    items = sized.mapInArrow(send_all, schema).selectExpr(
        "* EXCEPT (items, outcome)",
        "outcome.*",
        "size(array_compact(outcome.errors)) = 0 AS batch_ok",
        "inline(arrays_zip(items, outcome.errors)) AS (item, error)",
    )
    return items.selectExpr("* EXCEPT (item, errors)", "item.*")


def _iter_requests(batch: pa.RecordBatch) -> Iterator[Request]:
    columns = (
        batch["batch_id"],
        batch["batch_first_offset"],
        batch["items"].value_lengths(),
        batch["body"],
    )
    return map(Request, *(column.to_pylist() for column in columns))


def get_receipts_table(
    store: Store, index_name: str, schema: StructType
) -> LayeredTable:
    return store.index_table(
        "receipts", index_name, schema, key=("partition_id", "msg_offset")
    )


def record_receipts(
    sent: DataFrame, store: Store, index_name: str, layer: str
) -> DataFrame:
    """Run :func:`send_requests` once, write its receipts and counts as ``layer``, and return the written receipts.

    Raises:
        DeliveryFailed: After writing, if any batch used up its attempts. All its documents count as failed.
    """
    # Always a new version: a retried micro-batch has to send again, and its outcome replaces the earlier one.
    version = uuid.uuid4().hex[:8]
    table = get_receipts_table(store, index_name, sent.schema)
    table.write(layer, sent, version=version)

    receipts = table.read(layer)
    counts = aggregate(
        receipts,
        "index_name",
        bulk_success="count_if(batch_ok)",
        bulk_failures="count_if(NOT batch_ok)",
    )
    store.delivery_counts.write(layer, counts, version=version)
    totals = store.delivery_counts.read(layer).first()
    if totals and totals.bulk_failures:
        raise DeliveryFailed(totals.bulk_failures, receipts)
    return receipts
