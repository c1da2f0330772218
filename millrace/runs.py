"""Run tracking that identifies each load by its input, so reruns are idempotent and new input is never skipped."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace import storage
from millrace.mapping import IndexSpec
from millrace.operators.batching import BATCH_SIZE, batch_by_offset, with_batch_metadata
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.offsets import filter_unconsumed
from millrace.sinks.index import to_index_rows
from millrace.sinks.layers import format_layer_name
from millrace.sinks.store import Store

_MESSAGE_KEY = ["topic", "partition_id", "msg_offset"]
_LEDGER_SCHEMA = "topic string, partition_id bigint, msg_offset bigint"
_LOAD_SERIES = "load"


@dataclass(frozen=True)
class Run:
    """A single load. ``name`` identifies the layers it writes, so a rerun only writes the missing ones.

    A run with the same name and a different ``version`` overwrites those layers.
    """

    name: str
    processed_time: int
    batch_size: int = BATCH_SIZE
    version: str = ""

    @classmethod
    def rebuilding(
        cls, name: str, messages: DataFrame, processed_time: int, *settings: object
    ) -> Run:
        """Create a run for a full rebuild from ``messages``, versioned by a fingerprint of its inputs."""
        row_hash_expr = (
            f"CAST(xxhash64({', '.join(_MESSAGE_KEY)}, msg_ts) AS decimal(28))"
        )
        fingerprint = tuple(
            messages.selectExpr("count(*)", f"sum({row_hash_expr})").first()
        )
        version = hashlib.sha256(
            repr((fingerprint, processed_time, settings)).encode()
        ).hexdigest()[:16]
        return cls(name, processed_time, version=version)

    @property
    def is_first_load(self) -> bool:
        return self.name == format_layer_name(_LOAD_SERIES, 0)

    def label(self, spec: IndexSpec) -> str:
        return f"{spec.name}-{self.name}"

    def stamp(self, batched: DataFrame, spec: IndexSpec) -> DataFrame:
        """Add this run's ``batch_id`` and ``processed_time`` to batched messages."""
        return with_batch_metadata(batched, self.label(spec), self.processed_time)

    def documents(self, validated: DataFrame, spec: IndexSpec) -> DataFrame:
        """Batch the storable messages by offset and convert them to index rows with batch metadata."""
        return to_index_rows(
            self.stamp(
                batch_by_offset(validated.where("reason IS NULL"), self.batch_size),
                spec,
            )
        )


def now_ms() -> int:
    return time.time_ns() // 1_000_000


def iter_pending_loads(
    messages: DataFrame, store: Store, target: str, processed_time: int
) -> Iterator[tuple[Run, DataFrame]]:
    """Yield the runs needed to sync ``target`` with ``messages``, if any, each with its input rows.

    A ledger records the offset of every row assigned to a load, so each late or redelivered message
    is picked up exactly once. A load is recorded before it starts and marked complete when the
    caller advances the iterator. An interrupted load is yielded again first, with the same rows.
    ``messages`` must return the same rows on every read, as a recorded topic does.
    """
    ledger = store.index_table("loads", target, _LEDGER_SCHEMA)

    def yield_and_commit(
        name: str, load_messages: DataFrame
    ) -> Iterator[tuple[Run, DataFrame]]:
        yield Run(name, processed_time), load_messages
        storage.write_text_if_absent(store.spark, f"{ledger.path}/_done/{name}", "")

    last_layer = max(ledger.layers(), default=None)
    if last_layer is None:
        ledger.write(format_layer_name(_LOAD_SERIES, 0), messages)
        yield from yield_and_commit(format_layer_name(_LOAD_SERIES, 0), messages)
        return
    if not storage.exists(store.spark, f"{ledger.path}/_done/{last_layer}"):
        yield from yield_and_commit(
            last_layer, _select_messages_at_offsets(messages, ledger.read(last_layer))
        )
    new_offsets = messages.select(*_MESSAGE_KEY).exceptAll(ledger.read())
    if not new_offsets.isEmpty():
        name = format_layer_name(_LOAD_SERIES, int(last_layer.rpartition("-")[2]) + 1)
        ledger.write(name, new_offsets)
        yield from yield_and_commit(
            name, _select_messages_at_offsets(messages, ledger.read(name))
        )


def _select_messages_at_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each message once per entry in ``offsets``. Payloads before a partition's first entry are not read."""
    candidates = filter_unconsumed(
        messages,
        aggregate(offsets, "partition_id", next_offset="min(msg_offset)"),
        others=False,
    )
    matched = candidates.distinct().join(
        aggregate(offsets, *_MESSAGE_KEY, copies="count(*)"), _MESSAGE_KEY
    )
    return with_columns(matched, copies="explode(sequence(1, copies))").select(
        *messages.columns
    )
