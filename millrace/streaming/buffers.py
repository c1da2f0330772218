"""Per-partition message buffers that persist across micro-batches and are filled in parallel.

Keyed state would send a whole partition to a single task. Instead, each micro-batch writes its batches as
one table layer. The layer also stores each partition's *open* batch, with its buffered messages and
pending timers, and the next micro-batch resumes from that state.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from millrace.operators.batching import BATCH_SIZE, FLUSH_TIMEOUT_MS
from millrace.operators.frames import aggregate, cached, with_columns, union_all
from millrace.operators.joins import LookupTable
from millrace.sinks.store import Store
from millrace.streaming.redeliveries import SeenOffsets

_BATCH_SCHEMA = "partition_id bigint, batch_no bigint, flushed_by string, flushed_ms bigint, timers array<bigint>"


@dataclass(frozen=True)
class FlushTrigger:
    """Conditions for flushing a buffer: it reaches ``size`` messages, or any timer fires.

    Each message sets a timer that fires after ``timeout_ms`` and is never cancelled. None disables timers.
    """

    size: int = BATCH_SIZE
    timeout_ms: int | None = FLUSH_TIMEOUT_MS


class MessageBuffers:
    """Per-partition buffers for ``job``. Messages need ``partition_id`` and the columns in ``item_schema``.

    ``item_schema`` must start with ``msg_offset``. A batch's ``items`` are sorted by ``arrived_ms``, then offset.
    """

    def __init__(
        self,
        store: Store,
        job: str,
        item_schema: StructType | str,
        trigger: FlushTrigger = FlushTrigger(),
    ):
        item_schema = (
            StructType.fromDDL(item_schema)
            if isinstance(item_schema, str)
            else item_schema
        )
        self._item = StructType([StructField("arrived_ms", LongType()), *item_schema])
        schema = StructType.fromDDL(_BATCH_SCHEMA).add("items", ArrayType(self._item))
        # Each micro-batch rewrites open batches, so compaction keeps only their latest state. Flushed ones are final.
        self._table = store.index_table(
            "batches", job, schema, key=("partition_id", "batch_no")
        )
        self._unmerged = store.index_table("batches", job, schema)
        self._seen = SeenOffsets(store, job)
        self._trigger = trigger

    def advance(self, messages: DataFrame, batch_name: str, now: int) -> DataFrame:
        """Fire the timers due by ``now``, buffer previously unseen messages, and return the flushed batches.

        Late messages are buffered like any other. The result is persisted before it is returned, so
        replaying ``batch_name`` yields the same batches regardless of the current time.
        ``messages`` is read three times and shuffled once, so cache it if it is expensive to compute.
        """
        if not self._table.layers(batch_name):
            with ExitStack() as cache_stack:

                def cache(df: DataFrame) -> DataFrame:
                    return cache_stack.enter_context(cached(df))

                incoming = self._seen.arrivals(messages, batch_name)
                states = cache(self._states(incoming.counts(), now))
                start_positions = LookupTable(
                    states.selectExpr("partition_id", "start"),
                    "partition_id",
                    keep=cache,
                )
                self._table.write(
                    batch_name,
                    self._batches(
                        incoming.numbered(start_positions, cache), states, now
                    ),
                )
        return self.flushed(batch_name)

    def flushed(self, batch_name: str | None = None) -> DataFrame:
        """Read the batches flushed by one micro-batch, or by all of them if ``batch_name`` is None.

        Rows include ``batch_no``, ``flushed_by``, ``flushed_ms`` and ``items``.
        """
        return (
            self._unmerged.read(batch_name)
            .where("flushed_by IS NOT NULL")
            .drop("timers")
        )

    def next_deadline(self) -> int | None:
        """Return the earliest timer deadline among non-empty buffers, if any."""
        return (
            self._open_batches()
            .where("size(items) > 0")
            .selectExpr("min(array_min(timers))")
            .first()[0]
        )

    def _open_batches(self) -> DataFrame:
        return self._table.read_folders(list(self._table.layers().values())[-1:]).where(
            "flushed_by IS NULL"
        )

    def _states(self, counts: DataFrame, now: int) -> DataFrame:
        """Return each partition's open batch, ``is_due`` flag, and ``start`` and ``end`` positions for new messages."""
        size = self._trigger.size
        timeout_ms = self._trigger.timeout_ms
        joined_df = counts.join(self._open_batches(), "partition_id", "full")
        defaults = {
            "arriving": "0L",
            "batch_no": "0L",
            "items": "array()",
            "timers": "array()",
        }
        states = with_columns(
            joined_df,
            **{
                name: f"coalesce({name}, {default})"
                for name, default in defaults.items()
            },
        )
        states = with_columns(
            states,
            is_due=f"size(items) > 0 AND exists(timers, timer -> timer <= {now})",
        )
        states = with_columns(
            states, start=f"batch_no * {size} + if(is_due, {size}, size(items))"
        )
        new_timers_expr = (
            "array()"
            if timeout_ms is None
            else f"if(arriving > 0, array({now + timeout_ms}L), array())"
        )
        timers_expr = (
            f"concat(filter(timers, timer -> timer > {now}), {new_timers_expr})"
        )
        return with_columns(states, end="start + arriving", timers=timers_expr)

    def _batches(
        self, new_messages: DataFrame, states: DataFrame, now: int
    ) -> DataFrame:
        size = self._trigger.size
        buffered_items = states.selectExpr(
            "partition_id", "batch_no", "explode(items) AS item", "is_due"
        )
        # Always emit the open batch that will receive the next message, even if it is still empty.
        open_batches = states.selectExpr(
            "partition_id", f"end DIV {size} AS batch_no", "timers"
        )
        new_items = with_columns(new_messages, arrived_ms=f"{now}L").selectExpr(
            "partition_id",
            f"place DIV {size} AS batch_no",
            f"struct({', '.join(self._item.names)}) AS item",
        )
        batches = aggregate(
            union_all([new_items, buffered_items, open_batches]),
            "partition_id",
            "batch_no",
            items="sort_array(collect_set(item))",
            is_due="bool_or(is_due)",
            timers="max(timers)",
        )
        flush_reason_expr = (
            "CASE WHEN is_due THEN 'timer' WHEN timers IS NULL THEN 'count' END"
        )
        return with_columns(batches, flushed_by=flush_reason_expr, flushed_ms=f"{now}L")
