"""Deduplication of redelivered messages, no matter how late the original or the duplicate arrives.

No watermark can bound the delay, and ``dropDuplicates`` would keep a state row for every message ever
seen. Offsets are nearly contiguous, so they are tracked in a bitmap table with one 64-bit word per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.frames import aggregate, cached, with_columns, union_all
from millrace.operators.joins import LookupTable
from millrace.operators.offsets import filter_unconsumed
from millrace.operators.running import RunningAggregate, with_running_aggregates
from millrace.sinks.layers import LayeredTable
from millrace.sinks.store import Store
from millrace.sources.topics import MESSAGE_SCHEMA, Topic
from millrace.streaming.runner import start_micro_batches

_BITMAP_KEY = ["partition_id", "msg_offset"]
_BITMAP_START_OFFSET = "msg_offset & ~63L"
_OFFSET_BIT_MASK = "shiftleft(1L, int(msg_offset & 63))"
_LOWER_BITS_MASK = "~shiftleft(-1L, int(msg_offset & 63))"


@dataclass(frozen=True)
class IncomingBatch:
    """A micro-batch's ``messages`` and the bitmaps (``words``) marking its previously unseen offsets."""

    messages: DataFrame
    words: DataFrame

    def counts(self) -> DataFrame:
        """Count new messages per partition as ``arriving``, omitting partitions that have none."""
        return aggregate(self.words, "partition_id", arriving="sum(bit_count(_bits))")

    def numbered(
        self, start_positions: LookupTable, cache: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Assign each new message a position (``place``) in offset order, beginning at its partition's ``start``.

        Duplicates within the micro-batch are kept and share a position. Positions come from counting
        the set bits before each message's bit, so only the bitmaps need sorting.
        """
        bitmaps = with_columns(self.words, _position="shiftright(_word, 6)")
        bitmaps = with_running_aggregates(
            bitmaps,
            ["partition_id"],
            "_position",
            _before=RunningAggregate("sum", "bigint(bit_count(_bits))"),
        )
        first_position_expr = "start + coalesce(_before, 0) AS _first"
        bitmaps = start_positions.attach(bitmaps).selectExpr(
            "partition_id", "_word", "_bits", first_position_expr
        )
        joined_df = LookupTable(bitmaps, "partition_id", "_word", keep=cache).attach(
            with_columns(self.messages, _word=_BITMAP_START_OFFSET)
        )
        numbered_df = with_columns(
            joined_df.where(f"_bits & {_OFFSET_BIT_MASK} != 0"),
            place=f"_first + bit_count(_bits & {_LOWER_BITS_MASK})",
        )
        return numbered_df.select(*self.messages.columns, "place")


class SeenOffsets:
    """Tracks the offsets a job has seen. Each micro-batch appends new ones as ``bits`` starting at ``msg_offset``."""

    def __init__(self, store: Store, job: str):
        self._table = store.index_table(
            "seen", job, "partition_id bigint, msg_offset bigint, bits bigint"
        )

    def first_deliveries(self, messages: DataFrame, batch_name: str) -> DataFrame:
        """Return one row per message first seen in micro-batch ``batch_name``. A replay returns the same rows.

        ``messages`` is read three times, so cache it. The bitmap table is read only from each
        partition's minimum incoming offset onward.
        """
        new_bitmaps = self._record(messages, batch_name)
        joined_df = with_columns(messages.distinct(), _word=_BITMAP_START_OFFSET).join(
            new_bitmaps, ["partition_id", "_word"]
        )
        return joined_df.where(f"_bits & {_OFFSET_BIT_MASK} != 0").select(
            *messages.columns
        )

    def arrivals(self, messages: DataFrame, batch_name: str) -> IncomingBatch:
        """Identify new messages like :meth:`first_deliveries`, for counting and numbering without shuffling them."""
        return IncomingBatch(messages, self._record(messages, batch_name))

    def _record(self, messages: DataFrame, batch_name: str) -> DataFrame:
        """Persist this micro-batch's new offsets and return them as one ``_bits`` bitmap per ``_word``."""
        bitmaps = aggregate(
            with_columns(
                messages, bits=_OFFSET_BIT_MASK, msg_offset=_BITMAP_START_OFFSET
            ),
            *_BITMAP_KEY,
            bits="bit_or(bits)",
        )
        if layer_paths := list(self._table.layers().values()):
            min_offsets = aggregate(
                messages, "partition_id", next_offset=f"min({_BITMAP_START_OFFSET})"
            )
            seen_bitmaps = filter_unconsumed(
                self._table.read_folders(layer_paths), min_offsets
            ).withColumnRenamed("bits", "known")
            bitmaps = aggregate(
                union_all([bitmaps, seen_bitmaps]),
                *_BITMAP_KEY,
                bits="bit_or(bits) & ~coalesce(bit_or(known), 0L)",
            )
        self._table.write(batch_name, bitmaps.where("bits != 0"))
        return self._table.read(batch_name).toDF("partition_id", "_word", "_bits")


def get_message_log(store: Store) -> LayeredTable:
    """Return the table that :func:`start_deduplicated_logging` appends to."""
    return store.table("message_log", MESSAGE_SCHEMA)


def start_deduplicated_logging(
    topic: Topic, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append the first delivery of each message to the store's message log."""
    seen_offsets = SeenOffsets(store, "message-log")

    def append_batch(messages: DataFrame, batch_name: str) -> None:
        with cached(messages):
            get_message_log(store).write(
                batch_name, seen_offsets.first_deliveries(messages, batch_name)
            )

    return start_micro_batches(
        topic.stream(store.spark),
        store.checkpoint("message-log"),
        append_batch,
        interval,
    )
