"""Batch the messages of each topic partition without processing a whole partition in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.clock import floor_divide
from millrace.functions.quoting import constant, literal
from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.running import RunningAggregate, with_running_aggregates
from millrace.storage import checkpoint

BATCH_SIZE = 5
FLUSH_TIMEOUT_MS = 3_000

# Width of the time slices used to compute flush deadlines, as a multiple of the timeout.
_TIMEOUTS_PER_SLICE = 64


def with_partition_position(messages: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add ``place``, each distinct message's 0-based position in its partition. Rows stay grouped by ``_block``."""
    ranked = with_running_aggregates(
        messages,
        ["partition_id"],
        "msg_offset",
        tasks,
        place=RunningAggregate("sum", "1L"),
    )
    return with_columns(ranked, place="coalesce(place, 0)")


def batch_by_count(messages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Deduplicate messages and assign them to batches of ``size`` in offset order, one row per message.

    Adds ``batch_no`` (0-based per partition), ``batch_position`` (1-based), ``batch_size`` and
    ``batch_first_offset``. Every column is shuffled three times; for wide rows use :func:`collect_batches`.
    """
    ranked = with_partition_position(messages.distinct())
    window = "OVER (PARTITION BY partition_id, batch_no)"
    numbered = with_columns(
        ranked, batch_no=f"place DIV {size}", batch_position=f"int(place % {size}) + 1"
    )
    batched = with_columns(
        numbered,
        batch_size=f"int(count(*) {window})",
        batch_first_offset=f"min(msg_offset) {window}",
    )
    return batched.drop("place", "_block")


def collect_batches(
    messages: DataFrame, size: int = BATCH_SIZE, tasks: int | None = None
) -> DataFrame:
    """Return one row per :func:`batch_by_count` batch, with the remaining message columns collected in ``items``.

    ``tasks`` sets the output parallelism. By default Spark sizes tasks by bytes, which is a poor
    predictor of how long the batches take to send.
    """
    numbered = with_columns(
        with_partition_position(messages.distinct(), tasks),
        batch_no=f"place DIV {size}",
    )
    return with_columns(
        aggregate_batches(numbered, _item_columns(messages), size),
        batch_first_offset="items[0].msg_offset",
    )


def aggregate_batches(
    numbered: DataFrame, columns: Sequence[str], size: int
) -> DataFrame:
    """Group rows from :func:`with_partition_position` by ``batch_no``, collecting ``columns`` into sorted ``items``.

    Batches are aggregated within each block. Only partial batches, such as those spanning blocks, are shuffled again.
    """
    batch_key = ["partition_id", "batch_no"]
    items_expr = f"sort_array(collect_list(struct({', '.join(columns)})))"
    block_batches = aggregate(numbered, *batch_key, "_block", items=items_expr).drop(
        "_block"
    )
    partial_batches = block_batches.where(f"size(items) < {size}")
    merged_batches = aggregate(
        partial_batches, *batch_key, items="sort_array(flatten(collect_list(items)))"
    )
    return union_all([block_batches.where(f"size(items) = {size}"), merged_batches])


def collect_unordered_batches(rows: DataFrame, size: int, tasks: int) -> DataFrame:
    """Like :func:`collect_batches`, but keep duplicates and batch a partition's co-located rows without global ordering."""
    sorted_rows = rows.sortWithinPartitions("partition_id", "msg_offset")
    chunked = with_columns(sorted_rows, lot=f"monotonically_increasing_id() DIV {size}")
    items_expr = f"sort_array(collect_list(struct({', '.join(_item_columns(rows))})))"
    batches = aggregate(
        chunked.repartition(tasks, "lot"), "partition_id", "lot", items=items_expr
    )
    return with_columns(batches.drop("lot"), batch_first_offset="items[0].msg_offset")


def _item_columns(messages: DataFrame) -> list[str]:
    return [
        "msg_offset",
        *(
            column
            for column in messages.columns
            if column not in ("partition_id", "msg_offset")
        ),
    ]


def batch_by_offset(messages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_first_offset``, the message offset rounded down to a multiple of ``size``.

    Offset gaps and rejected messages produce undersized batches, but no shuffle is needed. This suits
    table sinks, where a batch is only a label.
    """
    return with_columns(
        messages, batch_first_offset=f"msg_offset - pmod(msg_offset, {size})"
    )


def with_batch_metadata(
    batched: DataFrame, id_prefix: str, processed_time: int
) -> DataFrame:
    """Add ``batch_id`` and ``processed_time``. The ID uses the partition and offset, so it is stable across reruns."""
    return with_columns(
        batched,
        batch_id=f"concat_ws(':', {literal(id_prefix)}, partition_id, batch_first_offset)",
        processed_time=constant(processed_time),
    )


def batch_by_count_or_timeout(
    messages: DataFrame,
    sizes: Sequence[int] = (BATCH_SIZE,),
    timeout_ms: int = FLUSH_TIMEOUT_MS,
) -> DataFrame:
    """Simulate the batches flushed by a per-partition buffer, for each batch size in ``sizes``.

    A message's arrival time is the running maximum of ``msg_ts``. Each arrival starts a timer that is never
    cancelled. The buffer is flushed when it is full or when any timer fires; within the same
    millisecond, timers precede arrivals. Timers are independent of buffer state, so each partition is
    split into timeout windows first and then batched by count within each window.

    Returns ``batch_size``, ``partition_id``, ``first_offset``, ``last_offset``, ``messages``,
    ``flushed_by`` ('count' or 'timer'), ``flushed_at`` and ``wait_ms``, summed over the messages.
    """
    windowed = with_columns(
        _assign_timeout_windows(messages, timeout_ms),
        batch_size=f"explode(array({', '.join(map(str, sizes))}))",
    )
    batches = aggregate(
        with_columns(windowed, chunk="place DIV batch_size"),
        "batch_size",
        "partition_id",
        "deadline",
        "chunk",
        first_offset="min(msg_offset)",
        last_offset="max(msg_offset)",
        messages="int(count(*))",
        last_arrival="max(arrival)",
        until_deadline_ms="sum(deadline - arrival)",
    )
    flush_time = "if(messages = batch_size, last_arrival, deadline)"
    return batches.selectExpr(
        "batch_size",
        "partition_id",
        "first_offset",
        "last_offset",
        "messages",
        "if(messages = batch_size, 'count', 'timer') AS flushed_by",
        f"timestamp_millis({flush_time}) AS flushed_at",
        f"until_deadline_ms - messages * (deadline - {flush_time}) AS wait_ms",
    )


def _assign_timeout_windows(messages: DataFrame, timeout_ms: int) -> DataFrame:
    """Compute each message's ``arrival`` time, next flush ``deadline``, and position (``place``) in that window.

    A *tick* groups the messages of one offset block that arrive in the same millisecond. Deadlines
    are computed per tick, since the tick count is bounded by elapsed time rather than message volume.
    """
    timestamps = checkpoint(
        messages.selectExpr("partition_id", "msg_offset", "unix_millis(msg_ts) AS sent")
    )
    arrivals = with_running_aggregates(
        timestamps.distinct(),
        ["partition_id"],
        "msg_offset",
        latest=RunningAggregate("max", "sent"),
    )
    tick_key = ["partition_id", "_block", "arrival"]
    arrivals = with_columns(arrivals, arrival="greatest(sent, latest)")
    ticks = checkpoint(
        aggregate(arrivals, *tick_key, offsets="sort_array(collect_list(msg_offset))")
    )

    deadlines = _with_deadlines(
        ticks.selectExpr(*tick_key, "size(offsets) AS size"), timeout_ms
    )
    exploded = ticks.join(deadlines, tick_key).selectExpr(
        "*", "posexplode(offsets) AS (in_tick, msg_offset)"
    )
    return exploded.selectExpr(
        "partition_id", "msg_offset", "arrival", "deadline", "ahead + in_tick AS place"
    )


def _with_deadlines(ticks: DataFrame, timeout_ms: int) -> DataFrame:
    """Add each tick's ``deadline`` and ``ahead``, the number of earlier messages with the same deadline.

    Each tick is exploded into an arrival event and a timer event, so the next deadline is a running
    minimum in descending time order. That timer started less than one timeout earlier, and the ticks
    sharing it span at most one timeout, so a slice only needs to overlap the previous one by two timeouts.
    """
    slice_ms = _TIMEOUTS_PER_SLICE * timeout_ms
    arrival_slice = floor_divide("arrival", slice_ms)
    last_slice = floor_divide(f"arrival + {2 * timeout_ms}", slice_ms)
    sliced = with_columns(
        ticks, slice=f"explode(sequence({arrival_slice}, {last_slice}))"
    )
    events = with_columns(
        sliced, moment=f"explode(array(arrival, arrival + {timeout_ms}))"
    )

    partition_clause = "PARTITION BY partition_id, slice"
    lookahead_window = f"{partition_clause} ORDER BY moment DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    deadlines = with_columns(
        events,
        deadline=f"min(if(moment > arrival, moment, NULL)) OVER ({lookahead_window})",
    ).where("moment = arrival")
    running_counts = with_columns(
        deadlines,
        ahead=f"sum(size) OVER ({partition_clause}, deadline ORDER BY arrival, _block) - size",
    )
    return running_counts.where(f"slice = {arrival_slice}").drop(
        "slice", "moment", "size"
    )
