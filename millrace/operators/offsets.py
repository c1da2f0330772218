"""Topic and consumer health metrics, computed from offsets and timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, desc, explode

from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.joins import LookupTable
from millrace.operators.running import (
    RunningAggregate,
    offset_block_expr,
    position_in_block_expr,
    with_running_aggregates,
)

# Offsets for up to this many partitions are pushed down as scan predicates. The rest are applied with a join.
MAX_PUSHED_POSITIONS = 256


def summarize_deliveries(messages: DataFrame) -> DataFrame:
    """Summarize row count, distinct messages, offset and time ranges, and payload size per topic partition."""
    # Count distinct offsets with 64-bit bitmaps, which shrinks the shuffle by up to 64x.
    bitmap_stats_df = aggregate(
        with_columns(messages, word="shiftright(msg_offset, 6)"),
        "topic",
        "partition_id",
        "word",
        deliveries="count(*)",
        messages="bit_count(bit_or(shiftleft(1L, int(msg_offset & 63))))",
        first_offset="min(msg_offset)",
        last_offset="max(msg_offset)",
        first_ts="min(msg_ts)",
        last_ts="max(msg_ts)",
        null_payloads="count_if(payload IS NULL)",
        payload_bytes="sum(coalesce(length(payload), 0))",
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in ("deliveries", "messages", "null_payloads", "payload_bytes")
    }
    min_exprs = {name: f"min({name})" for name in ("first_offset", "first_ts")}
    max_exprs = {name: f"max({name})" for name in ("last_offset", "last_ts")}
    return aggregate(
        bitmap_stats_df, "topic", "partition_id", **sum_exprs, **min_exprs, **max_exprs
    ).select(*bitmap_stats_df.drop("word").columns)


def audit_partition_offsets(
    messages: DataFrame, by: Sequence[str] = ("partition_id",)
) -> DataFrame:
    """Count duplicate deliveries, offset gaps and out-of-order timestamps per partition."""
    timestamps_df = messages.selectExpr(
        *by, "msg_offset", "unix_millis(msg_ts) AS sent"
    )
    deduped_df = aggregate(timestamps_df, *by, "msg_offset", "sent", copies="count(*)")
    running_df = with_running_aggregates(
        deduped_df,
        by,
        "msg_offset",
        previous=RunningAggregate("max", "msg_offset"),
        latest=RunningAggregate("max", "sent"),
    )
    return aggregate(
        running_df,
        *by,
        messages="count(*)",
        repeats="sum(copies - 1)",
        gaps="count_if(msg_offset - previous > 1)",
        missing_offsets="coalesce(sum(msg_offset - previous - 1), 0)",
        late_messages="count_if(sent < latest)",
        max_lateness_ms="greatest(max(latest - sent), 0)",
    )


def find_invalid_runs(classified_df: DataFrame, min_length: int) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive invalid messages in each partition."""
    messages = classified_df.select(
        "partition_id", "msg_offset", "msg_ts", "status"
    ).distinct()
    running_valid_count = RunningAggregate("sum", "if(status = 'valid', 1L, NULL)")
    run_ids_df = with_running_aggregates(
        messages, ["partition_id"], "msg_offset", run=running_valid_count
    )
    runs_df = aggregate(
        run_ids_df.where("status != 'valid'"),
        "partition_id",
        "run",
        first_offset="min(msg_offset)",
        last_offset="max(msg_offset)",
        messages="count(*)",
        invalid_json="count_if(status = 'invalid_json')",
        first_ts="min(msg_ts)",
        last_ts="max(msg_ts)",
    )
    return runs_df.where(f"messages >= {min_length}").drop("run")


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return ``next_offset`` per consumer group and partition from the latest commit, even if it was a rewind."""
    latest_offset_expr = "max_by(next_offset, struct(committed_at, commit_id))"
    return aggregate(
        commits, "group_name", "partition_id", next_offset=latest_offset_expr
    )


def filter_unconsumed(
    messages: DataFrame, offsets_df: DataFrame, others: bool = True
) -> DataFrame:
    """Keep messages at or after their partition's ``next_offset``. If ``others``, also keep partitions without one.

    The offsets are pushed down as predicates, so the scan skips files and row groups that were already consumed.
    """
    offsets_df = offsets_df.select("partition_id", "next_offset").where(
        "next_offset IS NOT NULL"
    )
    highest_offsets = offsets_df.orderBy(desc("next_offset")).take(
        MAX_PUSHED_POSITIONS + 1
    )
    predicates = [
        f"(partition_id != {partition}L OR msg_offset >= {offset}L)"
        for partition, offset in highest_offsets
    ]
    if len(highest_offsets) <= MAX_PUSHED_POSITIONS:
        partition_ids = (
            ", ".join(f"{partition}L" for partition, _ in highest_offsets) or "NULL"
        )
        return messages.where(
            " AND ".join(
                [
                    *predicates,
                    "true" if others else f"partition_id IN ({partition_ids})",
                ]
            )
        )
    joined_df = LookupTable(offsets_df, "partition_id", keep=lambda df: df).attach(
        messages.where(" AND ".join(predicates))
    )
    return joined_df.where(f"coalesce(msg_offset >= next_offset, {others})").select(
        *messages.columns
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute unread messages, unread bytes and the oldest unread timestamp per consumer group and partition.

    Committed offsets split a partition into ranges that each group has consumed fully or not at all.
    Messages are aggregated once per range, and a group's lag is the total from its committed offset onward.
    """
    offsets_df = get_committed_offsets(commits)
    group_names = commits.agg(collect_set("group_name")).scalar()
    consumers_df = (
        messages.select("partition_id")
        .distinct()
        .withColumn("group_name", explode(group_names))
    )
    consumers_df = with_columns(
        consumers_df.join(offsets_df, ["group_name", "partition_id"], "left"),
        start="next_offset",
    )

    unread_window = "OVER (PARTITION BY partition_id ORDER BY start DESC NULLS LAST)"
    lag_df = union_all(
        [_aggregate_offset_ranges(messages, offsets_df), consumers_df]
    ).selectExpr(
        "group_name",
        "partition_id",
        "next_offset",
        f"coalesce(sum(messages) {unread_window}, 0) AS unread_messages",
        f"coalesce(sum(bytes) {unread_window}, 0) AS unread_bytes",
        f"min(oldest) {unread_window} AS oldest_unread_ts",
    )
    return lag_df.where("group_name IS NOT NULL")


def _aggregate_offset_ranges(messages: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Aggregate messages per offset block, splitting each block at any committed offsets inside it."""
    block_key = ["partition_id", "block"]
    boundaries_df = aggregate(
        with_columns(offsets_df, block=offset_block_expr("next_offset")),
        *block_key,
        cuts="collect_set(next_offset)",
    )
    sizes_df = messages.selectExpr(
        "partition_id", "msg_offset", "msg_ts", "length(payload) AS bytes"
    ).distinct()
    joined_df = LookupTable(boundaries_df, *block_key).attach(
        with_columns(sizes_df, block=offset_block_expr())
    )
    range_start_expr = f"coalesce(array_max(filter(cuts, cut -> cut <= msg_offset)), msg_offset - {position_in_block_expr()})"
    return aggregate(
        with_columns(joined_df, start=range_start_expr),
        "partition_id",
        "start",
        messages="count(*)",
        bytes="sum(bytes)",
        oldest="min(msg_ts)",
    )


def with_commit_delay(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one row per message with ``delay_ms`` until the first commit past its offset, or null if there is none.

    Messages and commits are unioned and ordered by descending offset, so the earliest commit past
    a message is a running minimum. This avoids a range join between messages and commits.
    """
    deduped_df = messages.selectExpr(
        "partition_id", "~msg_offset AS position", "msg_ts"
    ).distinct()
    commits = with_columns(commits, position="~next_offset")
    events_df = union_all(
        [
            deduped_df,
            aggregate(
                commits, "partition_id", "position", committed_at="min(committed_at)"
            ),
        ]
    )
    running_df = with_running_aggregates(
        events_df,
        ["partition_id"],
        "position",
        covered_at=RunningAggregate("min", "committed_at"),
    )
    return running_df.where("committed_at IS NULL").selectExpr(
        "partition_id",
        "~position AS msg_offset",
        "msg_ts",
        "unix_millis(covered_at) - unix_millis(msg_ts) AS delay_ms",
    )
