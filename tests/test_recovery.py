"""Recovery tests for streaming jobs: incremental input, injected failures and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace import storage
from millrace.catalog import COUNTRIES
from millrace.plans import delivery, streams
from millrace.sinks.bulk import RetryPolicy
from millrace.sinks.endpoints import FolderEndpoint, FaultInjectingEndpoint
from millrace.sinks.index import Index
from millrace.sinks.layers import LayeredTable, format_layer_name
from millrace.sources.topics import RecordedTopic
from millrace.streaming.batching import (
    read_count_batches,
    start_count_batching,
    start_timed_batching,
    read_timed_batches,
)
from millrace.streaming.buffers import MessageBuffers, FlushTrigger
from millrace.streaming.delivery import Delivery
from millrace.streaming.ingest import start_ingest
from millrace.streaming.runner import start_micro_batches
from tests.support import (
    assert_rows,
    country,
    make_message,
    numbered,
    publish,
    make_topic_df,
)
from tests.test_query_plans import collect_shuffle_stats


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "country_messages.parquet"


def remove_last_checkpoint_commit(store):
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
    last_commit = max(
        Path(store.root).glob("checkpoints/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


def test_retrying_partially_written_micro_batch_is_idempotent(
    store, inbox, monkeypatch
):
    def raise_disk_error(*_, **__):
        raise OSError("made-up disk failure")

    topic = RecordedTopic(str(inbox), max_files_per_trigger=1)
    rows = numbered(
        [country("A", 1), "{", country("a", 2), None, country("B", 3), "[]"]
    )
    publish(inbox, rows[:2])
    start_ingest(topic, "Countries", store).awaitTermination()

    publish(inbox, rows[2:4])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk failure"
    ):
        patch.setattr(Index, "upsert", raise_disk_error)
        start_ingest(topic, "Countries", store).awaitTermination()

    publish(inbox, rows[4:] + rows[:1])
    completed_runs = []
    for _ in range(2):
        start_ingest(
            topic, "Countries", store, after_write=completed_runs.append
        ).awaitTermination()

    assert [int(run.name.rpartition("-")[2]) for run in completed_runs] == [1, 2]
    assert_rows(
        store.index(COUNTRIES).read().select("doc_id", "population", "deliveries"),
        [("a", 2, 3), ("b", 3, 1)],
    )
    assert_rows(store.quarantine.read().select("msg_offset"), [(1,), (3,), (5,)])
    assert_rows(
        store.counters.read().selectExpr("sum(received)", "sum(processed)"), [(7, 4)]
    )


def test_stream_resumes_writing_to_compacted_index(store, inbox):
    topic = RecordedTopic(str(inbox))
    rows = numbered([country("A", 1), country("B", 2), country("A", 3)])
    publish(inbox, rows[:2])
    start_ingest(topic, COUNTRIES, store).awaitTermination()
    compacted_index = store.index(COUNTRIES).compact_into(store.index_path("compacted"))

    publish(inbox, rows[2:])
    start_ingest(topic, compacted_index, store).awaitTermination()
    assert_rows(
        compacted_index.read().select("doc_id", "population", "deliveries"),
        [("a", 3, 2), ("b", 2, 1)],
    )


def test_layers_from_different_checkpoints_do_not_collide(spark, store, inbox):
    publish(inbox, numbered([None]))
    table = store.table("offsets", "msg_offset bigint")
    for job_name in ("old", "new"):
        stream_df = RecordedTopic(str(inbox)).stream(spark)
        query = start_micro_batches(
            stream_df,
            store.checkpoint(job_name),
            lambda batch_df, layer_name: table.write(layer_name, batch_df),
        )
        query.awaitTermination()
    assert table.read().count() == 2


def test_hourly_counts_are_idempotent_on_replay_and_include_late_data(
    spark, store, inbox
):
    publish(
        inbox,
        [make_message(country("A"), 0), make_message("{", 1, at_ms=50 * 3_600_000)],
    )
    streams.hourly_counts_stream(spark, inbox.parent, store.root)
    remove_last_checkpoint_commit(store)
    publish(inbox, [make_message("{}", 2), make_message(country("A"), 0)])
    counts_df = streams.hourly_counts_stream(spark, inbox.parent, store.root)
    assert_rows(counts_df.drop("topic", "hour_start"), [(3, 2, 0, 1), (1, 0, 1, 0)])


def test_standing_search_withdraws_matches_and_keeps_latest_version_on_late_data(
    spark, store, inbox
):
    def run_search():
        result_df = streams.standing_search_stream(
            spark, inbox.parent, store.root, populations=(10, 20)
        )
        return result_df.select("doc_id", "population", "state")

    publish(
        inbox,
        [
            make_message(country("A", 10), 10),
            make_message(country("B", 99), 11),
            make_message(country("C", 20), 12),
        ],
    )
    assert_rows(run_search(), [("a", 10, "matching"), ("c", 20, "matching")])
    publish(
        inbox,
        [
            make_message(country("A", 21), 13),
            make_message(country("B", 15), 14, at_ms=0),
            make_message(country("C", 0), 15, at_ms=0),
        ],
    )
    assert_rows(
        run_search(),
        [("a", 21, "withdrawn"), ("b", 99, "withdrawn"), ("c", 20, "matching")],
    )


def test_out_of_order_attempt_does_not_change_batch_state(spark, store, tmp_path):
    for attempt, status in ((2, 200), (1, 503), (2, 200)):
        response_df = spark.sql(
            f"SELECT 'b' batch_id, {attempt} attempt, {status} http_status, timestamp_seconds({attempt}) sent_at"
        )
        response_df.write.mode("append").parquet(
            str(tmp_path / "bulk_responses.parquet")
        )
        states_df = delivery.delivery_status_stream(spark, tmp_path, store.root)
    assert_rows(
        states_df.select("state", "last_attempt", "attempts_logged"),
        [("delivered", 2, 2)],
    )


def test_redeliveries_are_deduplicated_across_restarts(spark, store, tmp_path):
    rows = [
        make_message("same", offset, partition, at_ms=0)
        for offset in (-1, 0, 65_535, 65_536, 2**40)
        for partition in (0, 1)
    ]
    for chunk in (rows[::3] * 2, rows[::-2], rows):
        publish(tmp_path / "order_messages.parquet", chunk)
        log_df = streams.drop_redeliveries_stream(spark, tmp_path, store.root)
        assert log_df.count() == log_df.distinct().count()
        remove_last_checkpoint_commit(store)
    assert_rows(
        log_df.select("msg_offset", "partition_id"),
        [(row["msg_offset"], row["partition_id"]) for row in rows],
    )


def test_partial_count_batches_stay_buffered_across_restarts_and_redeliveries(
    store, inbox
):
    high_volume_rows = numbered(country(f"n{i}") for i in range(8))
    low_volume_rows = [
        make_message(country("q"), offset, partition=1) for offset in range(3)
    ]
    for chunk in (
        high_volume_rows[:3] + low_volume_rows[:2],
        high_volume_rows[1:4],
        high_volume_rows[3:] + low_volume_rows,
    ):
        publish(inbox, chunk)
        start_count_batching(
            RecordedTopic(str(inbox)), COUNTRIES, store, size=3
        ).awaitTermination()
        remove_last_checkpoint_commit(store)
    emitted_df = read_count_batches(store).select(
        "partition_id", "batch_no", "items.msg_offset"
    )
    assert_rows(emitted_df, [(0, 0, [0, 1, 2]), (0, 1, [3, 4, 5]), (1, 0, [0, 1, 2])])


def test_late_first_delivery_is_batched_without_leaking_checkpoints(
    store, inbox, monkeypatch
):
    rows = numbered(country(f"n{i}") for i in range(10))
    monkeypatch.delattr(storage, "shared_folder")
    for chunk in (rows[4:], rows[:6]):
        publish(inbox, chunk)
        start_count_batching(
            RecordedTopic(str(inbox)), COUNTRIES, store
        ).awaitTermination()
    emitted_df = read_count_batches(store).select("batch_no", "items.msg_offset")
    assert_rows(emitted_df, [(0, [4, 5, 6, 7, 8]), (1, [9, 0, 1, 2, 3])])


def test_running_queries_pick_up_new_files(store, inbox):
    inbox.mkdir()
    topic = RecordedTopic(str(inbox))
    rows = numbered(country("AB"[i % 2], i) for i in range(6))
    queries = [
        start_ingest(topic, COUNTRIES, store, interval="100 milliseconds"),
        start_count_batching(topic, COUNTRIES, store, interval="100 milliseconds"),
    ]
    try:
        for start in (0, 2, 4):
            publish(inbox, rows[start : start + 2])
            for query in queries:
                while (
                    sum(progress.numInputRows > 0 for progress in query.recentProgress)
                    <= start // 2
                ):
                    query.awaitTermination(0.1)
    finally:
        for query in queries:
            query.stop()
    assert_rows(
        store.index(COUNTRIES).read().select("doc_id", "population"),
        [("a", 4), ("b", 5)],
    )
    assert_rows(
        read_count_batches(store).select("items.msg_offset"), [([0, 1, 2, 3, 4],)]
    )


def test_buffer_and_timer_state_persists_across_micro_batches(spark, store):
    def run_micro_batch(batch_no, now_ms, offsets):
        # Create a new instance on each call to simulate a restart.
        buffers = MessageBuffers(
            store, "job", "msg_offset bigint", FlushTrigger(size=2, timeout_ms=3000)
        )
        incoming_df = make_topic_df(
            spark, [make_message(None, offset) for offset in offsets * 2]
        )
        incoming_df = incoming_df.select("partition_id", "msg_offset")
        layer_name = format_layer_name("stream", 8 + batch_no)
        return buffers.advance(incoming_df, layer_name, now_ms).select(
            "items.msg_offset", "flushed_by", "flushed_ms"
        )

    assert_rows(run_micro_batch(0, 0, [1, 0]), [([0, 1], "count", 0)])
    assert_rows(run_micro_batch(1, 2900, [2, 1]), [])
    # The first batch's timer was never cancelled. It fires before messages arriving at the same time are buffered.
    for now_ms in (3000, 9999):
        assert_rows(run_micro_batch(2, now_ms, [3]), [([2], "timer", 3000)])
    assert_rows(run_micro_batch(3, 5900, []), [([3], "timer", 5900)])


def test_buffered_messages_are_shuffled_once(spark, store, monkeypatch):
    payload_shuffles = []
    original_write = LayeredTable.write

    def spy_on_write(table, name, rows):
        payload_shuffles.extend(
            schema
            for schema, row_count in collect_shuffle_stats(rows)
            if row_count and ":binary" in schema
        )
        return original_write(table, name, rows)

    offsets = [*range(-2, 130), 2**20 - 1, 2**20, 2**40 + 63]
    incoming_df = make_topic_df(
        spark, [make_message("x", offset) for offset in offsets * 2]
    )
    buffers = MessageBuffers(store, "job", "msg_offset bigint, payload binary")
    monkeypatch.setattr(LayeredTable, "write", spy_on_write)
    flushed_df = buffers.advance(
        incoming_df.select("partition_id", "msg_offset", "payload"),
        format_layer_name("stream", 0),
        0,
    )
    assert_rows(
        flushed_df.select("items.msg_offset"),
        [(offsets[start : start + 5],) for start in range(0, len(offsets), 5)],
    )
    assert len(payload_shuffles) == 1


def test_timed_batches_are_independent_of_offset_magnitude_and_gaps(store, inbox):
    offset_ranges = [
        range(16_382, 16_387),
        range(0, 100_000, 20_000),
        range(2**40 - 7, 2**40 + 13),
    ]
    publish(
        inbox,
        [
            make_message(country("A"), offset, partition, 0)
            for partition, offsets in enumerate(offset_ranges)
            for offset in offsets
        ],
    )
    start_timed_batching(
        RecordedTopic(str(inbox)), COUNTRIES, store
    ).stop_when_flushed()
    expected = [
        (list(offsets[start : start + 5]), "count")
        for offsets in offset_ranges
        for start in range(0, len(offsets), 5)
    ]
    assert_rows(
        read_timed_batches(store).select("items.msg_offset", "flushed_by"), expected
    )


def test_failed_delivery_stops_job_and_is_retried_on_restart(store, inbox, tmp_path):
    publish(inbox, numbered(country(f"n{i}") for i in range(7)))
    topic = RecordedTopic(str(inbox))
    endpoint = FolderEndpoint((tmp_path / "the endpoint").as_uri())
    job = Delivery(
        topic,
        COUNTRIES,
        endpoint,
        store,
        FlushTrigger(size=3),
        RetryPolicy(delay_ms=0),
        connections=1,
    )

    with pytest.raises(StreamingQueryException, match="4 documents"):
        replace(
            job, endpoint=FaultInjectingEndpoint(endpoint)
        ).start().awaitTermination()
    expected = [(1, None)] * 3 + [(3, "unreachable")] * 3 + [(0, "not_sent")]
    assert_rows(job.receipts().select("attempts", "error"), expected)

    job.start().awaitTermination()
    assert_rows(
        job.receipts().select("msg_offset", "batch_ok"),
        [(offset, True) for offset in range(7)],
    )


def test_failed_timer_batch_is_resent_unchanged_on_restart(
    spark, store, inbox, tmp_path
):
    publish(inbox, numbered(country(f"n{i}") for i in range(4)))
    topic = RecordedTopic(str(inbox))
    endpoint = FolderEndpoint((tmp_path / "endpoint").as_uri())
    job = Delivery(
        topic,
        COUNTRIES,
        endpoint,
        store,
        FlushTrigger(size=3, timeout_ms=100),
        RetryPolicy(delay_ms=0),
    )

    with pytest.raises(StreamingQueryException, match="1 documents"):
        replace(
            job, endpoint=FaultInjectingEndpoint(endpoint)
        ).start_timed().stop_when_flushed()
    metadata_df = job.receipts().select(
        "msg_offset", "flushed_by", "batch_id", "processed_time"
    )
    expected = [(*row, True) for row in metadata_df.collect()]

    job.start_timed().stop_when_flushed()
    assert_rows(job.receipts().select(*metadata_df.columns, "batch_ok"), expected)
    assert endpoint.documents(spark).count() == 4
