from millrace.catalog import COUNTRIES
from millrace.plans import batches
from tests import model
from tests.support import assert_rows, records


def valid_messages(tables):
    return [m for m in tables.messages(COUNTRIES) if m.is_valid]


def test_batch_by_count(spark, tables):
    expected = [
        (*m.position, batch_number, position_in_batch, len(batch))
        for batch_number, batch in model.build_count_batches(valid_messages(tables))
        for position_in_batch, m in enumerate(batch, 1)
    ]
    assert_rows(batches.batch_by_count(spark, tables.dir), expected)


def test_batch_by_count_or_timeout(spark, tables):
    expected = [
        (
            *batch[0][0].position,
            batch[-1][0].msg_offset,
            len(batch),
            trigger,
            model.EPOCH + flush_time_ms * model.MILLISECOND,
        )
        for trigger, flush_time_ms, batch in model.build_timed_batches(
            valid_messages(tables)
        )
    ]
    assert_rows(batches.batch_by_count_or_timeout(spark, tables.dir), expected)


def test_batch_flush_profile(spark, tables):
    expected = []
    for batch_size in (5, 100, 10_000):
        for trigger, flushes in model.group_by(
            model.build_timed_batches(valid_messages(tables), batch_size),
            lambda flush: flush[0],
        ).items():
            wait_times_ms = [
                flush_time_ms - arrival_time_ms
                for _, flush_time_ms, batch in flushes
                for _, arrival_time_ms in batch
            ]
            largest_batch_size = max(len(batch) for _, _, batch in flushes)
            expected.append(
                (
                    batch_size,
                    trigger,
                    len(flushes),
                    len(wait_times_ms),
                    largest_batch_size,
                    sum(wait_times_ms) / len(wait_times_ms),
                )
            )
    assert_rows(batches.batch_flush_profile(spark, tables.dir), expected)


def test_batch_by_count_stream(spark, tables):
    expected = [
        (
            batch[0].partition_id,
            batch_number,
            batch[0].msg_offset,
            batch[-1].msg_offset,
            [m.doc_id for m in batch],
        )
        for batch_number, batch in model.build_count_batches(valid_messages(tables))
        if len(batch) == 5
    ]
    assert_rows(batches.batch_by_count_stream(spark, tables.dir), expected)


def test_batch_by_timeout_stream(spark, tables):
    expected = []
    for _, batch in model.build_count_batches(valid_messages(tables)):
        trigger = "count" if len(batch) == 5 else "timer"
        expected.append(
            (
                batch[0].partition_id,
                [m.msg_offset for m in batch],
                [m.doc_id for m in batch],
                trigger,
            )
        )
    batches_df = batches.batch_by_timeout_stream(spark, tables.dir)
    assert_rows(
        batches_df.select("partition_id", "offsets", "doc_ids", "flushed_by"), expected
    )
    for row in records(batches_df):
        assert (
            row["longest_wait_ms"] == 0
            if row["flushed_by"] == "count"
            else row["longest_wait_ms"] >= 3000
        )
