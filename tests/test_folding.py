"""Tests for layer compaction, which keeps streaming tables fast to read as micro-batches accumulate."""

from pathlib import Path

import pytest

from millrace import storage
from millrace.catalog import COUNTRIES
from millrace.sinks.layers import LayeredTable, format_layer_name
from millrace.sources.topics import RecordedTopic
from millrace.streaming.ingest import start_ingest
from tests.support import assert_rows, country, make_message, publish


def write(table, batch_id):
    return table.write(
        format_layer_name("stream", batch_id),
        table.spark.sql(f"SELECT {batch_id % 7}L key, {batch_id}L value"),
    )


def test_compaction_limits_directories_read(store, monkeypatch):
    table = store.table("latest", "key long, value long", key=["key"])
    batch_ids = range(0, 324, 3)
    assert all(write(table, batch_id) for batch_id in batch_ids) and not write(
        table, 15
    )

    listed_paths, original_glob = [], storage.glob
    monkeypatch.setattr(
        storage,
        "glob",
        lambda *args: listed_paths.extend(matches := original_glob(*args)) or matches,
    )
    assert [int(name[-10:]) for name in table.layers()] == [
        9,
        99,
        199,
        299,
        309,
        319,
        321,
    ]
    assert len(listed_paths) < 25
    assert_rows(
        table.read(), {batch_id % 7: batch_id for batch_id in batch_ids}.items()
    )


def test_crash_during_compaction_does_not_lose_or_duplicate_rows(store, monkeypatch):
    def crash_before_success_marker(self, destination, *args):
        original_write(self, destination, *args)
        next(Path(self.path).glob("layer=stream/layer=1/attempt=*/_SUCCESS")).unlink()
        raise OSError("made-up power failure")

    table = store.table("all", "key long, value long")
    original_write = LayeredTable._write
    assert write(table, 8) and write(table, 9)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LayeredTable, "_write", crash_before_success_marker)
        write(table, 10)
    assert_rows(table.read().select("value"), [(8,), (9,)])

    assert write(table, 10) and len(table.layers()) == 2
    assert_rows(table.read().select("value"), [(8,), (9,), (10,)])


def test_streaming_ingest_compacts_output_tables(store, tmp_path):
    for step in range(12):
        publish(
            tmp_path / "topic",
            [
                make_message(country("AB"[step % 2], step), 2 * step),
                make_message("{", 2 * step + 1),
            ],
        )
    start_ingest(
        RecordedTopic(str(tmp_path / "topic"), max_files_per_trigger=1),
        COUNTRIES,
        store,
    ).awaitTermination()

    index = store.index(COUNTRIES)
    assert [
        len(table.layers()) for table in (index.table, store.quarantine, store.counters)
    ] == [3, 3, 3]
    documents_df = index.read().select(
        "doc_id", "population", "deliveries", "dropped_versions"
    )
    assert_rows(documents_df, [("a", 10, 6, 5), ("b", 11, 6, 5)])
    assert_rows(store.quarantine.read().select("msg_offset"), zip(range(1, 24, 2)))
    assert_rows(
        store.counters.read().selectExpr("sum(received)", "sum(processed)"), [(24, 12)]
    )
