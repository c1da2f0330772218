"""Jobs that are called again on the same output folder, after their topics have grown or not."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.catalog import COUNTRIES, MESSAGE_TABLES
from millrace.concurrency import map_concurrently
from millrace.ingestion import ingest_new
from millrace.plans import batches, checking, loading, maintenance, searching, streams
from millrace.sinks.index import Index
from millrace.sinks.store import Store
from tests.support import assert_rows, country, numbered, records, make_topic_df

BATCH_JOBS = (
    loading.upsert_into,
    loading.ingest_backfill,
    loading.ingest_by_mapping,
    loading.ingest_with_inferred_mapping,
    searching.ingest_and_search,
    checking.rejected_messages,
    maintenance.compact_index,
    maintenance.reindex_with_new_mapping,
    maintenance.replay_rejects,
    maintenance.index_as_of,
    streams.ingest_stream_restart,
    batches.batch_by_count_stream,
)


def copy_tables(source, target, share):
    """The tables with the first ``share`` of each topic's rows by offset, and only the mapping of the countries."""
    target.mkdir(exist_ok=True)
    for name in MESSAGE_TABLES.values():
        rows = pq.read_table(source / f"{name}.parquet").sort_by("msg_offset")
        pq.write_table(rows[: int(share * len(rows))], target / f"{name}.parquet")
    for name, filters in {
        "country_index": None,
        "index_mappings": [("topic", "=", "feed.countries")],
    }.items():
        pq.write_table(
            pq.read_table(source / f"{name}.parquet", filters=filters),
            target / f"{name}.parquet",
        )
    return str(target)


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda job: job.__name__)
def test_a_second_call_takes_in_new_messages_and_a_third_writes_nothing(
    spark, data_root, tmp_path, job
):
    def outcome(shares):
        store = Store.at(spark, str(tmp_path / f"store{len(shares)}"))
        files = []
        for share in shares:
            result = job(
                spark,
                copy_tables(
                    data_root / "sf0.001", tmp_path / f"data{len(shares)}", share
                ),
                store.root,
            )
            files.append(set(Path(store.root).rglob("*.parquet")))
        assert files[-1] == files[len(files) // 2]
        rejects = store.quarantine.read().select(
            "index_name", "partition_id", "msg_offset"
        )
        counts = (
            store.counters.read()
            .drop("partition_id", "next_offset")
            .groupBy("index_name")
            .sum()
        )
        return list(map(records, (result.drop("batch_id"), rejects, counts)))

    for grown, fresh in zip(*map_concurrently(spark, outcome, [(0.3, 1, 1), (1,)])):
        assert_rows(grown, fresh)


def test_late_messages_repeats_and_a_load_that_broke_off_each_count_once(
    spark, store, monkeypatch
):
    def crash(*_, **__):
        raise OSError("made-up disk failure")

    rows = numbered([country("A", 1), "{", country("B", 2), "[]", country("A", 3)])
    index = store.index(COUNTRIES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Index, "upsert", crash)
        ingest_new(make_topic_df(spark, rows[1:3]), index, store, 1)
    ingest_new(make_topic_df(spark, rows + rows[1:3]), index, store, 2)

    assert_rows(
        index.read().select("doc_id", "population", "deliveries"),
        [("a", 3, 2), ("b", 2, 2)],
    )
    assert_rows(store.quarantine.read().select("msg_offset"), [(1,), (1,), (3,)])
    assert_rows(store.counters.read().selectExpr("sum(received)"), [(7,)])
