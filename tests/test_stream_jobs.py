from collections import Counter

import pytest

from millrace.catalog import (
    COUNTRIES,
    CUSTOMERS,
    EMPLOYEES,
    FLOWERS,
    INDICES,
    INVENTORY,
    ORDERS,
    SINGERS,
)
from millrace.mapping import Field, IndexSpec
from millrace.plans import streams
from millrace.sources.topics import MESSAGE_SCHEMA
from millrace.streaming.redeliveries import get_message_log
from tests import model
from tests.support import assert_rows, records

INGEST_JOBS = {
    COUNTRIES: streams.ingest_stream,
    CUSTOMERS: streams.ingest_customers,
    EMPLOYEES: streams.ingest_employees,
    FLOWERS: streams.ingest_flowers,
    INVENTORY: streams.ingest_inventory,
    ORDERS: streams.ingest_orders,
    SINGERS: streams.ingest_singers,
}


@pytest.mark.parametrize("spec", INGEST_JOBS, ids=lambda spec: spec.name)
def test_streaming_ingest_populates_index_quarantine_and_counters(
    spark, tables, store, spec
):
    index_rows = records(INGEST_JOBS[spec](spark, tables.dir, store.root))
    expected = [
        (doc_id, *m.doc.values(), m.topic) for doc_id, m in tables.current(spec).items()
    ]
    assert_rows([list(row.values())[:-2] for row in index_rows], expected)
    for batch_id, batch in model.group_by(
        index_rows, lambda row: row["batch_id"]
    ).items():
        processed_times = {row["processed_time"] for row in batch}
        assert (
            batch_id
            and len(batch) <= 5
            and len(processed_times) == 1
            and None not in processed_times
        )

    rows = tables.rows(spec)
    rejected_df = store.quarantine.read().select(
        "partition_id", "msg_offset", "payload", "reason", "detail", "mapping_errors"
    )
    assert_rows(
        rejected_df,
        [
            (*m.position, m.payload, m.reason, m.detail, sorted(m.errors))
            for m in rows
            if m.reason
        ],
    )
    counters = records(store.counters.read())
    expected_counts = Counter(m.status for m in rows)
    expected_counts.update(
        received=len(rows),
        processed=expected_counts["valid"] + expected_counts["unstorable"],
    )
    for name in (
        "received",
        "processed",
        "invalid_json",
        "invalid_schema",
        "unstorable",
    ):
        assert sum(row[name] for row in counters) == expected_counts[name]


def test_ingest_with_settings(spark, tables, store):
    field_types = {"name": "text", "capital": "text", "population": "long"}
    field_types |= {"continent": "keyword", "zone": "keyword", "census_date": "date"}
    fields = tuple(
        Field(name, field_type, repeated=name == "zone")
        for name, field_type in field_types.items()
    )
    rows = tables.rows(
        COUNTRIES,
        assessed_by=IndexSpec("census", "name", fields, ("name", "population")),
    )

    index_df = streams.ingest_with_settings(spark, tables.dir, store.root)
    expected = [
        (doc_id, *m.doc.values(), m.topic) for doc_id, m in model.current(rows).items()
    ]
    assert_rows(
        index_df.dropna(subset=["batch_id", "processed_time"]).drop(
            "batch_id", "processed_time"
        ),
        expected,
    )
    rejected_df = store.quarantine.read().select("partition_id", "msg_offset", "reason")
    assert_rows(rejected_df, [(*m.position, m.reason) for m in rows if m.reason])


def test_ingest_stream_restart(spark, tables, store):
    rows = tables.rows(COUNTRIES)
    delivery_counts = Counter(m.doc_id for m in rows if m.is_storable)
    expected = [
        (m.doc_id, *m.doc.values(), *m.position, delivery_counts[m.doc_id])
        for m in tables.current(COUNTRIES).values()
    ]
    assert_rows(streams.ingest_stream_restart(spark, tables.dir, store.root), expected)
    assert store.quarantine.read().count() == sum(not m.is_storable for m in rows)
    assert sum(row["received"] for row in records(store.counters.read())) == len(rows)


def test_route_topics_stream(spark, tables, store):
    expected = [
        (spec.name, doc_id, m.topic, *m.position, m.msg_ts)
        for spec in INDICES
        for doc_id, m in tables.current(spec).items()
    ]
    assert_rows(streams.route_topics_stream(spark, tables.dir, store.root), expected)
    expected_rejects = [
        (spec.name, m.topic, m.reason)
        for spec in INDICES
        for m in tables.rows(spec)
        if m.reason
    ]
    assert_rows(
        store.quarantine.read().select("index_name", "topic", "reason"),
        expected_rejects,
    )


def test_read_topic(spark, tables, store):
    expected = []
    for key, rows in model.group_by(
        tables.rows(COUNTRIES), lambda m: (m.topic, m.partition_id)
    ).items():
        offsets = {m.msg_offset for m in rows}
        timestamps = {m.msg_ts for m in rows}
        payload_stats = (
            sum(m.payload is None for m in rows),
            sum(len(m.payload or b"") for m in rows),
        )
        expected.append(
            (
                *key,
                len(rows),
                len(offsets),
                min(offsets),
                max(offsets),
                min(timestamps),
                max(timestamps),
                *payload_stats,
            )
        )

    for _ in range(2):
        assert_rows(streams.read_topic(spark, tables.dir, store.root), expected)
    assert_rows(
        spark.read.schema(MESSAGE_SCHEMA).parquet(store.path("raw_messages")),
        tables.table("country_messages"),
    )


def test_drop_redeliveries_stream(spark, tables, store):
    messages = tables.messages(ORDERS)
    expected = [
        (
            *m.position,
            m.topic,
            m.msg_ts,
            m.msg_key,
            None if m.payload is None else len(m.payload),
        )
        for m in messages
    ]
    assert_rows(
        streams.drop_redeliveries_stream(spark, tables.dir, store.root), expected
    )
    log_df = get_message_log(store).read()
    assert_rows(
        log_df.select("partition_id", "msg_offset", "payload"),
        [(*m.position, m.payload) for m in messages],
    )


def test_hourly_counts_stream(spark, tables):
    expected = []
    for key, rows in model.group_by(
        tables.rows(COUNTRIES), lambda m: (m.topic, model.truncate_to_hour(m.msg_ts))
    ).items():
        status_counts = Counter(m.status for m in rows)
        expected.append(
            (
                *key,
                len(rows),
                sum(m.is_valid for m in rows),
                status_counts["invalid_json"],
                status_counts["invalid_schema"],
            )
        )
    assert_rows(streams.hourly_counts_stream(spark, tables.dir), expected)


def test_standing_search_stream(spark, tables):
    expected = []
    for doc_id, versions in model.group_versions_by_id(tables.rows(COUNTRIES)).items():
        if matches := [
            m for m in versions if 50_000_000 <= m.doc["population"] <= 200_000_000
        ]:
            state = "matching" if matches[-1] is versions[-1] else "withdrawn"
            expected.append(
                (doc_id, *versions[-1].doc.values(), state, matches[0].msg_ts)
            )
    assert_rows(streams.standing_search_stream(spark, tables.dir), expected)
