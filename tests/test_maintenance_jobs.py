from datetime import datetime, timezone
from pathlib import Path

from millrace.catalog import (
    COUNTRIES,
    CUSTOMERS,
    EMPLOYEES,
    FLOWERS,
    INVENTORY,
    ORDERS,
    SINGERS,
)
from millrace.mapping import Field
from millrace.plans import maintenance
from millrace.sinks.index import Index
from millrace.sources.topics import RecordedTopic
from tests import model
from tests.support import assert_rows, records


def test_compacted_topic_replays_to_same_index(spark, tables, store):
    expected = [
        (
            doc_id,
            *history[-1].position,
            history[-1].msg_ts,
            history[-1].text,
            len(history),
        )
        for doc_id, history in model.group_versions_by_id(tables.rows(ORDERS)).items()
    ]
    assert_rows(maintenance.latest_per_id(spark, tables.dir, store.root), expected)
    compacted_rows = records(RecordedTopic(store.path("compacted_topic")).read(spark))
    assert model.current(
        model.classify_message(row, ORDERS) for row in compacted_rows
    ) == tables.current(ORDERS)


def test_compact_index(spark, tables, store):
    documents = {
        row["doc_id"]: (*list(row.values())[:4], None, 0)
        for row in tables.table("country_index")
    }
    for doc_id, history in model.group_versions_by_id(tables.rows(COUNTRIES)).items():
        layer_count = len({m.msg_ts.date() for m in history}) + (doc_id in documents)
        documents[doc_id] = (
            doc_id,
            *history[-1].doc.values(),
            history[-1].msg_ts.date(),
            layer_count - 1,
        )

    assert_rows(
        maintenance.compact_index(spark, tables.dir, store.root), documents.values()
    )
    index_df = store.index(COUNTRIES).read().select("doc_id", *COUNTRIES.columns)
    assert_rows(index_df, [document[:4] for document in documents.values()])


def test_reindex_with_new_mapping(spark, tables):
    existing = tables.current(FLOWERS)
    widened_spec = FLOWERS.with_fields(
        Field("quantity", "long"), Field("price", "double")
    )
    expected = []
    for doc_id, m in model.current(
        tables.rows(FLOWERS, assessed_by=widened_spec)
    ).items():
        change = (
            "added"
            if doc_id not in existing
            else "same" if existing[doc_id].position == m.position else "newer"
        )
        expected.append(
            (
                doc_id,
                m.doc["name"],
                m.doc["price"],
                m.doc["quantity"],
                *m.position,
                change,
            )
        )
    assert_rows(maintenance.reindex_with_new_mapping(spark, tables.dir), expected)


def test_replay_rejects(spark, tables, store):
    widened_spec = COUNTRIES.with_fields(
        Field("continent", lenient=True), Field("currency", lenient=True)
    )
    rows = tables.rows(COUNTRIES, assessed_by=widened_spec)
    existing = tables.current(COUNTRIES)
    rows_with_new_fields = (
        m for m in rows if m.is_object and {"continent", "currency"} & set(m.value)
    )
    expected = []
    for doc_id, history in model.group_versions_by_id(rows_with_new_fields).items():
        latest = history[-1]
        action = (
            "inserted"
            if doc_id not in existing
            else "replaced" if latest.order > existing[doc_id].order else "superseded"
        )
        expected.append((doc_id, *latest.doc.values(), len(history), action))

    assert_rows(maintenance.replay_rejects(spark, tables.dir, store.root), expected)
    merged_df = (
        Index(spark, store.index_path("countries_wide"))
        .read()
        .select("doc_id", *widened_spec.columns)
    )
    assert_rows(
        merged_df,
        [(doc_id, *m.doc.values()) for doc_id, m in model.current(rows).items()],
    )
    rejected_df = (
        store.quarantine.read()
        .where("index_name = 'countries_wide'")
        .select("partition_id", "msg_offset")
    )
    assert_rows(rejected_df, [m.position for m in rows if m.reason])


def test_document_history(spark, tables):
    expected = []
    for doc_id, history in model.group_versions_by_id(tables.rows(COUNTRIES)).items():
        for version, (prev_msg, m, next_msg) in enumerate(
            zip([None, *history], history, [*history[1:], None]), 1
        ):
            change = (
                "created"
                if not prev_msg
                else "unchanged" if prev_msg.doc == m.doc else "updated"
            )
            expected.append(
                (
                    doc_id,
                    version,
                    *m.doc.values(),
                    m.msg_ts,
                    next_msg and next_msg.msg_ts,
                    change,
                )
            )
    assert_rows(maintenance.document_history(spark, tables.dir), expected)


def test_index_as_of(spark, tables, store):
    expected = [
        (
            doc_id,
            *history_as_of[-1].doc.values(),
            history_as_of[-1].msg_ts,
            len(history) - len(history_as_of),
        )
        for doc_id, history in model.group_versions_by_id(
            tables.rows(COUNTRIES)
        ).items()
        if (
            history_as_of := [
                m
                for m in history
                if m.msg_ts <= datetime(2025, 3, 6, 12, tzinfo=timezone.utc)
            ]
        )
    ]
    assert_rows(maintenance.index_as_of(spark, tables.dir, store.root), expected)
    (restored_path,) = Path(store.root).glob("indices/*")
    dropped_versions_df = (
        Index(spark, str(restored_path)).read().select("doc_id", "dropped_versions")
    )
    assert_rows(dropped_versions_df, [(row[0], 0) for row in expected])


def test_flatten_singer_songs(spark, tables):
    expected = [
        (
            doc_id,
            album_no,
            song_no,
            m.doc["name"],
            album["name"],
            album["releaseDate"],
            song["title"],
            song["duration"],
        )
        for doc_id, m in tables.current(SINGERS).items()
        for album_no, album in enumerate(m.doc["albums"] or (), 1)
        for song_no, song in enumerate(album["songs"] or (), 1)
    ]
    assert_rows(maintenance.flatten_singer_songs(spark, tables.dir), expected)


def test_enrich_order_items(spark, tables):
    def lookup_fields(spec, join_key, *fields):
        matched = (
            None if join_key is None else tables.current(spec).get(join_key.lower())
        )
        return [matched and matched.doc[field] for field in fields]

    expected = [
        (
            *(
                doc_id,
                item_no,
                m.doc["order_date"],
                item["product_id"],
                item["quantity"],
                item["subtotal"],
            ),
            *lookup_fields(INVENTORY, item["product_id"], "name", "category"),
            *lookup_fields(CUSTOMERS, m.doc["customer_id"], "customer_type"),
        )
        for doc_id, m in tables.current(ORDERS).items()
        for item_no, item in enumerate(m.doc["items"] or (), 1)
    ]
    assert_rows(maintenance.enrich_order_items(spark, tables.dir), expected)


def test_manager_chains(spark, tables):
    managers = {
        m.doc_id: m.doc["manager_id"] and m.doc["manager_id"].lower()
        for m in tables.current(EMPLOYEES).values()
    }
    assert_rows(maintenance.manager_chains(spark, tables.dir), model.chains(managers))
