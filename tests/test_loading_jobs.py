from collections import Counter
from pathlib import Path

from millrace.catalog import COUNTRIES, INDICES, LIST_FIELDS, MESSAGE_TABLES
from millrace.mapping import IndexSpec, MappingError
from millrace.plans import loading
from tests import model
from tests.support import assert_rows, records

PROCESSED_TIME_MS = 1741564800000


def test_ingest_backfill_is_idempotent(spark, tables, store):
    rows = tables.rows(COUNTRIES)
    batches = model.build_count_batches(m for m in rows if m.is_valid)
    batch_first_offsets = {
        m.position: batch[0].msg_offset for _, batch in batches for m in batch
    }
    expected = [
        (
            doc_id,
            *m.doc.values(),
            m.topic,
            PROCESSED_TIME_MS,
            m.partition_id,
            batch_first_offsets[m.position],
        )
        for doc_id, m in tables.current(COUNTRIES).items()
    ]
    index_df = loading.ingest_backfill(spark, tables.dir, store.root)
    assert_rows(index_df.drop("batch_id"), expected)
    written = records(index_df)
    batch_keys = {
        (row["batch_id"], row["partition_id"], row["batch_first_offset"])
        for row in written
    }
    assert (
        len(batch_keys)
        == len({key[0] for key in batch_keys})
        == len({key[1:] for key in batch_keys})
    )

    assert_rows(loading.ingest_backfill(spark, tables.dir, store.root), written)
    assert store.quarantine.read().count() == sum(not m.is_storable for m in rows)
    assert sum(row["processed"] for row in records(store.counters.read())) == sum(
        m.is_valid for m in rows
    )


def test_upsert_into(spark, tables):
    existing = {row["doc_id"]: row for row in tables.table("country_index")}
    current = tables.current(COUNTRIES)
    merged = records(loading.upsert_into(spark, tables.dir))

    unchanged = [
        row | {"action": "kept"}
        for doc_id, row in existing.items()
        if doc_id not in current
    ]
    assert_rows([row for row in merged if row["action"] == "kept"], unchanged)
    expected = [
        (
            doc_id,
            *m.doc.values(),
            m.topic,
            True,
            PROCESSED_TIME_MS,
            "replaced" if doc_id in existing else "inserted",
        )
        for doc_id, m in current.items()
    ]
    assert_rows(
        [
            row | {"batch_id": bool(row["batch_id"])}
            for row in merged
            if row["action"] != "kept"
        ],
        expected,
    )


def test_resume_from_commits_is_idempotent(spark, tables, store):
    commits = sorted(
        tables.table("offset_commits"),
        key=lambda row: (row["committed_at"], row["commit_id"]),
    )
    next_offsets = {
        row["partition_id"]: row["next_offset"]
        for row in commits
        if row["group_name"] == "indexer"
    }
    unread = [
        m
        for m in tables.rows(COUNTRIES)
        if m.msg_offset >= next_offsets.get(m.partition_id, m.msg_offset)
    ]
    documents = {
        row["doc_id"]: (*list(row.values())[:4], None, None)
        for row in tables.table("country_index")
    }
    documents |= {
        doc_id: (doc_id, *m.doc.values(), *m.position)
        for doc_id, m in model.current(unread).items()
    }

    for _ in range(2):
        assert_rows(
            loading.resume_from_commits(spark, tables.dir, store.root),
            documents.values(),
        )
        assert sum(row["received"] for row in records(store.counters.read())) == len(
            unread
        )


def test_ingest_by_mapping(spark, tables, store):
    all_messages = [
        row for table in MESSAGE_TABLES.values() for row in tables.table(table)
    ]
    expected = []
    for name, topic, id_field, required_fields, mapping_json in map(
        dict.values, tables.table("index_mappings")
    ):
        try:
            spec = IndexSpec.from_mapping(
                name, mapping_json, id_field, required_fields, LIST_FIELDS
            )
        except MappingError:
            expected.append((name, name.lower(), "bad_mapping", *[None] * 5))
            continue
        rows = [
            model.classify_message(row, spec)
            for row in all_messages
            if row["topic"] == topic
        ]
        counts = Counter(m.status for m in rows)
        metrics = (
            len(rows),
            counts["invalid_json"],
            counts["invalid_schema"],
            counts["unstorable"],
            len(model.current(rows)),
        )
        expected.append((name, name.lower(), "ok", *metrics))

    assert_rows(loading.ingest_by_mapping(spark, tables.dir, store.root), expected)
    loaded = [row for row in expected if row[2] == "ok"]
    assert len(list(Path(store.root).glob("indices/*"))) == len(loaded)
    assert store.quarantine.read().count() == sum(sum(row[4:7]) for row in loaded)


def is_valid_scalar(value, field_type):
    if field_type in ("object", "boolean"):
        return model.json_type(value) == field_type or (
            field_type == "boolean" and value in ("true", "false")
        )
    try:
        return model.scalar(value, field_type) is not None
    except model.TypeMismatch:
        return False


def infer_mapping_sequentially(messages, id_field):
    """Simulate a server's dynamic mapping in message order, yielding (message, reason, detail, new field types)."""
    field_types = {}
    for m in sorted(messages, key=lambda m: m.order):
        if not m.is_object:
            yield m, m.reason, None, {}
        elif m.doc_id is None:
            yield m, "required_field", id_field, {}
        elif not 1 <= len(m.doc_id.encode()) <= 512:
            yield m, "id_too_long" if m.doc_id else "empty_id", None, {}
        else:
            new_types, conflicts = {}, set()
            for path, value in model.flatten(m.value):
                if not is_valid_scalar(
                    value,
                    field_types.get(path)
                    or new_types.setdefault(path, model.inferred_type(value)),
                ):
                    conflicts.add(path)
            if conflicts:
                yield m, "mapping_error", ", ".join(sorted(conflicts)), {}
            else:
                field_types |= new_types
                yield m, None, None, new_types


def test_ingest_with_inferred_mapping_matches_sequential_load(spark, tables, store):
    expected, documents = [], {}
    for spec in INDICES:
        results = list(infer_mapping_sequentially(tables.messages(spec), spec.id_field))
        current = {m.doc_id: m for m, reason, *_ in results if not reason}
        documents |= {(spec.name, doc_id): m.value for doc_id, m in current.items()}
        for m, reason, detail, new_types in results:
            outcome = (
                "refused"
                if reason
                else "stored" if current[m.doc_id] is m else "replaced"
            )
            expected.append(
                (
                    spec.name,
                    *m.position,
                    m.msg_ts,
                    m.doc_id,
                    outcome,
                    reason,
                    detail,
                    sorted(new_types.items()),
                )
            )

    assert_rows(
        loading.ingest_with_inferred_mapping(spark, tables.dir, store.root), expected
    )
    written = records(
        store.table(
            "inferred_indices", "index_name string, doc_id string, document string"
        ).read()
    )
    assert {
        (row["index_name"], row["doc_id"]): model.parse(row["document"])
        for row in written
    } == documents
