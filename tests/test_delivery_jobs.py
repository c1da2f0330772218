import json
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import numpy as np

from millrace.catalog import COUNTRIES
from millrace.plans import delivery
from tests import model
from tests.support import assert_rows, records


def parse_actions(body):
    """Parse an NDJSON bulk request body into (action, document) pairs."""
    *lines, trailing = body.split("\n")
    assert trailing == ""
    return [
        (json.loads(action), model.parse(document))
        for action, document in zip(lines[::2], lines[1::2], strict=True)
    ]


def read_text_files(directory, pattern):
    return "".join(path.read_bytes().decode() for path in Path(directory).glob(pattern))


def test_bulk_actions(spark, tables, store):
    requests = sorted(
        tuple(row.values())
        for row in records(delivery.bulk_actions(spark, tables.dir, store.root))
    )
    batches = model.build_count_batches(
        m for m in tables.rows(COUNTRIES) if m.is_storable
    )

    assert len({request[4] for request in requests}) == len(batches)
    for (*summary, batch_id, body), (_, batch) in zip(requests, batches, strict=True):
        assert summary == [
            *batch[0].position,
            batch[-1].msg_offset,
            [m.doc_id for m in batch],
        ]
        batch_metadata = {
            "batch_id": batch_id,
            "processed_time": model.Number("1741564800000"),
        }
        for (action, document), m in zip(parse_actions(body), batch, strict=True):
            assert action == {"index": {"_index": "countries", "_id": m.doc_id}}
            assert document == m.value | {"_source_topic": m.topic} | batch_metadata

    written = read_text_files(store.path("bulk_bodies"), "part-*")
    bodies = {batch_id: body for *_, batch_id, body in requests}
    written_batch_ids = dict.fromkeys(
        document["batch_id"] for _, document in parse_actions(written)
    )
    assert len(written_batch_ids) == len(bodies) and written == "".join(
        map(bodies.get, written_batch_ids)
    )


def test_write_bulk(spark, tables, store, caplog):
    error_by_reason = {
        "empty_id": "bad_id",
        "id_too_long": "bad_id",
        "mapping_error": "bad_value",
    }
    expected, expected_writes = [], Counter()
    for _, batch in model.build_count_batches(
        m for m in tables.rows(COUNTRIES) if m.is_valid
    ):
        first_offset = batch[0].msg_offset
        outage_attempts = first_offset % 50 if first_offset % 50 <= 3 else 0
        errors = [
            "unreachable" if outage_attempts == 3 else error_by_reason.get(m.reason)
            for m in batch
        ]
        attempts = 3 if any(errors) else outage_attempts + 1
        for m, error in zip(batch, errors):
            expected.append(
                (*m.position, m.doc_id, first_offset, attempts, not any(errors), error)
            )
            expected_writes[m.doc_id] += 0 if error else attempts - outage_attempts

    receipts_df = delivery.write_bulk(spark, tables.dir, store.root)
    for _ in range(2):
        assert_rows(receipts_df, expected)
    recorded = parse_actions(read_text_files(store.path("endpoint"), "*.ndjson"))
    assert Counter(action["index"]["_id"] for action, _ in recorded) == expected_writes
    assert ("Delivery failed" in caplog.text) == any(not row[5] for row in expected)


def test_ingest_to_bulk_endpoint(spark, tables, store):
    storable = [m for m in tables.messages(COUNTRIES) if m.is_storable]
    receipts = records(delivery.ingest_to_bulk_endpoint(spark, tables.dir, store.root))
    expected = [
        (*m.position, "countries", m.doc_id, *m.doc.values(), m.topic) for m in storable
    ]
    assert_rows([list(row.values())[:-1] for row in receipts], expected)
    assert all(
        batch_id and size <= 5
        for batch_id, size in Counter(row["batch_id"] for row in receipts).items()
    )

    recorded = parse_actions(read_text_files(store.path("endpoint"), "*.ndjson"))
    sent_ids = [
        (action["index"]["_id"], document["batch_id"]) for action, document in recorded
    ]
    assert_rows(sent_ids, [(row["doc_id"], row["batch_id"]) for row in receipts])
    assert all(
        action["index"]["version_type"] == "external_gte" for action, _ in recorded
    )
    counts = records(store.delivery_counts.read())
    assert [
        sum(row[name] for row in counts) for name in ("bulk_success", "bulk_failures")
    ] == [len(storable), 0]


def test_ingest_with_timed_delivery(spark, tables, store):
    storable = [m for m in tables.messages(COUNTRIES) if m.is_storable]
    current = tables.current(COUNTRIES)
    result_df = delivery.ingest_with_timed_delivery(spark, tables.dir, store.root)
    expected = [
        (
            *m.position,
            m.doc_id,
            *m.doc.values(),
            current[m.doc_id].position == m.position,
        )
        for m in storable
    ]
    assert_rows(
        result_df.drop("arrived_ms", "flushed_by", "batch_id", "processed_time"),
        expected,
    )

    # Regardless of arrival timing, the batches must match those of the single-buffer reference model.
    receipts = sorted(
        records(result_df), key=lambda row: (row["arrived_ms"], row["msg_offset"])
    )
    arrivals = [
        model.Message(
            i,
            row["partition_id"],
            "",
            model.EPOCH + row["arrived_ms"] * model.MILLISECOND,
            None,
            None,
        )
        for i, row in enumerate(receipts)
    ]
    receipts_by_batch = model.group_by(receipts, lambda row: row["batch_id"])
    for flush_reason, due_ms, batch in model.build_timed_batches(arrivals):
        rows = [receipts[m.msg_offset] for m, _ in batch]
        assert receipts_by_batch[rows[0]["batch_id"]] == rows
        ((flushed_by, sent_ms),) = {
            (row["flushed_by"], row["processed_time"]) for row in rows
        }
        assert flushed_by == flush_reason and sent_ms >= due_ms

    recorded = parse_actions(read_text_files(store.path("endpoint"), "*.ndjson"))
    sent_documents = (update["script"]["params"]["document"] for _, update in recorded)
    batch_metadata = [
        (document["batch_id"], int(document["processed_time"].text))
        for document in sent_documents
    ]
    assert_rows(
        batch_metadata, [(row["batch_id"], row["processed_time"]) for row in receipts]
    )


def test_live_counters_stream(spark, tables, store, caplog):
    rows = tables.rows(COUNTRIES)
    counts = Counter(m.status for m in rows)
    (totals,) = records(delivery.live_counters_stream(spark, tables.dir, store.root))
    snapshots = totals.pop("readings")

    processed = counts["valid"] + counts["unstorable"]
    assert list(totals.values())[:4] == [
        len(rows),
        processed,
        counts["invalid_json"],
        counts["invalid_schema"],
    ]
    assert totals["bulk_success"] + totals["bulk_failures"] == processed
    assert counts["unstorable"] <= totals["bulk_failures"] <= 5 * counts["unstorable"]
    assert ("Delivery failed" in caplog.text) == bool(counts["unstorable"])

    assert snapshots[-1] == totals and len(snapshots) > (len(rows) > 10)
    for previous, snapshot in zip(snapshots[:1] + snapshots, snapshots):
        assert all(snapshot[name] >= previous[name] for name in totals)
        assert (
            snapshot["received"]
            == snapshot["processed"]
            + snapshot["invalid_json"]
            + snapshot["invalid_schema"]
        )
    assert_rows(
        delivery.live_counters_stream(spark, tables.dir, store.root).drop("readings"),
        [totals],
    )


def test_redrive_failed_documents(spark, tables):
    latest_outcomes = {}
    for row in sorted(
        tables.table("bulk_responses"),
        key=lambda row: (row["sent_at"], row["batch_id"], row["attempt"]),
    ):
        for entry in (
            model.as_list(row["entries"]) if row["index_name"] == "countries" else ()
        ):
            request_failed = entry["error_type"] is None and row["http_status"] != 200
            latest_outcomes[entry["doc_id"]] = (
                row["batch_id"],
                row["sent_at"],
                "request_failed" if request_failed else entry["error_type"],
            )

    current = tables.current(COUNTRIES)
    expected = [
        (
            doc_id,
            *outcome,
            *(current[doc_id].doc.values() if doc_id in current else [None] * 3),
        )
        for doc_id, outcome in latest_outcomes.items()
        if doc_id is not None and outcome[2] is not None
    ]
    assert_rows(delivery.redrive_failed_documents(spark, tables.dir), expected)


def test_bulk_latency_model_meets_least_squares_baseline_on_holdout(spark, tables):
    train, holdout = {}, {}
    for row in tables.table("bulk_responses"):
        if row["http_status"] == 200 and None not in (
            row["took_ms"],
            row["request_bytes"],
            row["entries"],
        ):
            split = (
                train
                if row["sent_at"] < datetime(2025, 3, 8, tzinfo=timezone.utc)
                else holdout
            )
            split[row["batch_id"], row["attempt"]] = (
                1,
                len(row["entries"]),
                row["request_bytes"],
                row["took_ms"],
            )

    scored = records(delivery.bulk_latency_model(spark, tables.dir))
    assert_rows(
        [list(row.values())[:-1] for row in scored],
        [(*key, *values[1:]) for key, values in holdout.items()],
    )
    if train and holdout:
        train_matrix = np.array(list(train.values()), float)
        holdout_matrix = np.array(list(holdout.values()), float)
        weights = np.linalg.lstsq(train_matrix[:, :3], train_matrix[:, 3])[0]
        baseline_mae = np.abs(
            holdout_matrix[:, :3] @ weights - holdout_matrix[:, 3]
        ).mean()
        assert (
            np.mean([abs(row["predicted_ms"] - row["took_ms"]) for row in scored])
            <= baseline_mae + 1e-6
        )
        assert min(row["predicted_ms"] for row in scored) >= 0
