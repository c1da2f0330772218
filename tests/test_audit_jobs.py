import re
import unicodedata
from collections import Counter
from itertools import groupby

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
from millrace.plans import audits
from tests import model
from tests.support import assert_rows, records


def test_reject_runs(spark, tables):
    expected = []
    for messages in model.group_by_partition(tables.rows(COUNTRIES)).values():
        for is_valid, group in groupby(messages, lambda m: m.is_valid):
            run = list(group)
            if not is_valid and len(run) >= 5:
                timestamps = [m.msg_ts for m in run]
                non_object_count = sum(not m.is_object for m in run)
                expected.append(
                    (
                        *run[0].position,
                        run[-1].msg_offset,
                        len(run),
                        non_object_count,
                        min(timestamps),
                        max(timestamps),
                    )
                )
    assert_rows(audits.reject_runs(spark, tables.dir), expected)


def test_reject_summary(spark, tables):
    expected = []
    for spec in INDICES:
        rejects = (m for m in tables.messages(spec) if m.reason)
        for cause, group in model.group_by(
            rejects, lambda m: (m.status, m.reason, m.detail)
        ).items():
            expected.append(
                (
                    spec.name,
                    *cause,
                    len(group),
                    min(m.msg_ts for m in group),
                    max(m.msg_ts for m in group),
                )
            )
    assert_rows(audits.reject_summary(spark, tables.dir), expected)


def test_stale_overwrites(spark, tables):
    storable_messages = (m for m in tables.messages(COUNTRIES) if m.is_storable)
    expected = [
        (*key, messages[-1].msg_offset, messages[-1].msg_ts, latest_ts)
        for key, messages in model.group_by(
            storable_messages, lambda m: (m.doc_id, m.partition_id)
        ).items()
        if (latest_ts := max(m.msg_ts for m in messages)) > messages[-1].msg_ts
    ]
    assert_rows(audits.stale_overwrites(spark, tables.dir), expected)


def test_reconcile_index(spark, tables):
    indexed_by_id = {row["doc_id"]: row for row in tables.table("country_index")}
    latest_by_id = tables.current(COUNTRIES)
    expected = [
        (doc_id, "orphan", None, None, row["population"])
        for doc_id, row in indexed_by_id.items()
        if doc_id not in latest_by_id
    ]
    for doc_id, m in latest_by_id.items():
        if doc_id not in indexed_by_id:
            expected.append((doc_id, "missing", None, m.doc["population"], None))
        elif mismatched_fields := [
            field
            for field, value in m.doc.items()
            if indexed_by_id[doc_id][field] != value
        ]:
            expected.append(
                (
                    doc_id,
                    "stale",
                    ",".join(mismatched_fields),
                    m.doc["population"],
                    indexed_by_id[doc_id]["population"],
                )
            )
    assert_rows(audits.reconcile_index(spark, tables.dir), expected)


def test_id_collisions(spark, tables):
    expected = []
    for spec in (FLOWERS, INVENTORY, SINGERS):
        named_messages = (
            m for m in tables.current(spec).values() if m.doc["name"] is not None
        )
        for name_id, group in model.group_by(
            named_messages, lambda m: m.doc["name"].lower()
        ).items():
            if len(group) > 1:
                latest_doc_id = max(group, key=lambda m: m.order).doc_id
                expected.append(
                    (
                        spec.name,
                        name_id,
                        len(group),
                        len({m.doc["name"] for m in group}),
                        latest_doc_id,
                    )
                )
    assert_rows(audits.id_collisions(spark, tables.dir), expected)


def test_split_ids(spark, tables):
    def normalize_id(m):
        """Normalize the ID to NFC and collapse whitespace.

        Excludes four separator control characters that Python's \\s matches but Unicode does not treat as whitespace.
        """
        return re.sub(
            r"[^\S\x1c-\x1f]+", " ", unicodedata.normalize("NFC", m.doc_id)
        ).strip(" ")

    expected = [
        (
            m.doc_id,
            normalized_id,
            len(variants),
            m is max(variants, key=lambda m: m.order),
        )
        for normalized_id, variants in model.group_by(
            tables.current(COUNTRIES).values(), normalize_id
        ).items()
        for m in variants
        if len(variants) > 1
    ]
    assert_rows(audits.split_ids(spark, tables.dir), expected)


def test_dangling_references(spark, tables):
    expected = []
    for source, path, target in (
        (ORDERS, "customer_id", CUSTOMERS),
        (ORDERS, "items.product_id", INVENTORY),
        (CUSTOMERS, "purchase_history.order_id", ORDERS),
        (EMPLOYEES, "manager_id", EMPLOYEES),
    ):
        reference_counts = Counter()
        for m in tables.current(source).values():
            reference_counts.update(
                {value.lower() for value in model.values_at(m.doc, path.split("."))}
            )
        published_ids = {m.doc_id for m in tables.rows(target)}
        missing_ids = reference_counts.keys() - tables.current(target).keys()
        expected += [
            (
                f"{source.name}.{path}",
                doc_id,
                reference_counts[doc_id],
                doc_id in published_ids,
            )
            for doc_id in missing_ids
        ]
    assert_rows(audits.dangling_references(spark, tables.dir), expected)


def test_approx_distinct_ids(spark, tables):
    id_rows = [
        (spec.name, period, m.doc_id)
        for spec in INDICES
        for m in tables.rows(spec)
        for period in (m.msg_ts.date().isoformat(), "all")
        if m.doc_id is not None
    ]
    id_groups = model.group_by(id_rows, lambda row: row[:2])
    rows = [
        tuple(row.values())
        for row in records(audits.approx_distinct_ids(spark, tables.dir))
    ]
    assert_rows(
        [row[:3] for row in rows], [(*key, len(ids)) for key, ids in id_groups.items()]
    )
    for index_name, period, _, estimate in rows:
        distinct_count = len(set(id_groups[index_name, period]))
        assert abs(estimate - distinct_count) <= max(1, 0.03 * distinct_count)


def test_payload_size_quantiles(spark, tables):
    rows_by_index = model.group_by(
        records(audits.payload_size_quantiles(spark, tables.dir)),
        lambda row: row["index_name"],
    )
    for spec in INDICES:
        sizes = sorted(
            len(m.payload) for m in tables.rows(spec) if m.payload is not None
        )
        assert sorted(row["per_mille"] for row in rows_by_index.get(spec.name, ())) == (
            [500, 900, 990, 999] if sizes else []
        )
        for row in rows_by_index.get(spec.name, ()):
            assert (row["payloads"], row["max_bytes"]) == (len(sizes), sizes[-1])
            ranks = [
                rank for rank, size in enumerate(sizes, 1) if size == row["size_bytes"]
            ]
            assert (
                min(abs(rank - len(sizes) * row["per_mille"] / 1000) for rank in ranks)
                <= len(sizes) / 5000 + 1
            )


def test_hot_document_ids(spark, tables):
    write_counts = Counter(m.doc_id for m in tables.rows(COUNTRIES) if m.is_storable)
    total_writes = write_counts.total()
    rows = records(audits.hot_document_ids(spark, tables.dir))
    assert {
        doc_id
        for doc_id, count in write_counts.items()
        if count >= 0.005 * total_writes
    } <= {row["doc_id"] for row in rows}
    for row in rows:
        assert (
            row["total_writes"] == total_writes
            and write_counts[row["doc_id"]] >= 0.004 * total_writes
        )
        assert (
            abs(row["approx_writes"] - write_counts[row["doc_id"]])
            <= 0.0005 * total_writes
        )
