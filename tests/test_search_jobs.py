from pathlib import Path

import pyarrow.parquet as pq

from millrace.catalog import COUNTRIES, CUSTOMERS, INDICES, INVENTORY, ORDERS, SINGERS
from millrace.plans import searching
from tests import model
from tests.support import assert_rows


def get_countries_in_population_range(tables):
    return [
        m
        for m in tables.current(COUNTRIES).values()
        if 50_000_000 <= m.doc["population"] <= 200_000_000
    ]


def test_ingest_and_search(spark, tables):
    matches = sorted(
        get_countries_in_population_range(tables),
        key=lambda m: (m.doc["capital"], m.doc_id),
    )
    expected = [
        (rank, m.doc_id, *m.doc.values(), len(matches))
        for rank, m in enumerate(matches[:10], 1)
    ]
    assert_rows(searching.ingest_and_search(spark, tables.dir), expected)


def test_range_filter(spark, tables):
    assert_rows(
        searching.range_filter(spark, tables.dir),
        [
            (m.doc_id, *m.doc.values())
            for m in get_countries_in_population_range(tables)
        ],
    )


def test_count_documents(spark, tables):
    expected = []
    for spec in INDICES:
        timestamps = [m.msg_ts for m in tables.messages(spec) if m.is_storable]
        doc_count = len(tables.current(spec))
        expected.append(
            (
                spec.name,
                doc_count,
                len(timestamps) - doc_count,
                max(timestamps, default=None),
            )
        )
    assert_rows(searching.count_documents(spark, tables.dir), expected)


def test_date_range_filter(spark, tables):
    expected = []
    for doc_id, m in tables.current(ORDERS).items():
        date = m.doc["order_date"]
        amount = m.doc["total_amount"]
        if (
            date
            and amount
            and (date.year, date.month) == (2025, 2)
            and 50 <= amount <= 200
        ):
            expected.append(
                (doc_id, m.doc["customer_id"], date, m.doc["status"], amount)
            )
    assert_rows(searching.date_range_filter(spark, tables.dir), expected)


def test_list_range_filter(spark, tables):
    expected = [
        (doc_id, m.doc["name"], matching_tags, min(m.doc["tags"]))
        for doc_id, m in tables.current(INVENTORY).items()
        if (matching_tags := [tag for tag in m.doc["tags"] or () if "d" <= tag <= "g"])
    ]
    assert_rows(searching.list_range_filter(spark, tables.dir), expected)


def test_nested_range_filter(spark, tables):
    expected = []
    for doc_id, m in tables.current(SINGERS).items():
        matching_song_counts = [
            sum(
                300 <= seconds <= 600
                for seconds in model.values_at(album, ["songs", "duration"])
            )
            for album in m.doc["albums"] or ()
            if album["releaseDate"] and 2010 <= album["releaseDate"].year <= 2024
        ]
        if any(matching_song_counts):
            expected.append(
                (
                    doc_id,
                    m.doc["name"],
                    sum(map(bool, matching_song_counts)),
                    sum(matching_song_counts),
                )
            )
    assert_rows(searching.nested_range_filter(spark, tables.dir), expected)


def test_sort_top_k(spark, tables):
    rows = sorted(
        (m.doc_id, m.doc["last_name"], m.doc["first_name"], m.doc["email"])
        for m in tables.current(CUSTOMERS).values()
    )
    rows.sort(key=lambda row: (row[2] is not None, row[2] or ""), reverse=True)
    rows.sort(key=lambda row: (row[1] is None, row[1] or ""))
    assert_rows(
        searching.sort_top_k(spark, tables.dir),
        [(rank, *row) for rank, row in enumerate(rows[:10], 1)],
    )


def test_sorted_export_is_globally_ordered_across_files(spark, tables, store):
    searching.sorted_export(spark, tables.dir, store.root)
    files = sorted(Path(store.path("export")).glob("part-*"))
    ranks = [
        rank for path in files for rank in pq.read_table(path)["hit_rank"].to_pylist()
    ]
    assert ranks == list(range(1, len(tables.table("country_index")) + 1))
