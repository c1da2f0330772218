import random

import pytest

from millrace.catalog import COUNTRIES
from millrace.mapping import Field, IndexSpec
from millrace.operators import joins, saved_searches
from millrace.operators.search import Sort, get_first_page, range_filter, get_top_hits
from millrace.operators.versions import get_current_documents
from tests.support import assert_rows, country, numbered, records, make_topic_df

# Sample feed of twenty (country, capital, population) records, in publish order.
SAMPLE_COUNTRIES = [
    ("Japan", "Tokyo", 125836021),
    ("Germany", "Berlin", 83783942),
    ("France", "Paris", 65273511),
    ("Italy", "Rome", 60461826),
    ("Spain", "Madrid", 46754778),
    ("United States", "Washington, D.C.", 331002651),
    ("Canada", "Ottawa", 37742154),
    ("Mexico", "Mexico City", 128932753),
    ("Brazil", "Brasília", 212559417),
    ("Argentina", "Buenos Aires", 45195774),
    ("China", "Beijing", 1402112000),
    ("India", "New Delhi", 1380004385),
    ("Australia", "Canberra", 25687041),
    ("Russia", "Moscow", 144104080),
    ("South Africa", "Pretoria", 59308690),
    ("Egypt", "Cairo", 102334403),
    ("United Kingdom", "London", 67886011),
    ("South Korea", "Seoul", 51269185),
    ("Turkey", "Ankara", 84339067),
    ("Indonesia", "Jakarta", 273523621),
]


def test_default_search_returns_first_page_with_total_hit_count(spark):
    messages_df = make_topic_df(
        spark,
        numbered(
            country(name, population, capital)
            for name, capital, population in SAMPLE_COUNTRIES
        ),
    )
    matches_df = range_filter(
        get_current_documents(messages_df, COUNTRIES),
        COUNTRIES,
        "population",
        50_000_000,
        200_000_000,
    )
    page_df = get_first_page(matches_df, COUNTRIES, [Sort("capital.keyword")])

    capitals = [
        "Ankara",
        "Berlin",
        "Cairo",
        "London",
        "Mexico City",
        "Moscow",
        "Paris",
        "Pretoria",
        "Rome",
        "Seoul",
    ]
    assert_rows(
        page_df.select("hit_rank", "capital", "total_hits"),
        [(*hit, 11) for hit in enumerate(capitals, 1)],
    )


def test_field_paths_resolve_through_arrays_and_typed_sub_fields(spark):
    size_field = Field("size", "text", sub_fields=(Field("number", "long"),))
    spec = IndexSpec(
        "boxes",
        "name",
        (
            Field("name"),
            Field("weight", "float"),
            Field("parts", "nested", (size_field,)),
        ),
    )
    payloads = [
        {"name": "a", "weight": 0.1, "parts": [{"size": "9"}, {"size": "100"}]},
        {"name": "b", "parts": {"size": "50"}},
        {"name": "c", "parts": [{"size": "large"}, {}]},
    ]
    documents_df = get_current_documents(make_topic_df(spark, numbered(payloads)), spec)

    def concat_doc_ids(df):
        return "".join(row["doc_id"] for row in records(df))

    assert (
        concat_doc_ids(range_filter(documents_df, spec, "parts.size.number", 10, 99))
        == "b"
    )
    assert (
        concat_doc_ids(range_filter(documents_df, spec, "parts.size", gte="a")) == "c"
    )
    assert concat_doc_ids(range_filter(documents_df, spec, "weight", 0.1, 0.1)) == "a"
    for descending in (False, True):
        assert (
            concat_doc_ids(
                get_top_hits(
                    documents_df, spec, [Sort("parts.size.number", descending)]
                )
            )
            == "abc"
        )
    with pytest.raises(KeyError, match="parts.colour"):
        range_filter(documents_df, spec, "parts.colour")


def test_unbounded_page_is_ranked_without_full_index_window(spark, many_tasks):
    index_df = spark.range(3000).selectExpr(
        "string(id) AS doc_id", "id * 7 % 3000 AS population"
    )
    columns = ["id AS search_id", "bigint(NULL) AS gte", "bigint(NULL) AS lte"]
    columns += ["'population' AS sort_field", "'desc' AS sort_order"]
    searches_df = spark.range(3).selectExpr(
        *columns, f"if(id = 0, {2**31 - 1}, int(id)) AS page_size"
    )

    pages_df = saved_searches.get_first_page_hits(
        index_df, COUNTRIES, "population", searches_df, ["population"]
    )
    expected = [
        (search_id, rank, 3000 - rank)
        for search_id, size in enumerate((3000, 1, 2))
        for rank in range(1, size + 1)
    ]
    assert_rows(pages_df.select("search_id", "hit_rank", "population"), expected)
    plan = pages_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count("row_number() windowspecdefinition")
        == plan.count("row_number(), 2")
        == 2
    )


@pytest.mark.parametrize(
    "is_many", [False, True], ids=["few searches", "many searches and long pages"]
)
def test_saved_searches_on_index_above_pruning_threshold(
    spark, monkeypatch, many_tasks, is_many
):
    monkeypatch.setattr(saved_searches, "PRUNE_ABOVE_DOCUMENTS", 1000)
    if is_many:
        monkeypatch.setattr(saved_searches, "MAX_BROADCAST_SEARCHES", 0)
        monkeypatch.setattr(saved_searches, "LONGEST_PAGE_CUT_EARLY", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(5)

    def generate_population():
        return rng.choice(
            (None, 4096, rng.randrange(-5000, 5000), rng.randrange(-(2**63), 2**63))
        )

    documents = [
        (f"{i:04d}", rng.choice((None, None, "a", "b", "é")), generate_population())
        for i in range(2000)
    ]
    orderings = [
        (field, order)
        for field in (None, "name", "population")
        for order in ("asc", "desc")
    ]
    searches = [
        (
            search_id,
            generate_population(),
            generate_population(),
            *rng.choice(orderings),
            rng.randrange(6),
        )
        for search_id in range(60)
    ]

    expected_counts, expected_hits = [], []
    for search_id, gte, lte, field, order, page_size in searches:
        matches = [
            doc
            for doc in documents
            if gte is None or (doc[2] is not None and doc[2] >= gte)
        ]
        matches = [
            doc
            for doc in matches
            if lte is None or (doc[2] is not None and doc[2] <= lte)
        ]
        if sort_index := {"name": 1, "population": 2}.get(field):
            non_null_matches = sorted(
                (doc for doc in matches if doc[sort_index] is not None),
                key=lambda doc: doc[sort_index],
                reverse=order == "desc",
            )
            matches = non_null_matches + [
                doc for doc in matches if doc[sort_index] is None
            ]
        expected_counts.append((search_id, len(matches)))
        expected_hits += [
            (search_id, rank, doc[0]) for rank, doc in enumerate(matches[:page_size], 1)
        ]

    index_df = spark.createDataFrame(
        documents, "doc_id string, name string, population bigint"
    )
    searches_df = spark.createDataFrame(
        searches,
        "search_id int, gte bigint, lte bigint, sort_field string, sort_order string, page_size int",
    )
    assert_rows(
        saved_searches.count_hits(index_df, COUNTRIES, "population", searches_df),
        expected_counts,
    )
    pages_df = saved_searches.get_first_page_hits(
        index_df, COUNTRIES, "population", searches_df, ["name", "population"]
    )
    assert_rows(pages_df.select("search_id", "hit_rank", "doc_id"), expected_hits)
