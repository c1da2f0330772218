"""Jobs that list, count, filter and sort current documents. Superseded versions never match."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import COUNTRIES, CUSTOMERS, INDICES, INVENTORY, ORDERS, SINGERS
from millrace.functions.fields import DocumentFields
from millrace.functions.quoting import literal, string_array
from millrace.ingestion import ingest_new
from millrace.mapping import IndexSpec
from millrace.operators import saved_searches, search
from millrace.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    union_all,
)
from millrace.operators.search import PAGE_SIZE, Sort
from millrace.operators.versions import get_storable_versions
from millrace.plans.inputs import (
    DEFAULT_PROCESSED_TIME,
    METADATA_COLUMNS,
    union_across_indices,
    read_current_documents,
    read_messages,
    get_topic,
)
from millrace.sinks.store import Store
from millrace.sources.tables import read_table

# Default search bounds (inclusive).
POPULATION_RANGE = (50_000_000, 200_000_000)
ORDER_DATES = (
    datetime(2025, 2, 1, tzinfo=timezone.utc),
    datetime(2025, 2, 28, 23, 59, 59, 999_000, timezone.utc),
)
ORDER_AMOUNTS = (50.0, 200.0)
TAG_RANGE = ("d", "g")
RELEASE_DATES = (
    datetime(2010, 1, 1, tzinfo=timezone.utc),
    datetime(2024, 12, 31, 23, 59, 59, 999_000, timezone.utc),
)
SONG_SECONDS = (300, 600)

SAVED_SEARCH_SORT_FIELDS = ("capital.keyword", "name.keyword", "population")


def ingest_and_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    populations: tuple[int, int] = POPULATION_RANGE,
) -> DataFrame:
    """Index the country topic, then return the first page of a population range query, sorted by capital."""
    store = Store.at(spark, output_dir)
    index = store.index(COUNTRIES)
    ingest_new(
        get_topic(data_dir, COUNTRIES).read(spark), index, store, DEFAULT_PROCESSED_TIME
    )
    matches = search.range_filter(index.read(), COUNTRIES, "population", *populations)
    page = search.get_first_page(matches, COUNTRIES, [Sort("capital.keyword")])
    return page.select("hit_rank", "doc_id", *COUNTRIES.columns, "total_hits")


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current document count, superseded version count and latest message timestamp for each index."""

    def read_version_metadata(spec: IndexSpec) -> DataFrame:
        return get_storable_versions(
            read_messages(spark, data_dir, spec), spec, columns=()
        )

    versions = union_across_indices(spark, read_version_metadata)
    doc_stats = aggregate(
        versions.distinct(),
        "index_name",
        "doc_id",
        versions="count(*)",
        last_ts="max(msg_ts)",
    )
    index_names = spark.sql(
        f"SELECT explode({string_array(spec.name for spec in INDICES)}) AS index_name"
    )
    return aggregate(
        union_all([doc_stats, index_names]),
        "index_name",
        documents="count(doc_id)",
        replaced_versions="coalesce(sum(versions - 1), 0)",
        last_message_ts="max(last_ts)",
    )


def match_all(spark: SparkSession, data_dir: str, size: int = PAGE_SIZE) -> DataFrame:
    """Return the first page of the stored countries index, with the total document count."""
    return search.get_first_page(
        read_table(spark, data_dir, "country_index"), COUNTRIES, size=size
    ).selectExpr(
        "hit_rank",
        f"{literal(COUNTRIES.name)} AS index_name",
        "doc_id",
        *COUNTRIES.columns,
        *METADATA_COLUMNS,
        "total_hits",
    )


def range_filter(
    spark: SparkSession, data_dir: str, populations: tuple[int, int] = POPULATION_RANGE
) -> DataFrame:
    """Return all countries whose current population is within the given range."""
    matches = search.range_filter(
        read_current_documents(spark, data_dir, COUNTRIES),
        COUNTRIES,
        "population",
        *populations,
    )
    return matches.select("doc_id", *COUNTRIES.columns)


def date_range_filter(
    spark: SparkSession,
    data_dir: str,
    dates: tuple[datetime, datetime] = ORDER_DATES,
    amounts: tuple[float, float] = ORDER_AMOUNTS,
) -> DataFrame:
    """Return all orders within the date and amount ranges, regardless of the source format of those values."""
    columns = ("customer_id", "order_date", "status", "total_amount")
    orders_in_period = search.range_filter(
        read_current_documents(spark, data_dir, ORDERS, *columns),
        ORDERS,
        "order_date",
        *dates,
    )
    return search.range_filter(
        orders_in_period, ORDERS, "total_amount", *amounts
    ).select("doc_id", *columns)


def list_range_filter(
    spark: SparkSession, data_dir: str, tags: tuple[str, str] = TAG_RANGE
) -> DataFrame:
    """Return all products with a tag in the range, along with their matching tags and ascending sort key."""
    fields = DocumentFields(INVENTORY.fields)
    matches = search.range_filter(
        read_current_documents(spark, data_dir, INVENTORY, "name", "tags"),
        INVENTORY,
        "tags",
        *tags,
    )
    return matches.selectExpr(
        "doc_id",
        "name",
        f"{fields.values_in_range('tags', *tags)} AS matching_tags",
        f"{fields.sort_value('tags')} AS sort_tag",
    )


def nested_range_filter(
    spark: SparkSession,
    data_dir: str,
    released: tuple[datetime, datetime] = RELEASE_DATES,
    seconds: tuple[int, int] = SONG_SECONDS,
) -> DataFrame:
    """Return all singers for whom the same album matches both the release date and song duration ranges."""
    fields = DocumentFields(SINGERS.fields)
    matching_albums_expr = fields.elements_where(
        "albums",
        lambda album: album.in_range("releaseDate", *released),
        lambda album: album.in_range("songs.duration", *seconds),
    )
    singers = with_columns_no_pushdown(
        read_current_documents(spark, data_dir, SINGERS, "name", "albums"),
        albums=matching_albums_expr,
    )
    return singers.where("size(albums) > 0").selectExpr(
        "doc_id",
        "name",
        "bigint(size(albums)) AS matching_albums",
        f"bigint(size({fields.values_in_range('albums.songs.duration', *seconds)})) AS matching_songs",
    )


def sort_top_k(spark: SparkSession, data_dir: str, size: int = PAGE_SIZE) -> DataFrame:
    """Return the top customers by last name ascending, then first name descending, in byte order with nulls last."""
    columns = ("last_name", "first_name", "email")
    sort_keys = [Sort("last_name.keyword"), Sort("first_name.keyword", descending=True)]
    hits = search.get_top_hits(
        read_current_documents(spark, data_dir, CUSTOMERS, *columns),
        CUSTOMERS,
        sort_keys,
        size,
    )
    return hits.select("hit_rank", "doc_id", *columns)


def sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored countries index to files sorted by capital, with ranks and page numbers."""
    countries = read_table(spark, data_dir, "country_index").select(
        "doc_id", *COUNTRIES.columns
    )
    pages = search.paginate(countries, COUNTRIES, [Sort("capital.keyword")])
    return Store.at(spark, output_dir).save(
        "export", pages.select("hit_rank", "page_no", *countries.columns)
    )


def saved_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored countries that match each saved search."""
    countries = read_table(spark, data_dir, "country_index")
    return saved_searches.count_hits(
        countries, COUNTRIES, "population", _read_saved_searches(spark, data_dir)
    )


def saved_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each saved search, using its own bounds, sort order and page size."""
    countries = read_table(spark, data_dir, "country_index").select(
        "doc_id", *COUNTRIES.columns
    )
    searches = _read_saved_searches(spark, data_dir)
    hits = saved_searches.get_first_page_hits(
        countries, COUNTRIES, "population", searches, SAVED_SEARCH_SORT_FIELDS
    )
    return hits.select("search_id", "hit_rank", *countries.columns)


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_columns(
        read_table(spark, data_dir, "saved_searches"),
        gte="min_population",
        lte="max_population",
    )
