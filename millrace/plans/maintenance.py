"""Topic and index maintenance jobs: compaction, reindexing, recovery, history and derived tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import (
    COUNTRIES,
    CUSTOMERS,
    EMPLOYEES,
    FLOWERS,
    INVENTORY,
    ORDERS,
    SINGERS,
)
from millrace.concurrency import alongside, map_concurrently
from millrace.functions import tokens
from millrace.functions.clock import utc_day
from millrace.ingestion import ingest_new, reprocess_quarantined
from millrace.mapping import Field
from millrace.operators import versions
from millrace.operators.frames import aggregate, cached, with_columns
from millrace.operators.hierarchy import resolve_parent_chains
from millrace.operators.joins import LookupTable
from millrace.operators.validation import classify, filter_storable
from millrace.plans.inputs import (
    DEFAULT_PROCESSED_TIME,
    read_current_documents,
    read_messages,
    get_topic,
)
from millrace.runs import Run
from millrace.sinks.index import Index
from millrace.sinks.store import Store
from millrace.sources.tables import read_table
from millrace.sources.topics import MESSAGE_COLUMNS

RESTORE_POINT = datetime(2025, 3, 6, 12, tzinfo=timezone.utc)


def latest_per_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the order topic to the latest storable message per id. Replaying the result builds the same index."""
    storable = filter_storable(read_messages(spark, data_dir, ORDERS), ORDERS).select(
        *MESSAGE_COLUMNS, "doc_id"
    )
    with cached(storable):
        # Count versions using only ids and offsets, so only each task's latest payloads are shuffled.
        offsets = storable.select("doc_id", "partition_id", "msg_offset").distinct()
        version_counts = aggregate(offsets, "doc_id", versions="count(*)")
        latest = (
            versions.latest_per_id(storable)
            .join(version_counts, "doc_id")
            .select(*storable.columns, "versions")
        )
        compacted = Store.at(spark, output_dir).save("compacted_topic", latest)
    return compacted.selectExpr(
        "doc_id",
        "partition_id",
        "msg_offset",
        "msg_ts",
        f"{tokens.decode('payload')} AS raw_text",
        "versions",
    )


def compact_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
) -> DataFrame:
    """Upsert the country topic as daily layers on top of the stored index, then compact them into a new index."""
    store = Store.at(spark, output_dir)
    run = Run.rebuilding(
        "increments", get_topic(data_dir, COUNTRIES).read(spark), processed_time
    )
    layered_index = store.index(COUNTRIES)
    documents = run.documents(
        classify(read_messages(spark, data_dir, COUNTRIES), COUNTRIES), COUNTRIES
    )
    with alongside(
        spark,
        lambda: layered_index.load(
            "base", read_table(spark, data_dir, "country_index")
        ),
    ):
        layered_index.upsert(
            run.name,
            with_columns(documents, day=utc_day("msg_ts")),
            split_by=["day"],
            version=run.version,
        )
    compacted_index = layered_index.compact_into(
        store.index_path(f"{COUNTRIES.name}-compacted")
    )
    layer_day_expr = f"{utc_day('msg_ts')} AS layer_day"
    return compacted_index.read().selectExpr(
        "doc_id", *COUNTRIES.columns, layer_day_expr, "dropped_versions"
    )


def reindex_with_new_mapping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
) -> DataFrame:
    """Replay the flower topic into a second index with wider numeric types and flag added or newer documents."""
    store = Store.at(spark, output_dir)
    widened_spec = FLOWERS.with_fields(
        Field("quantity", "long"), Field("price", "double"), name="flowers_wide"
    )
    old_index = store.index(FLOWERS)
    new_index = store.index(widened_spec)
    messages = get_topic(data_dir, FLOWERS).read(spark)
    map_concurrently(
        spark,
        lambda index: ingest_new(messages, index, store, processed_time),
        [old_index, new_index],
    )

    old_versions = old_index.read().selectExpr(
        "doc_id", f"{versions.RECENCY} AS before"
    )
    change_expr = f"CASE WHEN before IS NULL THEN 'added' WHEN before < {versions.RECENCY} THEN 'newer' ELSE 'same' END"
    joined = new_index.read().join(old_versions, "doc_id", "left")
    columns = ("doc_id", "name", "price", "quantity", "partition_id", "msg_offset")
    return joined.selectExpr(*columns, f"{change_expr} AS change")


def replay_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
    new_keys: Sequence[str] = ("continent", "currency"),
) -> DataFrame:
    """Ingest the country topic, then allow ``new_keys`` and recover quarantined messages that now pass validation."""
    store = Store.at(spark, output_dir)
    messages = get_topic(data_dir, COUNTRIES).read(spark)
    old_index = store.index(COUNTRIES)
    ingest_new(messages, old_index, store, processed_time)
    run = Run.rebuilding("recovery", messages, processed_time, *new_keys)
    extended_spec = COUNTRIES.with_fields(
        *(Field(key, lenient=True) for key in new_keys), name="countries_wide"
    )
    return reprocess_quarantined(
        old_index, store.index(extended_spec), store, run
    ).select("doc_id", "doc.*", "recovered", "action")


def document_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every country version with its validity interval (SCD Type 2), since an index keeps no history."""
    history = versions.build_version_history(
        versions.get_storable_versions(
            read_messages(spark, data_dir, COUNTRIES), COUNTRIES
        )
    )
    columns = (
        "doc_id",
        "version",
        *COUNTRIES.columns,
        "valid_from",
        "valid_to",
        "change",
    )
    return Store.at(spark, output_dir).save("history", history.select(*columns))


def index_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
    moment: datetime = RESTORE_POINT,
) -> DataFrame:
    """Restore the countries index as of ``moment`` into a new index and report how many later writes it excludes."""
    store = Store.at(spark, output_dir)
    index_name = f"{COUNTRIES.name}-as-of-{moment:%Y%m%dT%H%M%S%f%z}"
    run = Run.rebuilding(
        "restore", get_topic(data_dir, COUNTRIES).read(spark), processed_time
    )
    documents = run.documents(
        classify(read_messages(spark, data_dir, COUNTRIES), COUNTRIES), COUNTRIES
    )
    snapshot = versions.get_versions_as_of(documents, moment)
    report = store.index_table("restores", index_name, snapshot.schema)
    report.write(run.name, snapshot, version=run.version)
    Index(spark, store.index_path(index_name), COUNTRIES).load(
        run.name, report.read(), run.version
    )
    return report.read().select(
        "doc_id", *COUNTRIES.columns, "msg_ts", "later_versions"
    )


def flatten_singer_songs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a flat table with one row per song on each album of each current singer."""
    singers = read_current_documents(spark, data_dir, SINGERS, "name", "albums")
    albums = singers.selectExpr(
        "doc_id", "name", "posexplode(albums) AS (album_place, album)"
    ).selectExpr(
        "doc_id",
        "album_place + 1 AS album_no",
        "name AS singer_name",
        "album.name AS album_name",
        "album.releaseDate AS release_date",
        "album.songs",
    )
    songs = albums.selectExpr(
        "*", "posexplode(songs) AS (song_place, song)"
    ).selectExpr(
        "doc_id",
        "album_no",
        "song_place + 1 AS song_no",
        "singer_name",
        "album_name",
        "release_date",
        "song.*",
    )
    return Store.at(spark, output_dir).save("songs", songs)


def enrich_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order items denormalized with product and customer fields, since a search cannot join indices."""
    products = read_current_documents(spark, data_dir, INVENTORY, "name", "category")
    customers = read_current_documents(spark, data_dir, CUSTOMERS, "customer_type")
    dimensions = [
        (
            products.selectExpr(
                "doc_id AS product_key", "name AS product_name", "category"
            ),
            "product_key",
        ),
        (
            customers.selectExpr("doc_id AS customer_key", "customer_type"),
            "customer_key",
        ),
    ]
    orders = read_current_documents(
        spark, data_dir, ORDERS, "customer_id", "order_date", "items"
    )
    items = orders.selectExpr("*", "posexplode(items) AS (place, item)").selectExpr(
        "doc_id",
        "place + 1 AS item_no",
        "order_date",
        "item.product_id",
        "item.quantity",
        "item.subtotal",
        "lower(item.product_id) AS product_key",
        "lower(customer_id) AS customer_key",
    )
    for lookup in map_concurrently(
        spark, lambda dimension: LookupTable(*dimension), dimensions
    ):
        items = lookup.attach(items).drop(*lookup.key)
    return Store.at(spark, output_dir).save("order_items", items)


def manager_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager and hierarchy depth, flagging broken chains and cycles."""
    employees = read_current_documents(spark, data_dir, EMPLOYEES, "manager_id")
    return resolve_parent_chains(
        employees.selectExpr("doc_id", "lower(manager_id) AS parent_id")
    )
