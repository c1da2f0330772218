"""Streaming jobs, run over what the recorded topics hold. Each returns the table that it maintains."""

from __future__ import annotations

from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import COUNTRIES, INDICES, ORDERS, find_mapping
from millrace.functions.clock import utc_hour
from millrace.functions.fields import DocumentFields
from millrace.functions.quoting import identifier
from millrace.operators.frames import with_columns
from millrace.operators.offsets import summarize_deliveries
from millrace.operators.search import get_standing_query_matches
from millrace.operators.validation import count_outcomes, validate
from millrace.operators.versions import get_storable_versions
from millrace.plans.inputs import METADATA_COLUMNS, union_across_indices, get_topic
from millrace.plans.searching import POPULATION_RANGE
from millrace.runs import Run
from millrace.settings import load_job_config
from millrace.sinks.store import Store
from millrace.sources.replay import replay
from millrace.sources.topics import Topic
from millrace.streaming.ingest import start_ingest, start_routing
from millrace.streaming.redeliveries import get_message_log, start_deduplicated_logging
from millrace.streaming.runner import read_appended, start_appending, start_updating

EXAMPLE_MAPPINGS = f"file:{Path(__file__).with_name('mappings')}"


class PlannedStop(Exception):
    """Ends a recovery drill's first run at the worst moment: after a write, before its progress is recorded."""


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mapping: str = "countries",
    topic: Topic | None = None,
) -> DataFrame:
    """Stream a topic through validation, batching and metadata into its index, and return the current documents.

    The topic defaults to the one recorded for the mapping.
    """
    store = Store.at(spark, output_dir)
    spec = find_mapping(spark, mapping)
    start_ingest(topic or get_topic(data_dir, spec), spec, store).awaitTermination()
    return (
        store.index(spec).read().selectExpr("doc_id", *spec.columns, *METADATA_COLUMNS)
    )


def ingest_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The customers index, typed down to addresses, preferences and purchases."""
    return ingest_stream(spark, data_dir, output_dir, "customers")


def ingest_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The employees index, typed down to permissions, skills and projects."""
    return ingest_stream(spark, data_dir, output_dir, "employees")


def ingest_flowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The flowers index, whose ids come from ``flowerId`` so that flowers of one name stay apart."""
    return ingest_stream(spark, data_dir, output_dir, "flowers")


def ingest_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The inventory index, with each product's tags and audit object."""
    return ingest_stream(spark, data_dir, output_dir, "inventory")


def ingest_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The orders index: every order's latest state with its items and shipping address."""
    return ingest_stream(spark, data_dir, output_dir, "orders")


def ingest_singers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The singers index, with albums and their songs as lists within lists."""
    return ingest_stream(spark, data_dir, output_dir, "singers")


def ingest_with_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mapping: str = "census",
    mapping_dir: str = EXAMPLE_MAPPINGS,
    topic: Topic | None = None,
) -> DataFrame:
    """Stream a topic, by default that of the countries, into the index that a mapping and its settings file describe.

    Returns the current documents with the fields that the settings allow.
    """
    store, (spec, settings) = Store.at(spark, output_dir), load_job_config(
        spark, mapping, mapping_dir
    )
    start_ingest(
        topic or get_topic(data_dir, COUNTRIES),
        spec,
        store,
        batch_size=settings.batch_size,
    ).awaitTermination()
    index = store.index(spec)
    allowed = (
        identifier(field.column)
        for field in index.spec.fields
        if field.name in index.spec.allowed_keys
    )
    return index.read().select("doc_id", *allowed, *METADATA_COLUMNS)


def ingest_stream_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """A recovery drill: crash the country ingest half-way through the topic, restart it, and return the index.

    ``deliveries`` counts each id's storable rows, so a lost or doubled micro-batch would show.
    """

    def crash(run: Run) -> None:
        raise PlannedStop(run.name)

    store = Store.at(spark, output_dir)
    first_half, whole = replay(
        get_topic(data_dir, COUNTRIES).read(spark), store, portions=2
    )
    try:
        start_ingest(first_half, COUNTRIES, store, after_write=crash).awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    start_ingest(whole, COUNTRIES, store).awaitTermination()
    documents = store.index(COUNTRIES).read()
    return documents.select(
        "doc_id", *COUNTRIES.columns, "partition_id", "msg_offset", "deliveries"
    )


def route_topics_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all seven topics in one query, and list the message behind every current document."""
    store = Store.at(spark, output_dir)
    start_routing(
        {spec: get_topic(data_dir, spec) for spec in INDICES}, store
    ).awaitTermination()
    columns = ("doc_id", "source_topic", "partition_id", "msg_offset", "msg_ts")
    documents = union_across_indices(
        spark, lambda spec: store.index(spec).read().selectExpr(*columns)
    )
    return documents.select("index_name", *columns)


def read_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the country topic unchanged in a raw table, and report what each partition delivered."""
    store = Store.at(spark, output_dir)
    stream = get_topic(data_dir, COUNTRIES).stream(spark)
    start_appending(stream, store, "raw_messages").awaitTermination()
    return summarize_deliveries(read_appended(stream, store, "raw_messages"))


def drop_redeliveries_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each order message to a log exactly once, however late its repeats come."""
    store = Store.at(spark, output_dir)
    start_deduplicated_logging(get_topic(data_dir, ORDERS), store).awaitTermination()
    return (
        get_message_log(store)
        .read()
        .selectExpr(
            "partition_id",
            "msg_offset",
            "topic",
            "msg_ts",
            "msg_key",
            "length(payload) AS payload_bytes",
        )
    )


def hourly_counts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the four message counters per topic and UTC hour. A late row still counts in its own hour."""
    verdicts = validate(get_topic(data_dir, COUNTRIES).stream(spark), COUNTRIES)
    key = ("topic", "hour_start")
    counts = count_outcomes(
        with_columns(verdicts, hour_start=utc_hour("msg_ts")), *key
    ).drop("unstorable")
    query, table = start_updating(
        counts, Store.at(spark, output_dir), "hourly_counts", key
    )
    query.awaitTermination()
    return table.read()


def standing_search_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    populations: tuple[int, int] = POPULATION_RANGE,
) -> DataFrame:
    """Keep the answer to a population search current, withdrawing countries that an update moves out of range."""
    versions = get_storable_versions(
        get_topic(data_dir, COUNTRIES).stream(spark), COUNTRIES
    )
    matches = get_standing_query_matches(
        versions, DocumentFields(COUNTRIES.fields).in_range("population", *populations)
    )
    query, table = start_updating(
        matches, Store.at(spark, output_dir), "standing_search", ["doc_id"]
    )
    query.awaitTermination()
    return table.read().select("doc_id", *COUNTRIES.columns, "state", "first_match_ts")
