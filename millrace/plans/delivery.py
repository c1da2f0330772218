"""Jobs that send documents to a bulk endpoint or analyze the delivery log."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millrace import storage
from millrace.catalog import COUNTRIES
from millrace.functions.quoting import constant, literal, named_struct
from millrace.operators import delivery_log
from millrace.operators.batching import collect_batches
from millrace.operators.documents import normalize
from millrace.operators.frames import get_shuffle_partitions
from millrace.operators.latency import LatencyModel, get_timed_attempts
from millrace.operators.validation import filter_storable, keep_valid
from millrace.plans.inputs import (
    DEFAULT_PROCESSED_TIME,
    read_current_documents,
    read_messages,
    get_topic,
)
from millrace.runs import Run
from millrace.sinks.bulk import (
    DeliveryFailed,
    RetryPolicy,
    build_requests,
    record_receipts,
    send_requests,
)
from millrace.sinks.endpoints import Endpoint, FolderEndpoint, FaultInjectingEndpoint
from millrace.sinks.store import Store
from millrace.sources.replay import replay
from millrace.sources.tables import read_table, stream_table
from millrace.sources.topics import Topic
from millrace.streaming.buffers import FlushTrigger
from millrace.streaming.counters import LiveCounters, CounterSnapshot
from millrace.streaming.delivery import Delivery
from millrace.streaming.runner import start_updating

log = logging.getLogger(__name__)

LATENCY_TRAINING_END = datetime(2025, 3, 8, tzinfo=timezone.utc)


def bulk_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
) -> DataFrame:
    """Build a bulk request for every five storable country messages, and write the bodies as newline-delimited JSON."""
    store = Store.at(spark, output_dir)
    storable_df = filter_storable(read_messages(spark, data_dir, COUNTRIES), COUNTRIES)
    requests_df = _build_country_requests(
        storable_df, Run("bulk", processed_time)
    ).selectExpr(
        "partition_id",
        "batch_first_offset AS first_offset",
        "array_max(items.msg_offset) AS last_offset",
        "items.doc_id AS doc_ids",
        "batch_id",
        "body",
    )
    requests_df = store.save("bulk_requests", requests_df)
    # Strip each body's trailing newline because the text writer appends its own.
    requests_df.selectExpr("rtrim('\\n', body)").write.text(store.path("bulk_bodies"))
    return requests_df


def write_bulk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Send the valid country messages in batches of five with retries, and return one receipt per message.

    Without an ``endpoint``, this is a dry run against a fault-injecting endpoint with no retry delay.
    Permanently failed batches are logged and recorded in the receipts.
    """
    store = Store.at(spark, output_dir)
    retry_policy = RetryPolicy() if endpoint else RetryPolicy(delay_ms=0)
    endpoint = endpoint or FaultInjectingEndpoint(
        _create_recording_endpoint(store), long_fields=["population"]
    )
    endpoint.create_index(COUNTRIES)
    valid_df = keep_valid(read_messages(spark, data_dir, COUNTRIES), COUNTRIES)
    run = Run("bulk", processed_time)
    sent_df = send_requests(
        _build_country_requests(valid_df, run), endpoint, retry_policy
    )
    try:
        receipts_df = record_receipts(
            sent_df, store, COUNTRIES.name, run.label(COUNTRIES)
        )
    except DeliveryFailed as exc:
        log.error("Delivery failed: %s. The receipts are in %s.", exc, store.root)
        receipts_df = exc.receipts
    outcome_cols = ("attempts", "batch_ok", "error")
    return receipts_df.select(
        "partition_id", "msg_offset", "doc_id", "batch_first_offset", *outcome_cols
    )


def ingest_to_bulk_endpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Stream a country topic to a bulk endpoint (a ``FolderEndpoint`` by default) and return the receipts."""
    store = Store.at(spark, output_dir)
    job = Delivery(
        topic or get_topic(data_dir, COUNTRIES),
        COUNTRIES,
        endpoint or _create_recording_endpoint(store),
        store,
    )
    job.start().awaitTermination()
    return job.receipts().selectExpr(
        "partition_id",
        "msg_offset",
        "index_name",
        "doc_id",
        "doc.*",
        "topic AS source_topic",
        "batch_id",
    )


def ingest_with_timed_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    endpoint: FolderEndpoint | None = None,
    trigger: FlushTrigger = FlushTrigger(),
) -> DataFrame:
    """Stream to an endpoint, flushing by count or timeout, and return receipts that flag the currently stored versions."""
    store = Store.at(spark, output_dir)
    endpoint = endpoint or _create_recording_endpoint(store)
    job = Delivery(
        topic or _get_micro_batched_topic(data_dir, store),
        COUNTRIES,
        endpoint,
        store,
        trigger,
    )
    job.start_timed().stop_when_flushed()

    join_keys = ["partition_id", "msg_offset"]
    documents_df = endpoint.documents(spark).where(
        f"index_name = {literal(COUNTRIES.name)}"
    )
    stored_df = documents_df.selectExpr(*join_keys, "true AS held")
    return (
        job.receipts()
        .join(stored_df, join_keys, "left")
        .selectExpr(
            *join_keys,
            "doc_id",
            "doc.*",
            "arrived_ms",
            "flushed_by",
            "batch_id",
            "processed_time",
            "held IS NOT NULL AS is_current",
        )
    )


def live_counters_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Stream every valid country row to an endpoint, and return the six final counters with their snapshot history.

    The default endpoint writes to a directory, rejects unstorable documents and is retried without delay.
    Permanently failed batches do not stop the stream; they are logged as an error when it finishes.
    """
    store, snapshots = Store.at(spark, output_dir), []
    counters = LiveCounters(store, COUNTRIES, snapshots.append)
    retry_policy = RetryPolicy() if endpoint else RetryPolicy(delay_ms=0)
    endpoint = endpoint or FaultInjectingEndpoint(
        _create_recording_endpoint(store), long_fields=["population"], longest_outage=0
    )
    topic = topic or _get_micro_batched_topic(data_dir, store)
    job = Delivery(
        topic,
        COUNTRIES,
        endpoint,
        store,
        retry=retry_policy,
        after_write=counters.update,
    )
    job.start_unchecked().awaitTermination()
    if not snapshots:
        counters.update()
    if failure_count := counters.latest.bulk_failures:
        log.error(
            "Delivery failed for %d documents. The receipts are in %s.",
            failure_count,
            store.root,
        )

    snapshot_exprs = (
        named_struct(dict(zip(CounterSnapshot._fields, map(constant, snapshot))))
        for snapshot in snapshots
    )
    snapshots_df = spark.sql(f"SELECT array({', '.join(snapshot_exprs)}) AS readings")
    return snapshots_df.selectExpr("inline(slice(readings, -1, 1))", "readings")


def bulk_item_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item rejected by the server, with its batch, attempt and reason."""
    return delivery_log.get_item_errors(read_table(spark, data_dir, "bulk_responses"))


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, failed and pending documents per index. One rejected item fails its whole batch."""
    return delivery_log.count_deliveries(read_table(spark, data_dir, "bulk_responses"))


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find server outages that exhausted the retries, with their duration and the documents lost."""
    return delivery_log.detect_outages(read_table(spark, data_dir, "bulk_responses"))


def delivery_status_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the delivery log and maintain a table with the current state of each batch."""
    states_df = delivery_log.get_batch_states(
        stream_table(spark, data_dir, "bulk_responses")
    )
    query, table = start_updating(
        states_df, Store.at(spark, output_dir), "delivery_status", ["batch_id"]
    )
    query.awaitTermination()
    return table.read()


def redrive_failed_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current version of each country whose last delivery failed to a redrive table."""
    attempts_df = read_table(spark, data_dir, "bulk_responses").where(
        f"index_name = {literal(COUNTRIES.name)}"
    )
    current_df = read_current_documents(spark, data_dir, COUNTRIES).select(
        "doc_id", *COUNTRIES.columns
    )
    redrive_df = delivery_log.get_failed_documents(attempts_df).join(
        current_df, "doc_id", "left"
    )
    return Store.at(spark, output_dir).save("redrive", redrive_df)


def bulk_latency_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = LATENCY_TRAINING_END,
) -> DataFrame:
    """Fit and save a request latency model on attempts before ``train_before``, then reload it to score the rest."""
    attempts_df = get_timed_attempts(read_table(spark, data_dir, "bulk_responses"))
    is_training = f"sent_at < {constant(train_before)}"
    model_path = Store.at(spark, output_dir).path("latency_model.json")
    LatencyModel.fit(attempts_df.where(is_training)).save(spark, model_path)
    return (
        LatencyModel.load(spark, model_path)
        .score(attempts_df.where(f"NOT {is_training}"))
        .drop("sent_at")
    )


def _build_country_requests(countries: DataFrame, run: Run) -> DataFrame:
    messages_df = normalize(countries).select(
        "partition_id", "msg_offset", "topic", "doc_id", "document"
    )
    batches_df = collect_batches(messages_df, tasks=get_shuffle_partitions(messages_df))
    return build_requests(run.stamp(batches_df, COUNTRIES), COUNTRIES.name)


def _get_micro_batched_topic(data_dir: str, store: Store, portions: int = 3) -> Topic:
    full_topic = replay(
        get_topic(data_dir, COUNTRIES).read(store.spark), store, portions
    )[-1]
    return full_topic.in_micro_batches(store.spark, portions)


def _create_recording_endpoint(store: Store) -> FolderEndpoint:
    return FolderEndpoint(storage.to_uri(store.spark, store.path("endpoint")))
