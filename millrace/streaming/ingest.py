"""The main streaming job: validate topic messages and write them to their indices."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.catalog import find_mapping
from millrace.concurrency import map_concurrently
from millrace.functions.quoting import literal
from millrace.ingestion import ingest
from millrace.mapping import IndexSpec
from millrace.operators.batching import BATCH_SIZE
from millrace.operators.frames import cached, materialize, with_columns, union_all
from millrace.runs import Run, now_ms
from millrace.sinks.index import Index
from millrace.sinks.store import Store
from millrace.sources.topics import Topic
from millrace.streaming.runner import start_micro_batches


def start_ingest(
    topic: Topic,
    mapping: str | IndexSpec | Index,
    store: Store,
    interval: str | None = None,
    batch_size: int = BATCH_SIZE,
    after_write: Callable[[Run], None] | None = None,
) -> StreamingQuery:
    """Stream a topic into the store's index for ``mapping``, which may be the name of a built-in mapping.

    The index is created if needed. Rejected messages are quarantined, and all messages are
    counted. The query is stateless: each micro-batch appends one layer to each table, and
    every tenth compacts earlier layers to keep reads fast.
    Pass an :class:`Index` to resume from the same checkpoint into that index, e.g. after compaction.
    ``after_write`` is called after the tables are written, before progress is committed.
    """
    if isinstance(mapping, str):
        mapping = find_mapping(store.spark, mapping)
    index = mapping if isinstance(mapping, Index) else store.index(mapping)

    def ingest_batch(messages: DataFrame, batch_name: str) -> None:
        run = Run(batch_name, now_ms(), batch_size)
        ingest(messages, index, store, run)
        if after_write:
            after_write(run)

    checkpoint = store.checkpoint(f"ingest-{index.spec.name}")
    return start_micro_batches(
        topic.stream(store.spark), checkpoint, ingest_batch, interval
    )


def start_routing(
    routes: Mapping[IndexSpec, Topic],
    store: Store,
    interval: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> StreamingQuery:
    """Ingest multiple topics into their respective indices using a single query and checkpoint."""
    indices = map_concurrently(store.spark, store.index, routes)
    # Checkpoints identify sources by position, so sort them to be independent of the caller's ordering.
    sorted_routes = sorted(routes.items(), key=lambda route: route[0].name)
    stream = union_all(
        with_columns(topic.stream(store.spark), route=literal(spec.name))
        for spec, topic in sorted_routes
    )

    def ingest_batch(messages: DataFrame, batch_name: str) -> None:
        run = Run(batch_name, now_ms(), batch_size)

        def ingest_route(index: Index) -> None:
            ingest(
                messages.where(f"route = {literal(index.spec.name)}"), index, store, run
            )

        # Cache the micro-batch to avoid rereading the sources for each route.
        with cached(messages):
            materialize(messages)
            map_concurrently(messages.sparkSession, ingest_route, indices)

    return start_micro_batches(
        stream, store.checkpoint("routing"), ingest_batch, interval
    )
