"""Batch ingestion of messages into an index. The streaming jobs run the same steps for each micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from millrace.concurrency import alongside, map_concurrently
from millrace.functions.quoting import literal
from millrace.mapping import IndexSpec
from millrace.operators.batching import (
    batch_by_count,
    batch_by_offset,
    with_batch_metadata,
)
from millrace.operators.documents import normalize
from millrace.operators.frames import (
    aggregate,
    cached,
    with_columns,
    ensure_parallelism,
    union_all,
)
from millrace.operators.inference import infer_mapping
from millrace.operators.offsets import filter_unconsumed
from millrace.operators.parsing import parse_messages
from millrace.operators.validation import IS_VALID, classify, count_outcomes
from millrace.operators.versions import MESSAGE_ORDER, RECENCY, latest_per_id
from millrace.runs import Run, iter_pending_loads
from millrace.sinks.index import Index, to_index_rows
from millrace.sinks.store import Store
from millrace.sources.topics import MESSAGE_COLUMNS

OFFSETS_SCHEMA = "partition_id bigint, next_offset bigint"


@contextmanager
def screened(
    messages: DataFrame, spec: IndexSpec, store: Store, run: Run, **kept: str
) -> Iterator[DataFrame]:
    """Validate ``messages`` once, quarantine rejected rows, write outcome counts and yield the classified rows.

    The result is cached until the context exits. To limit the cache size, rejected rows hold only the raw
    message and accepted rows only the typed ``doc``. ``kept`` maps extra column names to SQL expressions.
    """
    columns = {
        "index_name": literal(spec.name),
        **{
            name: name
            for name in (
                "topic",
                *MESSAGE_ORDER,
                "status",
                "reason",
                "detail",
                "doc_id",
            )
        },
        **{
            name: f"if(reason IS NULL, NULL, {name})"
            for name in ("msg_key", "payload", "mapping_errors")
        },
        "doc": "if(reason IS NULL, doc, NULL)",
        **kept,
    }
    classified = classify(ensure_parallelism(messages), spec).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    with cached(classified):
        layer = run.label(spec)
        store.quarantine.write(
            layer, classified.where("reason IS NOT NULL"), version=run.version
        )
        counts = count_outcomes(
            classified,
            "index_name",
            "partition_id",
            next_offset="try_add(max(msg_offset), 1)",
        )
        with alongside(
            messages.sparkSession,
            lambda: store.counters.write(layer, counts, version=run.version),
        ):
            yield classified


def ingest(
    messages: DataFrame,
    index: Index,
    store: Store,
    run: Run,
    base: DataFrame | None = None,
) -> None:
    """Upsert the accepted messages, on top of ``base`` if given, with a single shuffle by document id."""
    with screened(messages, index.spec, store, run) as classified:
        index.upsert(
            run.name, run.documents(classified, index.spec), base, version=run.version
        )


def ingest_new(
    messages: DataFrame,
    index: Index,
    store: Store,
    processed_time: int,
    base: DataFrame | None = None,
) -> None:
    """Given a full topic, :func:`ingest` the rows not yet ingested. Only the first load includes ``base``."""
    for run, new_messages in iter_pending_loads(
        messages, store, index.spec.name, processed_time
    ):
        ingest(new_messages, index, store, run, base if run.is_first_load else None)


def backfill(messages: DataFrame, index: Index, store: Store, run: Run) -> None:
    """Like :func:`ingest`, but assign full batches as if each partition were read from the beginning.

    Batches are computed from partition ids and offsets alone, then joined to the latest documents, so
    superseded versions are shuffled no more than in a regular load.
    """
    join_keys = ["partition_id", "msg_offset"]
    with screened(messages, index.spec, store, run) as classified:
        batches = batch_by_count(
            classified.where(IS_VALID).select(*join_keys), run.batch_size
        )
        batch_metadata = run.stamp(batches, index.spec).select(
            *join_keys, "batch_id", "processed_time"
        )
        latest = latest_per_id(
            to_index_rows(classified.where("reason IS NULL")), deliveries="count(*)"
        )
        index.load(run.name, latest.join(batch_metadata, join_keys), run.version)


def ingest_with_schema_inference(
    candidates: DataFrame, store: Store, run: Run
) -> DataFrame:
    """Load messages with resolved ids into indices whose field types are inferred from accepted messages.

    Writes the latest documents as JSON text to ``inferred_indices``, the types to
    ``inferred_mappings``, and rejected rows to the quarantine. Returns one row per message with its
    ``outcome`` ('stored', 'replaced' or 'refused'), any rejection reason, and the ``fixed_types`` it determined.
    """
    fields, classified = infer_mapping(candidates)
    accepted = classified.where("reason IS NULL").select(
        "index_name", "doc_id", "topic", "payload", *MESSAGE_ORDER
    )
    latest = batch_by_offset(
        latest_per_id(accepted, key=("index_name", "doc_id")), run.batch_size
    )
    documents = normalize(
        parse_messages(with_batch_metadata(latest, run.name, run.processed_time))
    ).selectExpr(
        "index_name",
        "doc_id",
        "document",
        "topic AS source_topic",
        "concat(index_name, '-', batch_id) AS batch_id",
        "processed_time",
        *MESSAGE_ORDER,
    )
    indices_table = store.table("inferred_indices", documents.schema)
    writes = {
        indices_table: documents,
        store.table("inferred_mappings", fields.schema): fields,
        store.quarantine: classified.where("reason IS NOT NULL"),
    }
    map_concurrently(
        store.spark,
        lambda table: table.write(run.name, writes[table], version=run.version),
        writes,
    )

    message_keys = ("index_name", "partition_id", "msg_offset", "msg_ts")
    report_parts = [
        classified.select(*message_keys, "doc_id", "reason", "detail"),
        indices_table.read(run.name).selectExpr(*message_keys, "true AS is_current"),
        fields.selectExpr(*message_keys, "struct(field_path, field_type) AS fixed"),
    ]
    return aggregate(
        union_all(report_parts),
        *message_keys,
        doc_id="max(doc_id)",
        outcome="CASE WHEN count(reason) > 0 THEN 'refused' WHEN bool_or(is_current) THEN 'stored' ELSE 'replaced' END",
        reason="max(reason)",
        detail="max(detail)",
        fixed_types="sort_array(collect_list(fixed))",
    )


def ingest_from_checkpoint(
    messages: DataFrame,
    index: Index,
    store: Store,
    processed_time: int,
    start: DataFrame,
    base: DataFrame | None = None,
) -> None:
    """Ingest messages from the last checkpointed offsets, then checkpoint the new offsets.

    The first call reads from ``start`` (``partition_id``, ``next_offset``) and includes the documents
    in ``base``. If the job fails before the offsets are saved, those messages are read again.
    """
    checkpoint_table = store.index_table("positions", index.spec.name, OFFSETS_SCHEMA)
    checkpoints = checkpoint_table.layers()
    if checkpoints:
        start, base = checkpoint_table.read(max(checkpoints)), None
    run = Run(
        f"catch-up-{len(checkpoints):010d}-{uuid.uuid4().hex[:8]}", processed_time
    )
    ingest(filter_unconsumed(messages, start), index, store, run, base)
    counts = store.counters.read(run.label(index.spec))
    offsets = union_all(
        df.select("partition_id", "next_offset") for df in (start, counts)
    )
    checkpoint_table.write(
        run.name, aggregate(offsets, "partition_id", next_offset="max(next_offset)")
    )


def reprocess_quarantined(
    old_index: Index, new_index: Index, store: Store, run: Run
) -> DataFrame:
    """Reindex ``old_index`` into ``new_index``, recovering quarantined messages that the new mapping accepts.

    A recovered message never replaces a newer document, and messages that still fail are
    quarantined under the new index. Writes and returns a report with one row per id: its latest recovered
    document, the ``recovered`` count, and the ``action`` ('inserted', 'replaced' or 'superseded').
    """
    existing = old_index.read()
    quarantined = (
        store.quarantine.read()
        .where(f"index_name = {literal(old_index.spec.name)}")
        .select(*MESSAGE_COLUMNS)
    )
    with screened(quarantined, new_index.spec, store, run) as classified:
        recovered = (
            classified.where("reason IS NULL")
            .select("doc_id", "doc", *MESSAGE_ORDER)
            .distinct()
        )
        joined = latest_per_id(recovered, recovered="count(*)").join(
            existing.selectExpr("doc_id", f"{RECENCY} AS stored_at"), "doc_id", "left"
        )
        action = f"""CASE WHEN stored_at IS NULL THEN 'inserted'
            WHEN {RECENCY} > stored_at THEN 'replaced' ELSE 'superseded' END"""
        report = with_columns(joined, action=action).select(
            "doc_id", "doc", "recovered", "action"
        )
        report_table = store.index_table(
            "recoveries", new_index.spec.name, report.schema
        )
        with alongside(
            store.spark,
            lambda: report_table.write(run.name, report, version=run.version),
        ):
            new_index.upsert(
                run.name,
                run.documents(classified, new_index.spec),
                base=existing,
                version=run.version,
            )
    return report_table.read(run.name)
