"""Batch jobs that load recorded topics into indices."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from millrace.catalog import COUNTRIES, INDICES, LIST_FIELDS
from millrace.concurrency import map_concurrently
from millrace.functions.quoting import literal
from millrace.ingestion import (
    backfill,
    ingest_from_checkpoint,
    ingest_with_schema_inference,
    ingest_new,
)
from millrace.mapping import IndexSpec, MappingError
from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.offsets import get_committed_offsets
from millrace.operators.validation import validate_ids
from millrace.plans.inputs import (
    DEFAULT_PROCESSED_TIME,
    METADATA_COLUMNS,
    union_across_indices,
    read_messages,
    get_topic,
)
from millrace.runs import Run
from millrace.sinks.store import Store
from millrace.sources.tables import read_table
from millrace.sources.topics import MESSAGE_COLUMNS

log = logging.getLogger(__name__)

_LOAD_COUNTS = ("received", "invalid_json", "invalid_schema", "unstorable")


def ingest_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
) -> DataFrame:
    """Rebuild the countries index from the topic's full history, with deterministic batch metadata."""
    store = Store.at(spark, output_dir)
    index = store.index(COUNTRIES)
    messages = get_topic(data_dir, COUNTRIES).read(spark)
    backfill(
        messages, index, store, Run.rebuilding("backfill", messages, processed_time)
    )
    return index.read().selectExpr(
        "doc_id",
        *COUNTRIES.columns,
        *METADATA_COLUMNS,
        "partition_id",
        "bigint(substring_index(batch_id, ':', -1)) AS batch_first_offset",
    )


def upsert_into(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
) -> DataFrame:
    """Upsert the country topic into a copy of the existing index and report the action taken for each id."""
    store = Store.at(spark, output_dir)
    index = store.index(COUNTRIES)
    existing = read_table(spark, data_dir, "country_index")
    ingest_new(
        get_topic(data_dir, COUNTRIES).read(spark),
        index,
        store,
        processed_time,
        base=existing,
    )
    merged = index.read().join(
        existing.selectExpr("doc_id", "true AS existed"), "doc_id", "left"
    )
    action_expr = "CASE WHEN msg_offset IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'inserted' END"
    return merged.selectExpr(
        "doc_id", *COUNTRIES.columns, *METADATA_COLUMNS, f"{action_expr} AS action"
    )


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
    group: str = "indexer",
) -> DataFrame:
    """Resume from a stopped consumer group's committed offsets and update a copy of its index."""
    store = Store.at(spark, output_dir)
    index = store.index(COUNTRIES)
    commits = read_table(spark, data_dir, "offset_commits").where(
        f"group_name = {literal(group)}"
    )
    existing = read_table(spark, data_dir, "country_index")
    messages = get_topic(data_dir, COUNTRIES).read(spark)
    ingest_from_checkpoint(
        messages,
        index,
        store,
        processed_time,
        start=get_committed_offsets(commits),
        base=existing,
    )
    return index.read().select(
        "doc_id", *COUNTRIES.columns, "partition_id", "msg_offset"
    )


def ingest_by_mapping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
) -> DataFrame:
    """Run one load for each row of ``index_mappings`` and report its counts.

    An invalid mapping is rejected before any output is created for it and does not block the other loads.
    """
    store = Store.at(spark, output_dir)
    messages = _read_all_topics(spark, data_dir)
    configs = read_table(spark, data_dir, "index_mappings")

    def run_load(job: tuple[Row, IndexSpec]) -> DataFrame:
        config, spec = job
        index = store.index(spec)
        ingest_new(
            messages.where(f"topic = {literal(config.topic)}"),
            index,
            store,
            processed_time,
        )
        counts = (
            store.counters.read()
            .where(f"index_name = {literal(spec.name)}")
            .select(*_LOAD_COUNTS)
        )
        report = union_all([counts, index.read().selectExpr("count(*) AS documents")])
        return with_columns(report, mapping_type=literal(config.mapping_type))

    # Collect to the driver because each row is a job config that starts a separate load.
    reports = map_concurrently(spark, run_load, _get_usable_mappings(configs.collect()))
    zero_counts = dict.fromkeys(_LOAD_COUNTS, "0L")
    default_rows = with_columns(
        configs.select("mapping_type"), **zero_counts, documents="bigint(NULL)"
    )
    has_run = "count(documents) > 0"
    return aggregate(
        with_columns(
            union_all([default_rows, *reports]), index_name="lower(mapping_type)"
        ),
        "mapping_type",
        "index_name",
        outcome=f"if({has_run}, 'ok', 'bad_mapping')",
        **{
            name: f"if({has_run}, sum({name}), NULL)"
            for name in (*_LOAD_COUNTS, "documents")
        },
    )


def _get_usable_mappings(configs: list[Row]) -> list[tuple[Row, IndexSpec]]:
    """Return valid configs with their specs, suffixing index names that would collide after lowercasing."""
    valid_mappings, name_counts = [], Counter()
    for config in sorted(configs, key=lambda row: row.mapping_type):
        try:
            spec = IndexSpec.from_mapping(
                config.mapping_type,
                config.mapping_json,
                config.id_field,
                config.required_fields,
                LIST_FIELDS,
            )
        except MappingError as error:
            log.warning("The mapping %s is refused: %s", config.mapping_type, error)
            continue
        name_counts[spec.name] += 1
        valid_mappings.append(
            (
                config,
                (
                    spec
                    if name_counts[spec.name] == 1
                    else replace(spec, name=f"{spec.name}#{name_counts[spec.name]}")
                ),
            )
        )
    return valid_mappings


def ingest_with_inferred_mapping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_time: int = DEFAULT_PROCESSED_TIME,
) -> DataFrame:
    """Load all topics into indices with no declared fields, inferring the schema from accepted messages.

    Any JSON object with a valid id is a candidate. In message order, each accepted message sets the
    types of its new fields. A message that conflicts with an established type is rejected and sets
    no types. Returns each message's outcome and the field types it established.
    """
    columns = (
        *MESSAGE_COLUMNS,
        "message_text",
        "json",
        "doc_id",
        "status",
        "reason",
        "detail",
    )
    candidates = union_across_indices(
        spark,
        lambda spec: validate_ids(read_messages(spark, data_dir, spec), spec).select(
            *columns
        ),
    )
    run = Run.rebuilding("inferred", _read_all_topics(spark, data_dir), processed_time)
    return ingest_with_schema_inference(candidates, Store.at(spark, output_dir), run)


def _read_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(get_topic(data_dir, spec).read(spark) for spec in INDICES)
