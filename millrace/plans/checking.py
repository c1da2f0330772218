"""Standalone jobs for each ingestion step: decoding, parsing, validation, id assignment and metadata enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import COUNTRIES, FLOWERS
from millrace.functions import tokens
from millrace.ingestion import screened
from millrace.operators import documents, parsing, validation
from millrace.operators.batching import collect_batches
from millrace.operators.frames import with_columns_no_pushdown
from millrace.plans.inputs import (
    DEFAULT_PROCESSED_TIME,
    union_across_indices,
    read_messages,
    get_topic,
)
from millrace.runs import Run
from millrace.sinks.store import Store
from millrace.sources.topics import MESSAGE_SCHEMA

_MESSAGE_KEY = ("partition_id", "msg_offset")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each country payload to text, reporting its byte count and whether it is valid UTF-8."""
    return parsing.decode(get_topic(data_dir, COUNTRIES).read(spark)).selectExpr(
        *_MESSAGE_KEY,
        "message_text",
        "is_valid_utf8(string(payload)) AS well_formed",
        "length(payload) AS byte_count",
    )


def parse_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each country payload as a JSON object, another JSON value or malformed JSON."""
    parsed_df = parsing.with_parse_outcome(
        parsing.parse_messages(read_messages(spark, data_dir, COUNTRIES), COUNTRIES)
    )
    return parsed_df.selectExpr(
        *_MESSAGE_KEY, "outcome", "root_type", "array_size(map_keys(json)) AS key_count"
    )


def check_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in any topic with top-level keys outside their index's allow-list, and list those keys."""
    unknown_fields_df = union_across_indices(
        spark,
        lambda spec: validation.find_unknown_fields(
            read_messages(spark, data_dir, spec), spec
        ),
    )
    return unknown_fields_df.selectExpr(
        "index_name",
        *_MESSAGE_KEY,
        "array_join(unknown_keys, ', ') AS unknown_fields",
        "size(unknown_keys) AS unknown_count",
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first failing required field and its actual type for country objects with no unknown keys."""
    checked_df = validation.check_requirements(
        read_messages(spark, data_dir, COUNTRIES), COUNTRIES
    )
    return checked_df.selectExpr(
        *_MESSAGE_KEY, "failed_field IS NULL AS passed", "failed_field", "found_type"
    )


def keep_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and document id of each valid country row, including duplicates."""
    valid_df = validation.keep_valid(
        read_messages(spark, data_dir, COUNTRIES), COUNTRIES
    )
    return valid_df.select(*_MESSAGE_KEY, "msg_ts", "doc_id", "message_text")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of received, processed, invalid JSON and invalid schema counts for the country topic."""
    validated_df = validation.validate(
        read_messages(spark, data_dir, COUNTRIES), COUNTRIES
    )
    return validation.count_outcomes(validated_df).drop("unstorable")


def rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the country topic into quarantine and clean tables, and return the quarantined rows with their reasons."""
    store = Store.at(spark, output_dir)
    messages_df = get_topic(data_dir, COUNTRIES).read(spark)
    run = Run.rebuilding("split", messages_df, DEFAULT_PROCESSED_TIME)
    clean_table = store.table("clean_messages", MESSAGE_SCHEMA)
    with screened(
        messages_df, COUNTRIES, store, run, msg_key="msg_key", payload="payload"
    ) as validated_df:
        clean_table.write(
            run.name, validated_df.where("reason IS NULL"), version=run.version
        )
    return store.quarantine.read(run.label(COUNTRIES)).selectExpr(
        *_MESSAGE_KEY,
        "msg_ts",
        "status",
        "reason",
        "detail",
        f"{tokens.decode('payload')} AS raw_text",
    )


def normalize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid country row as compact JSON, preserving key order, and parse the values back from it."""
    normalized_df = documents.normalize(
        validation.keep_valid(read_messages(spark, data_dir, COUNTRIES), COUNTRIES)
    )
    reparsed_df = with_columns_no_pushdown(
        normalized_df,
        values=tokens.read(
            "document", "name string, capital string, population double"
        ),
    )
    return reparsed_df.selectExpr(
        *_MESSAGE_KEY, "document", "array_join(top_keys, ',') AS key_order", "values.*"
    )


def add_ingest_metadata(
    spark: SparkSession, data_dir: str, processed_time: int = DEFAULT_PROCESSED_TIME
) -> DataFrame:
    """Group non-empty flower objects into batches of five and add the topic, batch id and processing time to their JSON."""
    objects_df = parsing.parse_json_objects(
        read_messages(spark, data_dir, FLOWERS)
    ).where("size(json) > 0")
    batches_df = collect_batches(objects_df.select(*_MESSAGE_KEY, "topic", "payload"))
    enriched_df = (
        Run("stamp", processed_time)
        .stamp(batches_df, FLOWERS)
        .selectExpr("* EXCEPT (items)", "inline(items)")
    )
    return documents.stamp(parsing.parse_messages(enriched_df)).selectExpr(
        *_MESSAGE_KEY,
        "batch_first_offset",
        "topic AS source_topic",
        "batch_id",
        "processed_time",
        "top_keys",
        "document",
    )


def assign_document_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each non-empty country object an id: its lowercased name, falling back to its position in the topic."""
    objects_df = parsing.parse_json_objects(
        read_messages(spark, data_dir, COUNTRIES), COUNTRIES
    ).where("size(json) > 0")
    return documents.assign_ids(objects_df, COUNTRIES.id_field).selectExpr(
        *_MESSAGE_KEY,
        "id_value AS name",
        "if(id_value IS NULL, 'fallback', 'name') AS id_source",
        "lower(id_value) AS name_id",
        "doc_id",
    )
