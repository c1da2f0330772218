"""Monitoring and data quality jobs for topics, consumers and document ids."""

from __future__ import annotations

from collections.abc import Sequence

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
from millrace.functions.clock import utc_hour
from millrace.functions.quoting import literal
from millrace.operators import integrity, offsets, profiling
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.integrity import ForeignKey
from millrace.operators.validation import (
    classify,
    filter_storable,
    summarize_rejects,
    validate,
)
from millrace.operators.versions import (
    MESSAGE_ORDER,
    get_current_documents,
    find_out_of_order_versions,
    get_storable_versions,
)
from millrace.plans.inputs import (
    union_across_indices,
    read_current_documents,
    read_messages,
    get_topic,
)
from millrace.sources.tables import read_table

FOREIGN_KEYS = (
    ForeignKey(ORDERS, "customer_id", CUSTOMERS),
    ForeignKey(ORDERS, "items.product_id", INVENTORY),
    ForeignKey(CUSTOMERS, "purchase_history.order_id", ORDERS),
    ForeignKey(EMPLOYEES, "manager_id", EMPLOYEES),
)


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate deliveries, offset gaps and out-of-order timestamps for each topic partition."""
    messages_df = union_across_indices(
        spark, lambda spec: get_topic(data_dir, spec).read(spark)
    )
    return offsets.audit_partition_offsets(
        messages_df, by=["index_name", "partition_id"]
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag in messages and bytes for each consumer group and partition of the country topic."""
    commits_df = read_table(spark, data_dir, "offset_commits")
    return offsets.consumer_lag(get_topic(data_dir, COUNTRIES).read(spark), commits_df)


def commit_delay(
    spark: SparkSession, data_dir: str, group: str = "indexer"
) -> DataFrame:
    """Report hourly freshness: the delay until ``group`` committed an offset past each country message."""
    commits_df = read_table(spark, data_dir, "offset_commits").where(
        f"group_name = {literal(group)}"
    )
    delays_df = offsets.with_commit_delay(
        get_topic(data_dir, COUNTRIES).read(spark), commits_df
    )
    return aggregate(
        with_columns(delays_df, hour_start=utc_hour("msg_ts")),
        "hour_start",
        messages="count(*)",
        uncovered="count_if(delay_ms IS NULL)",
        mean_delay_ms="avg(delay_ms)",
        max_delay_ms="max(delay_ms)",
    )


def reject_runs(spark: SparkSession, data_dir: str, min_length: int = 5) -> DataFrame:
    """Find offset ranges of consecutive invalid country messages."""
    return offsets.find_invalid_runs(
        validate(read_messages(spark, data_dir, COUNTRIES), COUNTRIES), min_length
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by topic and reason, to help prioritize producer fixes."""
    columns = (*MESSAGE_ORDER, "status", "reason", "detail")
    validated_df = union_across_indices(
        spark,
        lambda spec: classify(read_messages(spark, data_dir, spec), spec).select(
            *columns
        ),
    )
    return summarize_rejects(validated_df, "index_name")


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries that a consumer writing in offset order would overwrite with an older, late-arriving version."""
    return find_out_of_order_versions(
        get_storable_versions(
            read_messages(spark, data_dir, COUNTRIES), COUNTRIES, columns=()
        )
    )


def reconcile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the country index against its topic, reporting missing, stale and orphaned documents."""
    stored_df = read_table(spark, data_dir, "country_index")
    return integrity.diff_documents(
        read_current_documents(spark, data_dir, COUNTRIES), stored_df, COUNTRIES.columns
    ).selectExpr(
        "doc_id",
        "state",
        "differing_fields",
        "expected.population AS topic_population",
        "stored.population AS index_population",
    )


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flowers, products and singers whose ids would collide if derived from their names."""
    specs_with_name = (FLOWERS, INVENTORY, SINGERS)
    names_df = union_across_indices(
        spark,
        lambda spec: read_current_documents(spark, data_dir, spec, "name"),
        specs_with_name,
    )
    return integrity.find_name_collisions(names_df, by=["index_name"])


def split_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate countries whose names differ only in whitespace or Unicode normalization form."""
    return integrity.split_ids(
        get_current_documents(
            read_messages(spark, data_dir, COUNTRIES), COUNTRIES, columns=()
        )
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to customers, products, orders and managers that were never indexed."""
    specs = dict.fromkeys(
        spec
        for foreign_key in FOREIGN_KEYS
        for spec in (foreign_key.source, foreign_key.target)
    )
    return integrity.dangling_references(
        {spec: read_messages(spark, data_dir, spec) for spec in specs}, FOREIGN_KEYS
    )


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's daily and total distinct document counts, for sizing indices before a load."""
    ids_df = union_across_indices(
        spark,
        lambda spec: profiling.extract_doc_ids(
            read_messages(spark, data_dir, spec), spec
        ),
    )
    return profiling.estimate_distinct_ids_per_day(ids_df, by=["index_name"])


def payload_size_quantiles(
    spark: SparkSession, data_dir: str, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate message size quantiles per topic, for choosing batch sizes that keep requests within limits."""
    messages_df = union_across_indices(
        spark, lambda spec: get_topic(data_dir, spec).read(spark)
    )
    return profiling.estimate_size_quantiles(messages_df, per_mille, by=["index_name"])


def hot_document_ids(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find country ids that receive at least ``min_share`` of all writes and would overload a shard or task."""
    return profiling.find_hot_ids(
        filter_storable(read_messages(spark, data_dir, COUNTRIES), COUNTRIES), min_share
    )
