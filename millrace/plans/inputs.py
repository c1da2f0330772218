"""Helpers for locating and reading the topics of the built-in indices in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import INDICES, MESSAGE_TABLES
from millrace.concurrency import map_concurrently
from millrace.functions.quoting import literal
from millrace.mapping import IndexSpec
from millrace.operators.frames import with_columns, ensure_parallelism, union_all
from millrace.operators.versions import get_current_documents
from millrace.sources.tables import get_table_path
from millrace.sources.topics import RecordedTopic

# Default processing time for batch jobs, in epoch milliseconds: 2025-03-10T00:00:00Z.
DEFAULT_PROCESSED_TIME = 1_741_564_800_000

METADATA_COLUMNS = ("source_topic", "batch_id", "processed_time")


def get_topic(data_dir: str, spec: IndexSpec) -> RecordedTopic:
    return RecordedTopic(get_table_path(data_dir, MESSAGE_TABLES[spec.name]))


def read_messages(spark: SparkSession, data_dir: str, spec: IndexSpec) -> DataFrame:
    """Read the index's topic as a batch DataFrame, with enough partitions to parse on all cores."""
    return ensure_parallelism(get_topic(data_dir, spec).read(spark))


def read_current_documents(
    spark: SparkSession, data_dir: str, spec: IndexSpec, *columns: str
) -> DataFrame:
    """Read the latest version of each document from the index's topic, with the given ``columns`` (all by default)."""
    return get_current_documents(
        read_messages(spark, data_dir, spec), spec, columns or None
    )


def union_across_indices(
    spark: SparkSession,
    build_fn: Callable[[IndexSpec], DataFrame],
    specs: Sequence[IndexSpec] = INDICES,
) -> DataFrame:
    """Call ``build_fn`` for each index and union the results, adding an ``index_name`` column."""
    return union_all(
        map_concurrently(
            spark,
            lambda spec: with_columns(build_fn(spec), index_name=literal(spec.name)),
            specs,
        )
    )
