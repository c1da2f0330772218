"""Readers for the Parquet tables in a data folder. Each is ``<name>.parquet``, a single file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.storage import escape_glob, is_file

# Explicit schemas avoid a schema inference job on every read.
SCHEMAS = {
    "country_index": """doc_id string, name string, capital string, population bigint,
        source_topic string, batch_id string, processed_time bigint""",
    "bulk_responses": """batch_id string, attempt int, index_name string, sent_at timestamp,
        request_bytes bigint, http_status int, took_ms bigint,
        entries array<struct<doc_id: string, status: int, error_type: string, reason: string>>""",
    "offset_commits": """commit_id bigint, group_name string, partition_id bigint,
        next_offset bigint, committed_at timestamp""",
    "saved_searches": """search_id bigint, min_population bigint, max_population bigint,
        sort_field string, sort_order string, page_size int""",
    "index_mappings": """mapping_type string, topic string, id_field string,
        required_fields array<string>, mapping_json string""",
}

# Limit each micro-batch to about one full-sized task per core when processing a backlog.
TRIGGER_BYTES_PER_CORE = 128 * 1024 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(get_table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, get_table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet file or an append-only folder as a stream."""
    # By default the file source skips files over a week older than the newest. Raise the limit to include late files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    if not is_file(spark, path):
        return reader.parquet(escape_glob(path))
    # The file source only accepts a single file through a glob pattern.
    folder, slash, name = escape_glob(path).rpartition("/")
    return reader.parquet(f"{folder}{slash}{{{name}}}")
