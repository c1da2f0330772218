"""Live and recorded topic sources. Both return the same schema for streaming and batch reads.

A *message* is identified by ``(partition_id, msg_offset)``. Delivery is at least once, so a message
may appear as multiple rows that are exact duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import stream_parquet
from millrace.storage import escape_glob

MESSAGE_SCHEMA = """msg_offset bigint, partition_id bigint, topic string,
    msg_ts timestamp, msg_key string, payload binary"""
MESSAGE_COLUMNS = tuple(column.split()[0] for column in MESSAGE_SCHEMA.split(","))

# Limit each micro-batch to about one full-sized task per core when processing a backlog.
TRIGGER_MESSAGES_PER_CORE = 500_000

KAFKA_FORMAT = "kafka"


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message."""


@dataclass(frozen=True)
class RecordedTopic:
    """A topic stored as a Parquet file or an append-only folder of Parquet files."""

    path: str
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(escape_glob(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.max_files_per_trigger
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to Spark's Kafka source and take precedence over the defaults here.
    """

    name: str
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return _to_messages(
            spark.read.format(KAFKA_FORMAT).options(**self._options(spark)).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        rate_limit = {
            "maxOffsetsPerTrigger": str(
                TRIGGER_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
            )
        }
        return _to_messages(
            spark.readStream.format(KAFKA_FORMAT)
            .options(**rate_limit | self._options(spark))
            .load()
        )

    def _options(self, spark: SparkSession) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "kafka.isolation.level": "read_committed",
            # Split hot partitions into multiple offset ranges.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }


def _to_messages(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "offset AS msg_offset",
        "bigint(partition) AS partition_id",
        "topic",
        "timestamp AS msg_ts",
        "make_valid_utf8(string(key)) AS msg_key",
        "value AS payload",
    )
