"""Helpers for starting streaming queries that restart without losing or duplicating micro-batches."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace import storage
from millrace.operators.frames import materialize
from millrace.sinks.layers import LayeredTable, format_layer_name
from millrace.sinks.store import Store

# Late rows must be counted, so no watermark bounds the state. Store it on disk unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def start_micro_batches(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(df, batch_name)`` for each micro-batch. Progress is committed only after it returns.

    Batch names increase monotonically, and a replay reuses the same name. Epochs reset with each
    new checkpoint, so names are prefixed with a stream id stored in the checkpoint. This prevents
    a new stream from colliding with the layers already in a table.
    """
    new_id = f"{time.time_ns() // 1_000_000:013d}{uuid.uuid4().hex[:6]}"
    stream_id = storage.write_text_if_absent(
        stream.sparkSession, f"{checkpoint}/stream-id", new_id
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch_id: handler(df, format_layer_name(stream_id, epoch_id))
    )
    return _start(
        stream.sparkSession, writer.outputMode(output_mode), checkpoint, interval
    )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger without adding rows. Spark otherwise skips triggers with no input."""
    heartbeats = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream.unionByName(
        heartbeats.where("value < 0").select(), allowMissingColumns=True
    )


def start_appending(
    stream: DataFrame, store: Store, table_name: str, interval: str | None = None
) -> StreamingQuery:
    """Append every row exactly once to the store's Parquet table ``table_name``."""
    writer = stream.writeStream.format("parquet").option("path", store.path(table_name))
    return _start(store.spark, writer, store.checkpoint(table_name), interval)


def read_appended(stream: DataFrame, store: Store, table_name: str) -> DataFrame:
    """Read the rows that :func:`start_appending` has committed so far."""
    return store.spark.read.schema(stream.schema).parquet(store.path(table_name))


def start_updating(
    aggregated_df: DataFrame,
    store: Store,
    table_name: str,
    key_columns: Sequence[str],
    interval: str | None = None,
) -> tuple[StreamingQuery, LayeredTable]:
    """Upsert the changed rows of a streaming aggregation into the store's table ``table_name``.

    Reading the table returns the full aggregate, one row per key. Each layer holds one micro-batch's changes.
    """
    table = store.table(table_name, aggregated_df.schema, key_columns)

    def upsert_batch(updates_df: DataFrame, batch_name: str) -> None:
        if not table.write(batch_name, updates_df):
            # The rows were written before a crash, but Spark must still evaluate them to commit its state.
            materialize(updates_df)

    return (
        start_micro_batches(
            aggregated_df,
            store.checkpoint(table_name),
            upsert_batch,
            interval,
            "update",
        ),
        table,
    )


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start the query with the state defaults set temporarily, since it copies the session config on startup."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = dict(STATE_DEFAULTS)
    if storage.is_single_machine(spark):
        # State partitions are never coalesced, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.option("checkpointLocation", checkpoint).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
