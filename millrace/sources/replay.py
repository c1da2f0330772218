"""Replay a recorded topic as a broker would deliver it: incrementally, with each partition in offset order."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from millrace import storage
from millrace.operators.frames import aggregate
from millrace.operators.joins import LookupTable
from millrace.runs import now_ms, iter_pending_loads
from millrace.sinks.store import Store
from millrace.sources.topics import MESSAGE_COLUMNS, MESSAGE_SCHEMA


@dataclass(frozen=True)
class ReplayedTopic:
    """A snapshot of a replayed topic, limited to the ``arrived`` portions (subfolders of ``folder``).

    Files within a portion are unordered, so by default the stream sets no per-trigger limit that could split a portion.
    """

    folder: str
    arrived: tuple[str, ...]
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            *map(storage.escape_glob, self._files(spark))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "maxFileAge": "36500d",
            "maxFilesPerTrigger": self.max_files_per_trigger,
        }
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            **{k: v for k, v in options.items() if v}
        )
        return reader.parquet(f"{storage.escape_glob(self.folder)}/{self._pattern}")

    def in_micro_batches(self, spark: SparkSession, num_batches: int) -> ReplayedTopic:
        """Return a copy that one query reads in about ``num_batches`` micro-batches, with no ordering guarantee."""
        return replace(
            self, max_files_per_trigger=math.ceil(len(self._files(spark)) / num_batches)
        )

    @property
    def _pattern(self) -> str:
        return f"{{{','.join(self.arrived)}}}"

    def _files(self, spark: SparkSession) -> list[str]:
        return storage.glob(spark, self.folder, f"{self._pattern}/*.parquet")


def replay(messages: DataFrame, store: Store, portions: int) -> list[ReplayedTopic]:
    """Split every partition into equal offset ranges and return a cumulative topic snapshot after each range.

    Rows are neither modified nor dropped. Rows previously replayed in this store are included in every
    snapshot, and only new rows are split.
    """
    table = store.table("replay", MESSAGE_SCHEMA)
    for run, df in iter_pending_loads(messages, store, "replay", now_ms()):
        bounds = aggregate(
            df,
            "partition_id",
            lowest="double(min(msg_offset))",
            highest="double(max(msg_offset))",
        )
        portion = f"least(int((msg_offset - lowest) / (highest - lowest + 1) * {portions}), {portions - 1}) AS portion"
        with_portion = (
            LookupTable(bounds, "partition_id")
            .attach(df)
            .selectExpr(*MESSAGE_COLUMNS, portion)
        )
        # Avoid a numbered layer: a stream would treat the compacted files as new messages.
        table.write(f"{run.name}-portions", with_portion, split_by=["portion"])

    *previous, latest = (
        "/".join(folder.split("/")[-2:]) for folder in table.layers().values()
    )
    patterns = [
        *(f"{layer}/portion=*" for layer in previous),
        *(f"{latest}/portion={i}" for i in range(portions)),
    ]
    return [
        ReplayedTopic(table.path, tuple(patterns[: len(previous) + count]))
        for count in range(1, portions + 1)
    ]
