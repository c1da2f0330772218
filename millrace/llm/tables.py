"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.frames import MIN_BYTES_PER_TASK, estimate_size_bytes
from millrace.sources.tables import get_table_path
from millrace.storage import escape_glob

# Below this size per core, the cost of repartitioning a table is negligible.
SMALL_TABLE_BYTES_PER_CORE = 8 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(escape_glob(get_table_path(data_dir, name)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files to avoid a single-task bottleneck. Return other tables unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    should_repartition = (
        size_bytes < num_cores * SMALL_TABLE_BYTES_PER_CORE
        and 0 < 2 * len(df.inputFiles()) <= num_partitions
    )
    return df.repartition(num_partitions) if should_repartition else df


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
