"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace import storage
from millrace.functions.quoting import identifier
from millrace.llm.ragged import lengths_to_offsets, find_runs
from millrace.operators.frames import get_shuffle_partitions

# Bytes of text per batch. Task memory depends on this and on the longest text, not on the partition size.
BATCH_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 32

# Cap the salted keys to bound the broadcast size. Any other key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
ROWS_PER_SALT = 64

# About 64 MB as a hash table.
MAX_BROADCAST_KEYS = 500_000

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[pa.Array | np.ndarray | list]


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash of a string or binary value, for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key(*others: str) -> Column:
    """Build a key from id, text and the ``others`` columns that distinguishes documents with null or duplicate ids."""
    return digest(
        to_json(struct("doc_id", xxhash64(sanitize_text()).alias("text"), *others))
    ).alias("row_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_rows_by_key(docs: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``key`` matches a ``row_key`` in ``excluded_df``, keeping all columns.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast. The documents are only shuffled above that limit.
    """
    key_column = unique_column_name(docs, "row_key")
    keys = stage(excluded_df.select(col("row_key").alias(key_column)).distinct())
    keys = broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
    return (
        docs.withColumn(key_column, key)
        .join(keys, key_column, "left_anti")
        .drop(key_column)
    )


def prefilter_for_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a semi join on ``keys`` if they are small enough to broadcast."""
    return (
        df.join(broadcast(keys), keys.columns, "left_semi")
        if keys.count() <= MAX_BROADCAST_KEYS
        else df
    )


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, so it survives executor loss, and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return storage.stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def batch_slices(column: pa.Array, portion_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return consecutive slices of about ``portion_bytes`` each. ``column`` holds strings, binary or byte counts."""
    sizes = column if pa.types.is_integer(column.type) else pc.binary_length(column)
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES)[
        :-1
    ]
    return [
        slice(start, start + count)
        for start, count in zip(*find_runs(offsets // portion_bytes))
    ]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    size_column: str = "text",
    portion_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of ``df``, split by :func:`batch_slices` on ``size_column``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_slices(batch[size_column], portion_bytes):
                columns = zip(func(batch[batch_slice]), arrow_schema.types, strict=True)
                yield pa.record_batch(
                    [pa.array(column, dtype) for column, dtype in columns], arrow_schema
                )

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    column: str = "text",
    portion_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns ``func`` returns, one row per input row. Other columns pass through."""
    other_columns = [name for name in df.columns if name != column]
    fields = [df.schema[name] for name in other_columns] + StructType.fromDDL(
        schema
    ).fields
    reordered_df = df.select(*map(identifier, [*other_columns, column]))
    return map_batches(
        reordered_df,
        lambda batch: [*batch.columns[:-1], *func(batch[column])],
        StructType(fields),
        column,
        portion_bytes,
    )


def count_by(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).agg(F.count("*").alias("n"))


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    deal_by: str,
    counts: DataFrame | None = None,
    how: str = "inner",
    hashed: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has few rows per key, salting the hot keys.

    Rows with a hot key are salted by a hash of their ``deal_by`` column, and the matching lookup rows
    are replicated for each salt. ``counts`` optionally supplies the precomputed row count ``n`` per key.
    The result keeps the column ``salt``, which is 0 for all keys with up to ``ROWS_PER_SALT`` rows.
    ``hashed`` hints a shuffle hash join, which avoids sorting but holds each partition of a narrow lookup in memory.
    """
    counts = count_by(df, key) if counts is None else counts
    top_counts = (
        counts.where(col("n") > ROWS_PER_SALT)
        .orderBy(desc("n"), key)
        .limit(MAX_HOT_KEYS)
    )
    num_tasks = least(ceil(col("n") / ROWS_PER_SALT), lit(get_shuffle_partitions(df)))
    hot_keys = broadcast(top_counts.select(key, num_tasks.cast("int").alias("ways")))
    num_salts = coalesce("ways", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", pmod(F.hash(deal_by), num_salts)
    )
    replicated = lookup_df.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    replicated = replicated.drop("ways")
    return salted.drop("ways").join(
        replicated.hint("shuffle_hash") if hashed else replicated, [key, "salt"], how
    )


def stratified_sample(
    df: DataFrame, label: str, order: Column, size: int, max_classes: int
) -> DataFrame:
    """Sample up to ``size`` rows per ``label``, taking those with the lowest 64-bit hash ``order``.

    Each class is downsampled map-side to a few times ``size``, so a large class is never shuffled in full.
    """
    counts = stage(count_by(df, label))
    if (num_classes := counts.count()) > max_classes:
        raise ValueError(
            f"{label} has {num_classes} values, more than the {max_classes} that a model may hold"
        )
    scored = df.withColumn("draw", order / 2.0**64 + 0.5).join(broadcast(counts), label)
    downsampled = scored.where(col("draw") * col("n") <= 2 * size + 50)
    rank = row_number().over(Window.partitionBy(label).orderBy("draw"))
    return (
        downsampled.withColumn("place", rank)
        .where(col("place") <= size)
        .select(*df.columns)
    )
