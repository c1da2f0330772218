"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions.quoting import identifier

# Below this compressed input size, task startup overhead is comparable to the cost of parsing.
MIN_BYTES_PER_TASK = 400_000


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append columns given as SQL expressions, replacing existing columns with the same names."""
    replaced = [identifier(column) for column in rows.columns if column in expressions]
    passthrough = f"* EXCEPT ({', '.join(replaced)})" if replaced else "*"
    return rows.selectExpr(
        passthrough, *(f"{sql} AS {name}" for name, sql in expressions.items())
    )


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Like :func:`with_columns`, but block predicate pushdown for expensive columns that are likely to be filtered on.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    would parse a payload once per reference. Passing the columns through a single-row generator
    prevents this, while filters on source columns are still pushed down to the scan.
    """
    computed = with_columns(rows, **expressions)
    names = ", ".join(expressions)
    return computed.selectExpr(f"* EXCEPT ({names})", f"stack(1, {names}) AS ({names})")


def aggregate(rows: DataFrame, /, *by: str, **expressions: str) -> DataFrame:
    """Group by the columns ``by`` and compute aggregates given as SQL expressions."""
    return rows.groupBy(*by).agg(
        *(expr(f"{sql} AS {name}") for name, sql in expressions.items())
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a table, this is its total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a source that has too few splits to use the available cores. Large inputs are not shuffled."""
    tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // MIN_BYTES_PER_TASK,
    )
    return (
        rows.repartition(tasks)
        if tasks > 1 and rows.rdd.getNumPartitions() < tasks
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> None:
    """Run a plan for its side effects, such as populating a cache, and discard the rows."""
    rows.write.format("noop").mode("append").save()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
