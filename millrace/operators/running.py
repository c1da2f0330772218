"""Running aggregates and row numbers over groups that are too large for one task.

A plain window would send a whole topic partition, or a whole table, through a single task. Instead,
the ordered rows are split into blocks that are processed in parallel, and only one summary row per
block is carried forward (a parallel prefix scan).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.storage import checkpoint

# A block spans 16,384 offsets, which bounds its message count.
BLOCK_BITS = 14
# Block summaries are grouped into blocks again, which leaves one row per 268 million offsets for a single task.
_BLOCK_LEVELS = 2


class RunningAggregate(NamedTuple):
    """A running aggregate of the expression ``sql``."""

    function: Literal["sum", "min", "max"]
    sql: str


def offset_block_expr(position: str = "msg_offset") -> str:
    return f"shiftright({position}, {BLOCK_BITS})"


def position_in_block_expr(position: str = "msg_offset") -> str:
    return f"({position} & {(1 << BLOCK_BITS) - 1})"


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    position: str,
    tasks: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each aggregate over the rows in the same ``by`` group with a strictly lower ``position``; null if none.

    ``position`` is an integer column with few duplicates per group, such as the offset of
    deduplicated messages. The result keeps each row's ``_block`` and is partitioned by group and block,
    into ``tasks`` partitions if given.

    ``df`` is read twice. If it is expensive to compute, checkpoint it first or, for a sum,
    pass it directly from ``distinct()`` so both reads reuse the same shuffle.
    """
    values_df = with_columns(df, **{name: agg.sql for name, agg in aggregates.items()})
    return _prefix_scan(
        values_df,
        by,
        position,
        {name: agg.function for name, agg in aggregates.items()},
        _BLOCK_LEVELS,
        tasks,
    )


def _prefix_scan(
    df: DataFrame,
    by: Sequence[str],
    position: str,
    agg_functions: dict[str, str],
    levels: int,
    tasks: int | None = None,
) -> DataFrame:
    """Replace each column in ``agg_functions`` with its aggregate over preceding rows, using ``levels`` of blocks."""

    def window_exprs(partition_by: Sequence[str], order: str) -> dict[str, str]:
        window_spec = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return {
            name: f"{function}({name}) OVER ({window_spec})"
            for name, function in agg_functions.items()
        }

    if levels == 0:
        return with_columns(df, **window_exprs(by, position))

    block_key = [*by, "_block"]
    blocks_df = with_columns(
        df, _block=offset_block_expr(position), _place=position_in_block_expr(position)
    )
    summaries_df = aggregate(
        blocks_df,
        *block_key,
        **{name: f"{function}({name})" for name, function in agg_functions.items()},
    )
    prefixes_df = _prefix_scan(
        summaries_df.withColumnRenamed("_block", "_number"),
        by,
        "_number",
        agg_functions,
        levels - 1,
    )
    # Prepend one carry-in row to each block, holding the aggregates of all preceding blocks.
    carry_in_df = prefixes_df.selectExpr(
        *by, *agg_functions, "_number AS _block", "-1L AS _place"
    )
    combined_df = union_all([blocks_df, carry_in_df])
    combined_df = combined_df.repartition(tasks, *block_key) if tasks else combined_df
    return (
        with_columns(combined_df, **window_exprs(block_key, "_place"))
        .where("_place >= 0")
        .drop("_place")
    )


def sort_into_blocks(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort ``df`` globally and add ``_block`` and a 0-based ``_place``, which together give the sort order.

    Range partition bounds come from a sample, so the result is checkpointed to keep blocks stable across reads.
    """
    sorted_df = with_columns(
        df.orderBy(*order),
        _block="spark_partition_id()",
        _place="monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)",
    )
    return checkpoint(sorted_df)


def with_rank(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Sort ``df`` and add a 1-based row number as column ``name``. The result stays sorted."""
    blocks_df = sort_into_blocks(df, *order)
    # One row per shuffle partition: small enough for a global window and a broadcast at any data size.
    block_sizes_df = aggregate(blocks_df, "_block", size="count(*)")
    block_starts_df = block_sizes_df.selectExpr(
        "_block", "sum(size) OVER (ORDER BY _block) - size AS _start"
    )
    ranked_df = with_columns(
        blocks_df.join(broadcast(block_starts_df), "_block"),
        **{name: "_start + _place + 1"},
    )
    return ranked_df.drop("_block", "_place", "_start")
