"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from millrace.operators.frames import with_columns, get_shuffle_partitions
from millrace.storage import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Keys above this fraction of the rows are salted. At most 1 / HOT_KEY_FRACTION keys can be reported as hot.
HOT_KEY_FRACTION = 0.001


class LookupTable:
    """A table with one row per join key, checkpointed by default. Its measured size determines the join strategy."""

    def __init__(
        self,
        lookup_df: DataFrame,
        *key: str,
        keep: Callable[[DataFrame], DataFrame] = checkpoint,
    ):
        self.key = list(key)
        self.rows = keep(lookup_df)
        self.size_bytes = self.rows.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join ``df`` to the lookup table, broadcasting the table if it is small and salting hot keys otherwise."""
        if self.size_bytes <= MAX_BROADCAST_BYTES:
            return df.join(broadcast(self.rows), self.key, "left")
        return self._attach_salted(df)

    def _attach_salted(self, df: DataFrame) -> DataFrame:
        key_hash = f"xxhash64({', '.join(self.key)})"
        # Checkpoint the nondeterministic row ids so a retried task sends each row to the same partition.
        df = checkpoint(
            with_columns(
                df, _key_hash=key_hash, _salt="xxhash64(monotonically_increasing_id())"
            )
        )
        hot_key_hashes = df.stat.freqItems(["_key_hash"], HOT_KEY_FRACTION).first()[0]
        salt_buckets_expr = f"if({key_hash} IN ({', '.join(map(str, hot_key_hashes)) or 'NULL'}), {get_shuffle_partitions(df)}, 1)"
        salted_df = with_columns(df, _salt=f"int(pmod(_salt, {salt_buckets_expr}))")
        replicated_df = with_columns(
            self.rows, _salt=f"explode(sequence(0, {salt_buckets_expr} - 1))"
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.key, "_salt"], "left"
        ).drop("_key_hash", "_salt")
