"""Document versioning. The latest message for an id fully replaces all earlier versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from millrace.functions.quoting import constant, identifier
from millrace.mapping import IndexSpec
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.running import sort_into_blocks
from millrace.operators.validation import filter_storable

# An id can occur in any partition, so offsets alone cannot order its messages.
MESSAGE_ORDER = ("msg_ts", "partition_id", "msg_offset")
RECENCY = f"struct({', '.join(MESSAGE_ORDER)})"


def latest_per_id(
    df: DataFrame,
    key: Sequence[str] = ("doc_id",),
    order: Sequence[str] = MESSAGE_ORDER,
    **extra_aggs: str,
) -> DataFrame:
    """Return the latest row per key by ``order``, with ``extra_aggs`` computed over all rows for that key.

    Map-side partial aggregation means a hot key shuffles only one row per task.
    """
    value_cols = [
        identifier(column) for column in df.columns if column not in (*key, *extra_aggs)
    ]
    latest_df = aggregate(
        df,
        *key,
        _latest=f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)}))",
        **extra_aggs,
    )
    return latest_df.select(*key, "_latest.*", *extra_aggs)


def get_storable_versions(
    messages_df: DataFrame, spec: IndexSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``doc_id``, the typed ``columns`` (all by default) and the ordering columns for each storable row."""
    fields = [
        f"doc.{identifier(column)}"
        for column in (spec.columns if columns is None else columns)
    ]
    return filter_storable(messages_df, spec).selectExpr(
        "doc_id", *fields, *MESSAGE_ORDER
    )


def get_current_documents(
    messages_df: DataFrame, spec: IndexSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest storable version of each document. Pass only the needed ``columns`` to reduce shuffle size."""
    return latest_per_id(get_storable_versions(messages_df, spec, columns))


def get_versions_as_of(versions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each id's latest version at or before ``as_of``, with a count of ``later_versions``."""
    is_later = f"msg_ts > {constant(as_of)}"
    value_cols = [
        identifier(column) for column in versions_df.columns if column != "doc_id"
    ]
    # Later versions are only counted, so null out their values before the shuffle.
    snapshot_expr = f"if({is_later}, NULL, struct({', '.join(value_cols)}))"
    pruned_df = versions_df.selectExpr(
        "doc_id", *MESSAGE_ORDER, f"{snapshot_expr} AS _then"
    )
    snapshot_df = aggregate(
        pruned_df.distinct(),
        "doc_id",
        _then=f"max_by(_then, {RECENCY}) FILTER (WHERE NOT {is_later})",
        later_versions=f"count_if({is_later})",
    )
    return snapshot_df.where("_then IS NOT NULL").select(
        "doc_id", "_then.*", "later_versions"
    )


def find_out_of_order_versions(versions_df: DataFrame) -> DataFrame:
    """Find ids and partitions where the version at the highest offset is older than one at a lower offset."""
    summary_df = aggregate(
        versions_df,
        "doc_id",
        "partition_id",
        late_offset="max(msg_offset)",
        late_ts="max_by(msg_ts, msg_offset)",
        newest_ts="max(msg_ts)",
    )
    return summary_df.where("late_ts < newest_ts")


def build_version_history(versions_df: DataFrame) -> DataFrame:
    """Add ``version`` (1-based), ``valid_from``, ``valid_to`` and ``change`` to each distinct version.

    To avoid skew, versions are sorted into evenly sized blocks, so a hot id can span multiple tasks.
    Only the first and last id in a block can cross its boundaries, and one summary row per block links them.
    """
    value_cols = [
        identifier(column)
        for column in versions_df.columns
        if column not in ("doc_id", *MESSAGE_ORDER)
    ]
    content_expr = f"struct({', '.join(value_cols)})"
    blocks_df = sort_into_blocks(versions_df.distinct(), "doc_id", *MESSAGE_ORDER)

    block_window = "OVER (PARTITION BY _block, doc_id ORDER BY _place)"
    history_df = with_columns(
        blocks_df,
        version=f"row_number() {block_window}",
        _previous=f"lag({content_expr}) {block_window}",
        valid_to=f"lead(msg_ts) {block_window}",
    )
    history_df = with_columns(
        history_df.join(
            broadcast(_get_adjacent_rows(blocks_df, content_expr)), "_block"
        ),
        version="version + if(_before.doc_id = doc_id, _before.versions, 0)",
        _previous="coalesce(_previous, if(_before.doc_id = doc_id, _before.content, NULL))",
        valid_from="msg_ts",
        valid_to="coalesce(valid_to, if(_after.doc_id = doc_id, _after.msg_ts, NULL))",
    )
    change_expr = f"CASE WHEN version = 1 THEN 'created' WHEN _previous = {content_expr} THEN 'unchanged' ELSE 'updated' END"
    return with_columns(history_df, change=change_expr).drop(
        "_block", "_place", "_previous", "_before", "_after"
    )


def _get_adjacent_rows(blocks_df: DataFrame, content_expr: str) -> DataFrame:
    """Return the rows immediately before and after each block, as one row per shuffle partition."""
    boundaries_df = aggregate(
        blocks_df,
        "_block",
        head="min_by(struct(doc_id, msg_ts), _place)",
        tail_id="max(doc_id)",
        content=f"max_by({content_expr}, _place)",
        tail_versions="count(*) - max_by(_place, struct(doc_id, -_place))",
    )
    boundaries_df = with_columns(
        boundaries_df,
        versions="sum(tail_versions) OVER (PARTITION BY tail_id ORDER BY _block)",
    )
    return boundaries_df.selectExpr(
        "_block",
        "lag(struct(tail_id AS doc_id, content, versions)) OVER (ORDER BY _block) AS _before",
        "lead(head) OVER (ORDER BY _block) AS _after",
    )
