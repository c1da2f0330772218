"""Sorting, pagination and hit counts over a table of current documents."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, expr, row_number

from millrace.functions.fields import DocumentFields
from millrace.functions.quoting import Constant
from millrace.mapping import IndexSpec
from millrace.operators.frames import with_columns
from millrace.operators.running import with_rank
from millrace.operators.versions import latest_per_id

PAGE_SIZE = 10


class Sort(NamedTuple):
    """A sort key on a dotted field path. Text is compared by its UTF-8 bytes, and missing values sort last."""

    path: str
    descending: bool = False


def range_filter(
    documents: DataFrame,
    spec: IndexSpec,
    path: str,
    gte: Constant | None = None,
    lte: Constant | None = None,
) -> DataFrame:
    """Return the documents with a value at ``path`` within the inclusive bounds."""
    return documents.where(DocumentFields(spec.fields).in_range(path, gte, lte))


def get_top_hits(
    documents: DataFrame,
    spec: IndexSpec,
    sort: Sequence[Sort] = (),
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top ``size`` documents with their ``hit_rank``. Ties are broken by ``doc_id`` for determinism."""
    sort_keys = _order(spec, sort)
    # Each task keeps only its local top rows, so the unpartitioned window sees at most one page.
    page_df = documents.orderBy(*sort_keys).limit(size)
    return page_df.withColumn("hit_rank", row_number().over(Window.orderBy(*sort_keys)))


def get_first_page(
    documents: DataFrame,
    spec: IndexSpec,
    sort: Sequence[Sort] = (),
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the result of :func:`get_top_hits` with ``total_hits``, the exact count of ``documents``."""
    total_hits = documents.selectExpr("count(*)").scalar()
    return get_top_hits(documents, spec, sort, size).withColumn(
        "total_hits", total_hits
    )


def paginate(
    documents: DataFrame,
    spec: IndexSpec,
    sort: Sequence[Sort] = (),
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Sort all documents and add 1-based ``hit_rank`` and ``page_no`` columns."""
    return with_columns(
        with_rank(documents, "hit_rank", *_order(spec, sort)),
        page_no=f"(hit_rank - 1) DIV {size} + 1",
    )


def get_standing_query_matches(versions: DataFrame, condition: str) -> DataFrame:
    """Return the current document for every id that ever matched ``condition``, with its ``first_match_ts``.

    ``state`` is 'matching' if it still matches and 'withdrawn' otherwise. This is a single aggregation
    unaffected by duplicates or arrival order, so on a stream it keeps one state row per id.
    """
    latest_df = latest_per_id(
        versions, first_match_ts=f"min(if({condition}, msg_ts, NULL))"
    )
    return with_columns(
        latest_df.where("first_match_ts IS NOT NULL"),
        state=f"if({condition}, 'matching', 'withdrawn')",
    )


def _order(spec: IndexSpec, sort: Sequence[Sort]) -> list[Column]:
    fields = DocumentFields(spec.fields)
    sort_keys = []
    for path, descending in sort:
        value = expr(fields.sort_value(path, descending))
        sort_keys.append(
            value.desc_nulls_last() if descending else value.asc_nulls_last()
        )
    return [*sort_keys, asc("doc_id")]
