"""Evaluate many range searches on an integer field in one pass over an index.

Testing each document against each search would require a cross join. Instead, the value space is
divided into aligned *cells* of 1, 16, 256, ... values. A range is a union of at most a few hundred
disjoint cells, and a document belongs to one cell of each width. Documents are aggregated per
cell (to a count or the top hits), and each search then combines its cells with an equi-join.

``searches`` have a ``search_id`` and the inclusive bounds ``gte`` and ``lte``. A null bound means
unbounded. If both are null, every document matches; otherwise documents without a value never match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc_nulls_last,
    expr,
    row_number,
)

from millrace.functions.fields import DocumentFields
from millrace.functions.quoting import literal, named_struct, string_array
from millrace.mapping import IndexSpec
from millrace.operators.frames import (
    aggregate,
    with_columns,
    ensure_parallelism,
    union_all,
)
from millrace.operators.joins import LookupTable
from millrace.operators.running import with_rank
from millrace.operators.search import PAGE_SIZE

# For up to this many searches, count_hits broadcasts their cell hashes to filter out unused cells.
# A search has fewer than 500 cells, so the broadcast stays below a million values.
MAX_BROADCAST_SEARCHES = 2_000

# Above this document count, it is cheaper to prune documents that cannot be top hits before sorting.
PRUNE_ABOVE_DOCUMENTS = 50_000

# Spark's default threshold for applying a window group limit before the shuffle. Larger pages use a global sort.
LONGEST_PAGE_CUT_EARLY = 1_000

# A cell is a value shifted right by a multiple of _BITS_PER_LEVEL. The widest also holds documents without a value.
_BITS_PER_LEVEL = 4
_MATCH_ALL_SHIFT = 64
_CELL_KEY = ["_cell", "_shift"]
# Spark joins much faster on one numeric key than on two. Hash collisions are resolved afterwards.
_CELL_HASH = "xxhash64(_cell, _shift)"
# A ranking group holds the documents of one cell under one sort order.
_RANKING_KEY = [*_CELL_KEY, "_sort_field", "_descending"]


def count_hits(
    documents: DataFrame, spec: IndexSpec, path: str, searches: DataFrame
) -> DataFrame:
    """Return the exact ``total_hits`` of every search on the field ``path``."""
    cells = _split_ranges_into_cells(searches.select("search_id", "gte", "lte"))
    doc_cells_df = _explode_document_cells(documents, spec, path)
    if searches.count() <= MAX_BROADCAST_SEARCHES:
        doc_cells_df = doc_cells_df.join(
            broadcast(cells.selectExpr(f"{_CELL_HASH} AS _hash")), "_hash", "left_semi"
        )
    cell_counts_df = aggregate(doc_cells_df, *_CELL_KEY, hits="count(*)")
    partial_counts_df = union_all(
        [
            cells.join(cell_counts_df, _CELL_KEY).select("search_id", "hits"),
            searches.select("search_id"),
        ]
    )
    return aggregate(
        partial_counts_df, "search_id", total_hits="coalesce(sum(hits), 0)"
    )


def get_first_page_hits(
    documents: DataFrame,
    spec: IndexSpec,
    path: str,
    searches: DataFrame,
    sortable_fields: Sequence[str],
) -> DataFrame:
    """Return the first page of every search on the field ``path``, as documents with ``search_id`` and ``hit_rank``.

    Searches also have ``sort_field`` (ignored unless it is in ``sortable_fields``), ``sort_order``
    (descending only if 'desc') and ``page_size``. Missing values sort last and ties are broken by ``doc_id``.
    """
    is_sortable = (
        f"coalesce(array_contains({string_array(sortable_fields)}, sort_field), false)"
    )
    searches = searches.selectExpr(
        "search_id",
        "gte",
        "lte",
        f"if({is_sortable}, sort_field, '') AS _sort_field",
        f"{is_sortable} AND sort_order <=> 'desc' AS _descending",
        f"coalesce(page_size, {PAGE_SIZE}) AS _page_size",
    ).where("_page_size > 0")
    fields = DocumentFields(spec.fields)
    sort_values = {name: _sort_value_expr(fields, name) for name in sortable_fields}

    # Process large pages separately so they do not raise the rank limit for small ones.
    is_small_page = f"_page_size <= {LONGEST_PAGE_CUT_EARLY}"
    max_small_page_size, max_page_size = searches.selectExpr(
        f"max(if({is_small_page}, _page_size, 0))", "max(_page_size)"
    ).first()
    rank_limits = {is_small_page: max_small_page_size or 0} | (
        {}
        if max_page_size == max_small_page_size
        else {f"NOT {is_small_page}": max_page_size}
    )
    return union_all(
        _build_pages(
            documents,
            spec,
            path,
            searches.where(condition),
            _PageRanker(sort_values, rank_limit),
        )
        for condition, rank_limit in rank_limits.items()
    )


def _build_pages(
    documents: DataFrame,
    spec: IndexSpec,
    path: str,
    searches: DataFrame,
    ranker: _PageRanker,
) -> DataFrame:
    cells = _split_ranges_into_cells(searches)

    def select_page_hits(df: DataFrame) -> DataFrame:
        candidates_df = ranker.offer(ranker.best(df, _RANKING_KEY), cells)
        return (
            ranker.best(candidates_df, ["search_id"])
            .where("hit_rank <= _page_size")
            .drop(*_RANKING_KEY)
        )

    doc_cells_df = _explode_document_cells(ensure_parallelism(documents), spec, path)
    ranking_groups_df = cells.select(*_RANKING_KEY)
    doc_count = documents.count()
    if doc_count <= PRUNE_ABOVE_DOCUMENTS:
        return select_page_hits(
            _join_ranking_groups(doc_cells_df, ranking_groups_df)
        ).drop("_page_size")

    # Derive pruning thresholds from a sample. The sample size balances the cost of the two passes.
    sample_df = _explode_document_cells(
        documents.sample(math.sqrt(PRUNE_ABOVE_DOCUMENTS / doc_count) / 10, seed=0),
        spec,
        path,
    )
    last_hits_df = (
        select_page_hits(_join_ranking_groups(sample_df, ranking_groups_df))
        .where("hit_rank = _page_size")
        .drop("_page_size")
    )
    joined_df = _join_ranking_groups(
        doc_cells_df, ranker.bars(cells.join(last_hits_df, "search_id", "left"))
    )
    return select_page_hits(joined_df.where(ranker.clears_bar()).drop("_bar")).drop(
        "_page_size"
    )


def _join_ranking_groups(
    doc_cells_df: DataFrame, ranking_groups_df: DataFrame
) -> DataFrame:
    """Join documents to ranking groups by cell, returning one row per document and distinct group."""
    groups_by_hash_df = aggregate(
        with_columns(ranking_groups_df, _hash=_CELL_HASH),
        "_hash",
        _held=f"collect_set(struct({', '.join(ranking_groups_df.columns)}))",
    )
    joined_df = with_columns(
        LookupTable(groups_by_hash_df, "_hash").attach(doc_cells_df),
        _held="explode(_held)",
    )
    group_columns = [
        f"_held.{column}"
        for column in ranking_groups_df.columns
        if column not in _CELL_KEY
    ]
    is_same_cell = "_held._cell = _cell AND _held._shift = _shift"
    return joined_df.where(is_same_cell).selectExpr(
        "* EXCEPT (_hash, _held)", *group_columns
    )


@dataclass(frozen=True)
class _PageRanker:
    """Ranks rows by the sort order given in their ``_sort_field`` and ``_descending`` columns."""

    sort_values: dict[str, str]
    longest_page: int

    def ranked(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        return df.withColumn(
            "hit_rank",
            row_number().over(Window.partitionBy(*by).orderBy(*self._order())),
        )

    def best(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the top rows per group. A small constant rank limit lets Spark truncate groups before the shuffle.

        Larger limits use a range-partitioned global sort, so a large group is spread across many tasks.
        """
        rank_filter = f"hit_rank <= {self.longest_page}"
        if self.longest_page <= LONGEST_PAGE_CUT_EARLY:
            return self.ranked(df, by).where(rank_filter)
        global_ranks_df = with_rank(df, "hit_rank", *by, *self._order())
        rank_offsets = LookupTable(
            aggregate(global_ranks_df, *by, _before="min(hit_rank) - 1"), *by
        )
        ranked_df = with_columns(
            rank_offsets.attach(global_ranks_df), hit_rank="hit_rank - _before"
        ).where(rank_filter)
        return with_columns(ranked_df.drop("_before"), hit_rank="int(hit_rank)")

    def offer(self, ranked_df: DataFrame, cells: DataFrame) -> DataFrame:
        """Join each search to the rows in its ranking groups that rank within its page size."""
        if self.longest_page <= LONGEST_PAGE_CUT_EARLY:
            return ranked_df.join(cells, _RANKING_KEY).where("hit_rank <= _page_size")
        searches = aggregate(
            cells, *_RANKING_KEY, _asking="collect_list(struct(search_id, _page_size))"
        )
        search_lookup = LookupTable(searches, *_RANKING_KEY)
        matching_searches_expr = (
            "inline(filter(_asking, search -> hit_rank <= search._page_size))"
        )
        return search_lookup.attach(ranked_df).selectExpr(
            "* EXCEPT (_asking)", matching_searches_expr
        )

    def _order(self) -> list[Column]:
        sort_keys = [
            sort_fn(
                expr(
                    f"if(_sort_field = {literal(name)} AND {matches_direction}, {value}, NULL)"
                )
            )
            for name, value in self.sort_values.items()
            for matches_direction, sort_fn in (
                ("NOT _descending", asc_nulls_last),
                ("_descending", desc_nulls_last),
            )
        ]
        return [*sort_keys, asc_nulls_last("doc_id")]

    def bars(self, last_hits_df: DataFrame) -> DataFrame:
        """Compute each ranking group's pruning threshold, ``_bar``: the lowest-ranked last hit of its sample pages.

        A document that sorts after it has a full page ahead of it in every search using the group, so pruning
        it changes no result. A search whose sample page is not full gives an all-null threshold, which prunes nothing.
        """
        sort_value_fields = {
            f"v{i}": value for i, value in enumerate(self.sort_values.values())
        }
        threshold_expr = f"max_by({named_struct({'doc_id': 'doc_id', **sort_value_fields})}, hit_rank)"
        return aggregate(
            self.ranked(last_hits_df, _RANKING_KEY), *_RANKING_KEY, _bar=threshold_expr
        )

    def clears_bar(self) -> str:
        is_pruned = id_sorts_after = "doc_id > _bar.doc_id"
        for i, (name, value) in enumerate(self.sort_values.items()):
            value_sorts_after = f"{value} IS NULL OR if(_descending, {value} < _bar.v{i}, {value} > _bar.v{i})"
            row_sorts_after = (
                f"if({value} <=> _bar.v{i}, {id_sorts_after}, {value_sorts_after})"
            )
            is_pruned = (
                f"if(_sort_field = {literal(name)}, {row_sorts_after}, {is_pruned})"
            )
        return f"({is_pruned}) IS NOT TRUE"


def _sort_value_expr(fields: DocumentFields, path: str) -> str:
    return f"if(_descending, {fields.sort_value(path, descending=True)}, {fields.sort_value(path)})"


def _explode_document_cells(
    documents: DataFrame, spec: IndexSpec, path: str
) -> DataFrame:
    values = DocumentFields(spec.fields)[path]
    if values.is_array or values.field.type not in ("integer", "long"):
        raise ValueError(f"{path!r} does not hold a single whole number")
    levels_df = with_columns(
        documents, _shift=f"explode(sequence(0, {_MATCH_ALL_SHIFT}, {_BITS_PER_LEVEL}))"
    )
    cell_expr = (
        f"if(_shift = {_MATCH_ALL_SHIFT}, 0L, shiftright(bigint({values.sql}), _shift))"
    )
    return with_columns(
        with_columns(levels_df, _cell=cell_expr).where("_cell IS NOT NULL"),
        _hash=_CELL_HASH,
    )


def _split_ranges_into_cells(searches: DataFrame) -> DataFrame:
    """Replace each search's bounds with the widest cells fully contained in its range.

    The parent of such a cell extends past the range, so only the first and last 16 cells per level are candidates.
    """

    def in_range_expr(cell: str, shift: str) -> str:
        cell_start = f"shiftleft({cell}, {shift})"
        return f"({cell_start} >= gte AND ({cell_start} | (shiftleft(1L, {shift}) - 1)) <= lte)"

    is_unbounded = "gte IS NULL AND lte IS NULL"
    bounded_df = searches.where(f"NOT ({is_unbounded})")
    bounded_df = with_columns(
        bounded_df,
        gte=f"coalesce(gte, {-(2**63)}L)",
        lte=f"coalesce(lte, {2**63 - 1}L)",
    )
    max_shift = _MATCH_ALL_SHIFT - _BITS_PER_LEVEL
    levels_df = with_columns(
        bounded_df.where("gte <= lte"),
        _shift=f"explode(sequence(0, {max_shift}, {_BITS_PER_LEVEL}))",
    )
    first_cell = "shiftright(gte, _shift)"
    last_cell = "shiftright(lte, _shift)"
    sibling_mask = 2**_BITS_PER_LEVEL - 1
    boundary_cells_expr = f"""array_union(
        sequence({first_cell}, least({first_cell} | {sibling_mask}, {last_cell})),
        sequence(greatest({last_cell} & ~{sibling_mask}, {first_cell}), {last_cell}))"""
    is_parent_in_range = f"_shift < {max_shift} AND {in_range_expr(f'shiftright(_cell, {_BITS_PER_LEVEL})', f'_shift + {_BITS_PER_LEVEL}')}"
    is_maximal = f"{in_range_expr('_cell', '_shift')} AND NOT ({is_parent_in_range})"
    cells = with_columns(levels_df, _cell=f"explode({boundary_cells_expr})").where(
        is_maximal
    )
    match_all_df = with_columns(
        searches.where(is_unbounded), _shift=str(_MATCH_ALL_SHIFT), _cell="0L"
    )
    return union_all([cells, match_all_df]).drop("gte", "lte")
