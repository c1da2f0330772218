"""Resolve parent-child hierarchies of arbitrary depth within an index."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from millrace.operators.joins import LookupTable
from millrace.storage import checkpoint, stage

# Checkpoints preserve Spark's size estimate, which every self-join squares until planning stalls.
# Periodically staging to a table resets the estimate to the actual size.
_PASSES_PER_TABLE = 8


def resolve_parent_chains(edges: DataFrame) -> DataFrame:
    """Resolve the ancestor chain for each (``doc_id``, ``parent_id``) row.

    ``chain_end`` is 'top' if the chain reaches a root document, 'missing' if it references a nonexistent
    parent, and 'loop' if it enters a cycle. ``top_doc_id`` is the last document reached and
    ``depth`` is the number of hops; both are null for cycles.

    Uses pointer jumping: each iteration doubles the distance covered by an unresolved chain, so
    depth ``d`` takes about ``log2(d)`` joins. Each iteration resolves at least the shortest remaining
    acyclic chain, so if an iteration makes no progress, all remaining chains lead to cycles.
    """
    chains = edges.selectExpr(
        "doc_id",
        "parent_id AS next_id",
        "if(parent_id IS NULL, 'top', NULL) AS chain_end",
        "doc_id AS top_doc_id",
        "0L AS depth",
    )
    prev_unresolved_count = None
    for iteration in itertools.count(1):
        persist_fn = checkpoint if iteration % _PASSES_PER_TABLE else stage
        chain_lookup = LookupTable(
            chains.selectExpr("doc_id AS next_id", "struct(*) AS beyond"),
            "next_id",
            keep=persist_fn,
        )
        chains = chain_lookup.rows.select("beyond.*")
        unresolved = chains.where("chain_end IS NULL")
        unresolved_count = unresolved.count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        advanced = chain_lookup.attach(unresolved).selectExpr(
            "doc_id",
            "beyond.next_id",
            "if(beyond IS NULL, 'missing', beyond.chain_end) AS chain_end",
            "coalesce(beyond.top_doc_id, top_doc_id) AS top_doc_id",
            "depth + coalesce(beyond.depth + 1, 0) AS depth",
        )
        chains = (
            chains.where("chain_end IS NOT NULL")
            .unionByName(advanced)
            .hint("rebalance")
        )

    return chains.selectExpr(
        "doc_id",
        "coalesce(chain_end, 'loop') AS chain_end",
        "if(chain_end IS NULL, NULL, top_doc_id) AS top_doc_id",
        "if(chain_end IS NULL, NULL, depth) AS depth",
    )
