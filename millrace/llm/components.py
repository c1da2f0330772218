"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.llm.frames import join_salted, stage
from millrace.operators.frames import aggregate


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given numeric edges (``node``, ``other``), map each ``node`` to the smallest id in its component, its ``root``.

    Roots have no output row. Each step is staged in the shared folder, and none collects a node's adjacency list.
    """
    edges = stage(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("other", "node"))
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .where("other > node")
            .selectExpr("other AS node", "low AS other")
        )
        small_star = _with_min_neighbour(stage(_canonicalize_edges(large_star)))
        edges = stage(
            _canonicalize_edges(
                small_star.selectExpr(
                    "explode(array(node, other)) AS node", "low AS other"
                )
            )
        )
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return ordered.where("node != other").distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = aggregate(
        edges, "node", n="count(*)", low="least(node, min(other))"
    )
    return join_salted(
        edges, min_neighbours.drop("n"), "node", deal_by="other", counts=min_neighbours
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    return (
        aggregate(endpoints, "node", unsettled="bool_or(points) AND count(*) > 1")
        .where("unsettled")
        .isEmpty()
    )
