"""Exact Jaccard similarity self-join on word shingles, partitioned into tiles by size band.

Each distinct text is a *node*, with one *entry* per size band in which it could have a match. Entries
assigned to the same leader form a block (column ``camp``), which is split into *cells* of bounded size.
A *tile* compares a cell with itself or with another cell of the same band. It receives only the sets
that share a rare signature with its other side and is skipped if there are none, so the cost scales with
the near duplicates instead of quadratically with the entries in a band. Within a tile, candidate pairs
are checked with bitmap counts and exact intersections.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
    to_json,
)

from millrace.llm.components import connected_components
from millrace.llm.frames import (
    MAX_BROADCAST_KEYS,
    Columns,
    count_by,
    digest,
    join_salted,
    map_column,
    map_batches,
    prefilter_for_join,
    stage,
    unique_column_name,
    sanitize_text,
)
from millrace.llm.ragged import RaggedArray, lengths_to_offsets
from millrace.llm.shingles import JaccardThreshold, shingle_sets
from millrace.llm.tiles import find_similar_pairs
from millrace.operators.frames import aggregate, with_columns

# An entry id is node * BANDS + band. A block id is derived from its leader's entry id.
BANDS = 32

# Target maximum sets and shingles per cell, so a tile holds about 8 MB, or two very long texts.
CELL_SETS = 256
CELL_SHINGLES = 1 << 19


class JaccardJoin:
    """Matches documents whose sets of ``words``-word shingles have at least the given Jaccard ``similarity``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text with fewer than ``words`` words is a single shingle. The threshold is inclusive.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated.
    Duplicate rows are treated like any other duplicate. A cluster's id is null only if all its ids are null.
    Empty input gives empty results, and other columns are ignored.
    """

    def __init__(self, docs: DataFrame, words: int = 5, similarity: float = 0.8):
        if words < 1:
            raise ValueError("a shingle needs at least one word")
        self._docs = docs
        self._words = words
        self._threshold = JaccardThreshold.of(similarity)
        self._texts = docs.select("doc_id", sanitize_text()).withColumn(
            "key", digest("text")
        )
        self._nodes = stage(_compute_signatures(self._texts, words, self._threshold))

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum id in its connected component)."""
        nodes = (
            self._classified_nodes()
            .select("key", "n_shingles", "best.doc_id")
            .toDF("key", "n_shingles", "least")
        )
        joined = join_salted(
            self._texts.drop("text"), nodes, "key", deal_by="doc_id", counts=self._nodes
        )
        return joined.selectExpr(
            "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, least) AS component_id"
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the documents, keeping one row per cluster: the one with the minimum id, with all its columns.

        If at most ``MAX_BROADCAST_KEYS`` texts have rows to drop, only exact duplicates of retained texts are shuffled.
        """
        key = unique_column_name(self._docs, "key")
        nodes = stage(
            self._classified_nodes()
            .where("n_shingles > 0")
            .select("key", "copies", "best")
        )
        docs = self._docs.withColumn(key, digest(sanitize_text()))
        canonical_nodes = nodes.where("key = best.key")

        def broadcast_join(texts: DataFrame, how: str) -> DataFrame:
            return docs.join(broadcast(texts.select(col("key").alias(key))), key, how)

        duplicate_nodes = nodes.where("copies > 1 OR key != best.key")
        if duplicate_nodes.count() <= MAX_BROADCAST_KEYS:
            canonical_nodes = canonical_nodes.where("copies > 1")
            passthrough = broadcast_join(duplicate_nodes, "left_anti")
            candidates = broadcast_join(canonical_nodes, "left_semi")
        else:
            passthrough = docs.where(~sanitize_text().rlike(r"[^\x20\x09-\x0D]"))
            candidates = docs

        canonical_keys = canonical_nodes.select(digest(to_json("best")).alias(key))
        doc_key = struct(
            isnull("doc_id").alias("nameless"), "doc_id", col(key).alias("key")
        )
        deduplicated = candidates.withColumn(
            key, digest(to_json(doc_key))
        ).dropDuplicates([key])
        return (
            deduplicated.join(canonical_keys, key, "left_semi")
            .drop(key)
            .union(passthrough.drop(key))
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of distinct texts as ``left_id``, ``right_id`` and ``jaccard``.

        Each text is identified by its minimum id; see :meth:`copies`. Unlike :meth:`classes`, the output
        can grow quadratically with the size of a near-duplicate cluster.
        """
        edges = self._links(spanning=False).selectExpr(
            "explode(array(node, other)) AS node", "struct(*) AS link"
        )
        nodes = self._nodes.select("node", "first_id", "n_shingles")
        endpoints = join_salted(edges, nodes, "node", deal_by="link")
        endpoints = with_columns(
            endpoints, ends="sort_array(array(link.node, link.other))"
        )
        jaccard = "max(link.overlap) / (min(n_shingles) + max(n_shingles) - max(link.overlap))"
        return aggregate(
            endpoints,
            "ends",
            left_id="min(first_id)",
            right_id="max(first_id)",
            jaccard=jaccard,
        ).drop("ends")

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``text_id``, the minimum id among rows with identical text."""
        nodes = self._nodes.selectExpr("key", "first_id AS text_id")
        joined = join_salted(
            self._texts.drop("text"), nodes, "key", deal_by="doc_id", counts=self._nodes
        )
        return joined.select("doc_id", "text_id")

    def _classified_nodes(self) -> DataFrame:
        """Return each node with its row count (``copies``) and its cluster representative's id and key (``best``)."""
        roots = connected_components(self._links(spanning=True))
        sort_key = "struct(first_id IS NULL AS nameless, first_id AS doc_id, key)"
        nodes = self._nodes.selectExpr(
            "node", "key", "n_shingles", "first_id", "n AS copies"
        )
        nodes = stage(
            with_columns(nodes.join(roots, "node", "left"), root="coalesce(root, node)")
        )
        clusters = aggregate(nodes, "root", n="count(*)", best=f"min({sort_key})")
        return join_salted(
            nodes, clusters.drop("n"), "root", deal_by="node", counts=clusters
        )

    def _links(self, spanning: bool) -> DataFrame:
        """Return edges as ``node``, ``other`` and ``overlap``. With ``spanning``, only enough to preserve connectivity."""
        assignments = stage(_choose_leaders(stage(_candidates(self._nodes))))
        sets = stage(self._sets_of(assignments))
        followers = _followers(assignments, sets, self._threshold) if spanning else None
        if followers is None:
            return stage(
                _compare_candidates(
                    _plan_tiles(with_columns(assignments, camp="2 * leader")),
                    sets,
                    self._threshold,
                    spanning,
                )
            )

        assignments = assignments.join(
            followers.select("entry", "overlap"), "entry", "left"
        )
        tiles = _plan_tiles(
            with_columns(assignments, camp="2 * leader + int(overlap IS NOT NULL)")
        )
        return stage(
            _compare_candidates(tiles, sets, self._threshold, spanning).unionByName(
                followers.drop("entry")
            )
        )

    def _sets_of(self, seats: DataFrame) -> DataFrame:
        """Return the packed ``shingles`` of each ``node`` in ``seats``, recomputed because few texts need them."""
        words = self._words

        def pack_shingles(batch: pa.Array) -> Columns:
            return [shingle_sets(RaggedArray.of_bytes(batch), words).to_binary()]

        candidates = self._nodes.select("node", "key").join(
            seats.selectExpr(f"entry DIV {BANDS} AS node"), "node", "semi"
        )
        candidates = stage(candidates)
        texts = prefilter_for_join(
            self._texts.select("key", "text"), candidates.select("key")
        )
        return map_column(
            texts.dropDuplicates(["key"]).join(candidates, "key").drop("key"),
            pack_shingles,
            "shingles binary",
        )


def _compute_signatures(
    texts: DataFrame, words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return one row per distinct text, with its node id, row count and signatures for each band."""

    def compute_batch_signatures(batch: pa.Array) -> Columns:
        sets = shingle_sets(RaggedArray.of_bytes(batch), words)
        signatures = threshold.signatures(sets)
        fields = {
            "band": signatures.bands,
            "spare": signatures.spare,
            "signatures": signatures.hashes.to_lists(),
        }
        bands = pa.StructArray.from_arrays(fields.values(), list(fields))
        return [
            sets.lengths,
            pa.ListArray.from_arrays(
                np.searchsorted(signatures.rows, np.arange(len(sets) + 1)), bands
            ),
        ]

    schema = "n_shingles long, bands array<struct<band: long, spare: long, signatures: array<long>>>"
    first_aggs = {name: f"first({name})" for name in ("n_shingles", "bands")}
    nodes = aggregate(
        map_column(texts, compute_batch_signatures, schema),
        "key",
        n="count(*)",
        first_id="min(doc_id)",
        **first_aggs,
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _candidates(nodes: DataFrame) -> DataFrame:
    """Return the entries that may have a match, with their ``shared`` signatures in ascending frequency.

    Prefix filtering: matches share more than ``spare`` signatures, so they still collide if each skips its ``spare``
    most frequent ones. This stops boilerplate from generating candidates. The remaining signatures are the probes.
    """
    entries = with_columns(
        nodes.selectExpr("node", "inline(bands)"), entry=f"node * {BANDS} + band"
    )
    postings = entries.selectExpr("entry", "explode(signatures) AS signature")
    shared_counts = stage(count_by(postings, "signature").where("n > 1"))
    # Few postings share a signature, so use a hash join to avoid sorting all of them.
    matches = join_salted(
        postings,
        shared_counts,
        "signature",
        deal_by="entry",
        counts=shared_counts,
        hashed=True,
    )
    sorted_signatures = "sort_array(collect_list(struct(n, signature))).signature"
    grouped = aggregate(matches, "entry", shared=sorted_signatures, weight="sum(n)")
    candidates = with_columns(
        grouped.join(entries.select("entry", "spare"), "entry"),
        n_probes="size(shared) - spare",
    )
    return candidates.where("n_probes > 0").drop("spare")


def _choose_leaders(candidates: DataFrame) -> DataFrame:
    """Assign each entry the highest-weight entry it shares a signature with as leader. This only affects performance."""
    postings = candidates.selectExpr(
        "entry", "weight", "n_probes", "posexplode(shared) AS (place, signature)"
    )
    top_entries = aggregate(
        postings, "signature", n="count(*)", head="max(struct(weight, entry))"
    )
    joined = join_salted(
        postings,
        top_entries.drop("n"),
        "signature",
        deal_by="entry",
        counts=top_entries,
    )
    probes = "collect_list(if(place < n_probes, signature, NULL))"
    return aggregate(joined, "entry", leader="max(head).entry", probes=probes)


def _cell_capacity(entry: str) -> str:
    return f"greatest(1, least({CELL_SETS}, shiftright({CELL_SHINGLES}, int({entry} % {BANDS}))))"


def _followers(
    seats: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame | None:
    """Return the entry-to-leader matches in blocks larger than one cell, or None if there are no such blocks.

    These followers are already connected through their leader, so they need not be compared with each other.
    """
    large_blocks = stage(
        count_by(seats, "leader").where(f"n > {_cell_capacity('leader')}")
    )
    if large_blocks.isEmpty():
        return None

    def compare_to_leader(batch: pa.RecordBatch) -> Columns:
        pair_sets = RaggedArray.of_bytes(batch["both"].flatten(), "<u8")
        across = np.array([False, True])
        edges = (
            find_similar_pairs(pair_sets.take(pair), across, threshold, False)
            for pair in np.arange(len(pair_sets)).reshape(-1, 2)
        )
        return [
            batch["entry"],
            batch["leader"],
            [next(pair_edges, [None])[-1] for pair_edges in edges],
        ]

    leaders = (
        with_columns(large_blocks, node=f"leader DIV {BANDS}")
        .join(sets, "node")
        .selectExpr("leader", "shingles AS leading")
    )
    members = with_columns(seats.drop("probes"), node=f"entry DIV {BANDS}").join(
        sets, "node"
    )
    paired = join_salted(
        members, leaders, "leader", deal_by="entry", counts=large_blocks
    )
    paired = paired.selectExpr(
        "entry",
        "leader",
        "array(shingles, leading) AS both",
        "2 * length(shingles) AS size",
    )
    matches = map_batches(
        paired, compare_to_leader, "entry long, leader long, overlap long", "size"
    ).where("overlap > 0")
    return stage(
        matches.selectExpr(
            "entry",
            f"entry DIV {BANDS} AS node",
            f"leader DIV {BANDS} AS other",
            "overlap",
        )
    )


def _plan_tiles(seats: DataFrame) -> DataFrame:
    """Assign each ``node`` to its tiles and to a side of each (``across``). Odd ``camp`` ids are follower blocks."""
    blocks = with_columns(
        count_by(seats, "camp"),
        cells=f"int(ceil(n / {_cell_capacity('(camp DIV 2)')}))",
    )
    seats = seats.select("entry", "camp", "probes")
    block_entries = join_salted(
        seats, blocks.drop("n"), "camp", deal_by="entry", counts=blocks
    )
    probes = stage(block_entries.drop("salt")).selectExpr(
        "entry", "camp", "cells", "explode(probes) AS signature"
    )

    block_index = count_by(probes, "signature", "camp", "cells").toDF(
        "signature", "far_camp", "far_cells", "holders"
    )
    matches = join_salted(probes, block_index, "signature", deal_by="entry")
    matches = matches.where("far_camp != camp OR (holders > 1 AND camp % 2 = 0)")
    targets = matches.select(
        "entry", "camp", "cells", "far_camp", "far_cells"
    ).distinct()
    targets = with_columns(targets, far_cell="explode(sequence(0, far_cells - 1))")
    targets = with_columns(
        targets,
        home="array(camp, pmod(hash(entry), cells))",
        far="array(far_camp, far_cell)",
    )
    tile_plan = with_columns(
        targets,
        node=f"entry DIV {BANDS}",
        tile="sort_array(array(home, far))",
        across="home > far",
    )
    return tile_plan.select("node", "tile", "across")


def _compare_candidates(
    tile_plan: DataFrame, sets: DataFrame, threshold: JaccardThreshold, spanning: bool
) -> DataFrame:
    def compare_tiles(batch: pa.RecordBatch) -> Columns:
        nodes, across, shingles = batch["members"].flatten().flatten()
        nodes, across, edges = (
            nodes.to_numpy(),
            across.to_numpy(zero_copy_only=False),
            [],
        )
        for start, end in pairwise(
            lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        ):
            matches = find_similar_pairs(
                RaggedArray.of_bytes(shingles[start:end], "<u8"),
                across[start:end],
                threshold,
                spanning,
            )
            edges += [
                (nodes[start + left], nodes[start + right], overlap)
                for left, right, overlap in matches
            ]
        return list(np.array(edges, np.int64).reshape(-1, 3).T)

    members = "sort_array(collect_list(struct(node, across, shingles)))"
    has_both_sides = "tile[0] = tile[1] OR (bool_or(across) AND NOT bool_and(across))"
    tiles = aggregate(
        tile_plan.join(sets, "node"),
        "tile",
        members=members,
        size="sum(length(shingles))",
        full=has_both_sides,
    )
    tiles = tiles.where("full").select("members", "size")
    return map_batches(
        tiles, compare_tiles, "node long, other long, overlap long", "size"
    )
