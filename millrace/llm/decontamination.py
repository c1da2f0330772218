"""Detect and remove documents that contain exact or fuzzy matches of benchmark text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, pmod

from millrace.llm.folding import SPACE_CODE_POINT, TextNormalizer
from millrace.llm.frames import (
    Columns,
    drop_rows_by_key,
    join_salted,
    map_column,
    map_batches,
    row_key,
    stage,
    sanitize_text,
)
from millrace.llm.qgram_filter import PassageIndex
from millrace.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from millrace.operators.frames import aggregate, with_columns, union_all

# Long benchmark items are split into pieces so they can be distributed across index shards.
PASSAGES_PER_PIECE = 512


@dataclass(frozen=True)
class MatchRules:
    """Rules for matching benchmark items. Only letters, digits and word boundaries are compared, ignoring case.

    A passage is any window of ``passage_chars`` characters in an item (about thirteen words by default); a shorter
    item is a single passage. An item matches if any passage occurs within an edit distance of ``edit_rate`` times
    the passage length. Items shorter than ``min_chars`` never match, because they could occur by chance.

    The other two fields only affect performance: ``q`` is the filter's q-gram length, and ``index_chars`` limits
    the size of the index sent to every task. A larger benchmark is sharded, with one corpus scan per shard.
    """

    passage_chars: int = 80
    edit_rate: float = 0.1
    min_chars: int = 32
    q: int = 8
    index_chars: int = 1_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Match each row against ``benchmark`` and return ``doc_id``, ``contaminated``, ``n_items`` and ``matches``.

    Benchmark items have ``item_id`` and ``text``. Each match holds the item id, the number of ``passages``
    found and their minimum ``edits``. Matches are sorted by item id. Document texts are never shuffled.

    Null or empty texts on either side never match, and long texts are searched in full. The edit threshold
    is inclusive, and items with identical text all match. Null ids and duplicate documents are preserved,
    and a duplicate item counts once. An empty benchmark flags no documents, an empty corpus gives an empty
    result, and other columns are ignored.
    """
    passages = _find_passages(docs, benchmark, rules)
    item_matches = aggregate(
        passages, "row_key", "item_id", passages="sum(passages)", edits="min(edits)"
    )
    doc_matches = aggregate(
        item_matches,
        "row_key",
        matches="sort_array(collect_list(struct(item_id, passages, edits)))",
    )
    joined = with_columns(
        docs.select("doc_id", row_key()).join(doc_matches, "row_key", "left"),
        matches="nvl(matches, array())",
    )
    return joined.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "matches",
    )


def filter_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, preserving all columns."""
    return drop_rows_by_key(docs, row_key(), _find_passages(docs, benchmark, rules))


def _find_passages(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return ``row_key``, ``item_id``, the ``passages`` count and minimum ``edits`` per document and matched piece."""
    pieces = stage(_split_benchmark_items(benchmark, rules))
    distinct_pieces = pieces.select("piece").distinct()
    num_shards = (
        distinct_pieces.agg(F.sum(length("piece"))).first()[0] or 0
    ) // rules.index_chars + 1
    texts = docs.select(row_key(), sanitize_text())

    def search_shard(shard_id: int) -> DataFrame:
        shard_pieces = (
            distinct_pieces.where(pmod(F.hash("piece"), num_shards) == shard_id)
            .toArrow()["piece"]
            .combine_chunks()
        )
        index = PassageIndex(
            RaggedArray.of_bytes(shard_pieces).code_points(),
            rules.q,
            rules.edit_rate,
            rules.passage_chars,
        )
        normalizer = TextNormalizer("LMN")

        def search_batch(batch: pa.RecordBatch) -> Columns:
            row_indices, piece_indices, passages, edits = index.search_items(
                normalizer(batch["text"])
            ).T
            return [
                batch["row_key"].take(row_indices),
                shard_pieces.take(piece_indices),
                passages,
                edits,
            ]

        return stage(
            map_batches(
                texts,
                search_batch,
                "row_key binary, piece string, passages int, edits int",
            ).distinct()
        )

    matches = union_all(map(search_shard, range(num_shards)))
    return join_salted(matches, pieces, "piece", deal_by="row_key").drop(
        "piece", "salt"
    )


def _split_benchmark_items(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Split items into (``item_id``, ``piece``) rows. Pieces overlap so that each passage lies in exactly one."""
    normalizer = TextNormalizer("LMN")
    stride = PASSAGES_PER_PIECE

    def split_into_pieces(texts: pa.Array) -> Columns:
        items = normalizer(texts)
        items = items.where((items.values != SPACE_CODE_POINT) | ~items.edges()[1:])
        last_starts = np.maximum(items.lengths - rules.passage_chars, 0)
        piece_counts = np.where(
            items.lengths < rules.min_chars, 0, last_starts // stride + 1
        )
        row_indices = np.repeat(np.arange(len(items)), piece_counts)
        starts = concat_ranges(0, piece_counts) * stride
        lengths = np.minimum(
            items.lengths[row_indices] - starts, stride + rules.passage_chars - 1
        )
        pieces = RaggedArray(
            items.values[concat_ranges(items.offsets[row_indices] + starts, lengths)],
            lengths_to_offsets(lengths),
        )
        return [
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(piece_counts), pieces.utf8().to_binary()
            )
        ]

    item_pieces = map_column(
        benchmark.select("item_id", sanitize_text()),
        split_into_pieces,
        "pieces array<string>",
    )
    return (
        item_pieces.selectExpr("item_id", "posexplode(pieces) AS (place, piece)")
        .distinct()
        .drop("place")
    )
