"""Exact substring deduplication: remove all repeated passages using suffix arrays over anchored segments.

A *window* is ``min_bytes`` consecutive bytes of a text, and its *anchor* (minimizer) is the minimum hash of
its fixed-length substrings. Equal windows have equal anchors, so the corpus can be partitioned by anchor. A
*segment* is the bytes of consecutive windows that share an anchor; the ``piece`` column holds its digest. The
distinct segments of an anchor form one block, in whose suffix array equal windows are adjacent. An anchor with
too many distinct segments is split by re-anchoring them on longer substrings, and finally on whole windows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.types import StructType

from millrace.llm.frames import (
    ROWS_PER_SALT,
    Columns,
    digest,
    join_salted,
    map_batches,
    stage,
)
from millrace.llm.hashing import rolling_hashes
from millrace.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from millrace.llm.suffix_array import suffix_arrays
from millrace.operators.frames import aggregate, union_all

# The anchor substring length at each recursion level, as a fraction of the window size.
ANCHOR_FRACTIONS = (0.5, 0.92, 1.0)

# Blocks are sorted together, so the largest determines the iteration count. Salting never splits a block.
MAX_SEGMENTS_PER_BLOCK = ROWS_PER_SALT // 4

# Adjacent windows are compared in batches of about this many bytes.
COMPARE_BATCH_BYTES = 1 << 22


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` bytes that also occurs elsewhere, in any document.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end`` exclusive) and
    the ``kept`` bytes for each row. All occurrences are removed, including overlapping ones, so no
    tie-breaking is needed. A span boundary may fall inside a multibyte character.

    A null text is treated as empty, and a text shorter than ``min_bytes`` is kept. Long texts are not
    truncated. Duplicate rows count as repeats and lose all bytes. Null ids pass through, an empty table
    gives an empty result, and other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("data")
    )
    texts = texts.withColumn("key", digest("data"))
    eligible = texts.where(length("data") >= min_bytes).select("key", "data")

    anchor_sizes = sorted(
        {max(1, round(fraction * min_bytes)) for fraction in ANCHOR_FRACTIONS}
    )
    repeated_spans = _find_repeated_spans(eligible, min_bytes, anchor_sizes)
    duplicates = stage(
        aggregate(eligible, "key", n="count(*)", end="max(length(data))").where("n > 1")
    )
    spans = stage(
        _merge_spans(
            repeated_spans.unionByName(
                duplicates.selectExpr("key", "0 AS start", "end")
            )
        )
    )

    with_spans = join_salted(
        texts, spans, "key", deal_by="doc_id", counts=duplicates, how="left"
    )
    with_spans = with_spans.selectExpr(
        "doc_id",
        "bigint(length(data)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        "data",
    )
    return map_batches(
        with_spans,
        _remove_spans,
        StructType(with_spans.schema.fields[:-1]).add("kept", "binary"),
        "data",
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, anchor_sizes: Sequence[int]
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` for spans of repeated windows. Rows sharing a ``key`` count as one text."""
    segments = stage(_find_segments_with_shared_anchors(texts, width, anchor_sizes[0]))
    distinct = stage(
        aggregate(segments, "anchor", "piece", n="count(*)", data="first(data)")
    )

    # A duplicated segment is repeated in full, so only anchors with a segment that occurs once need a block.
    anchors = aggregate(distinct, "anchor", n="count(*)", undecided="min(n) = 1")
    block_sizes = anchors.where("undecided").selectExpr("anchor", "n")
    block_segments = join_salted(
        distinct.drop("n"), block_sizes, "anchor", deal_by="piece", counts=anchors
    )
    is_oversized = col("n") > MAX_SEGMENTS_PER_BLOCK if anchor_sizes[1:] else lit(False)
    span_dfs = [
        distinct.where("n > 1").selectExpr(
            "piece AS key", "0 AS start", "length(data) AS end"
        ),
        _search_blocks(block_segments.where(~is_oversized), width),
    ]
    if not block_sizes.where(is_oversized).isEmpty():
        skewed_segments = stage(
            block_segments.where(is_oversized).selectExpr("piece AS key", "data")
        )
        span_dfs.append(_find_repeated_spans(skewed_segments, width, anchor_sizes[1:]))

    # Merge before joining to limit fan-out: each copy of a segment gets a few spans instead of one per window.
    segment_spans = _merge_spans(union_all(span_dfs)).withColumnRenamed("key", "piece")
    joined = join_salted(
        segments.select("piece", "key", "offset"),
        segment_spans,
        "piece",
        deal_by="key",
        counts=distinct,
    )
    spans = joined.selectExpr("key", "offset", "inline(spans)")
    return stage(
        spans.selectExpr("key", "offset + start AS start", "offset + end AS end")
    )


def _find_segments_with_shared_anchors(
    texts: DataFrame, width: int, anchor_bytes: int
) -> DataFrame:
    """Find the anchors that occur at multiple locations using only their hashes, then extract their segments."""

    def locate_segments(portion: pa.RecordBatch) -> Columns:
        rows, *segment_columns = _find_anchored_runs(
            RaggedArray.of_bytes(portion["data"]), width, anchor_bytes
        )
        return [portion["key"].take(rows), portion["row"].take(rows), *segment_columns]

    with_row_ids = texts.withColumn("row", monotonically_increasing_id())
    schema = "key binary, row long, anchor long, offset int, size int, periodic boolean"
    locations = stage(map_batches(with_row_ids, locate_segments, schema, "data"))
    location_hash = "xxhash64(key, offset)"
    anchor_stats = aggregate(
        locations,
        "anchor",
        n="count(*)",
        shared=f"min({location_hash}) != max({location_hash}) OR bool_or(periodic)",
    )
    shared_anchors = stage(anchor_stats.where("shared").drop("shared"))

    candidates = join_salted(
        locations,
        shared_anchors.drop("n"),
        "anchor",
        deal_by="row",
        counts=shared_anchors,
    )
    candidates_by_text = aggregate(
        candidates, "key", wanted="collect_set(struct(anchor, offset, size))"
    )
    joined = texts.dropDuplicates(["key"]).join(candidates_by_text, "key")
    joined = joined.withColumn(
        "bytes", length("data") + size("wanted").cast("long") * width
    )
    segments = map_batches(
        joined,
        _extract_segments,
        "key binary, anchor long, offset int, data binary",
        "bytes",
    )
    return segments.withColumn("piece", digest("data"))


def _find_anchored_runs(
    texts: RaggedArray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row, anchor, offset and size in bytes, and whether its anchor recurs within it."""
    hashes_per_window = width - anchor_bytes + 1
    hashes = rolling_hashes(texts.values, anchor_bytes).view(np.int64)
    anchors, covered = hashes, 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    ends = np.maximum(texts.offsets[1:] - width + 1, texts.offsets[:-1])
    bounds = np.unique(np.concatenate([find_runs(anchors)[0], texts.offsets, ends]))
    rows = texts.row_at(bounds[:-1])
    in_bounds = bounds[:-1] < ends[rows]
    rows = rows[in_bounds]
    starts = bounds[:-1][in_bounds]
    window_counts = np.diff(bounds)[in_bounds]

    # Split runs longer than one occurrence of an anchor can cover. These arise only in periodic text.
    chunk_counts = -(-window_counts // hashes_per_window)
    chunk_offsets = concat_ranges(0, chunk_counts) * hashes_per_window
    rows = np.repeat(rows, chunk_counts)
    starts = np.repeat(starts, chunk_counts) + chunk_offsets
    window_counts = np.minimum(
        np.repeat(window_counts, chunk_counts) - chunk_offsets, hashes_per_window
    )

    # An anchor must recur if it slides out of the window before the segment's last window.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    is_periodic = np.searchsorted(
        anchor_exits, starts + window_counts - 1
    ) > np.searchsorted(anchor_exits, starts)
    return (
        rows,
        anchors[starts],
        starts - texts.offsets[rows],
        window_counts + width - 1,
        is_periodic,
    )


def _extract_segments(portion: pa.RecordBatch) -> Columns:
    texts = RaggedArray.of_bytes(portion["data"])
    rows = portion["wanted"].value_parent_indices().to_numpy()
    anchors, offsets, sizes = (
        field.to_numpy() for field in portion["wanted"].flatten().flatten()
    )
    segments = RaggedArray(
        texts.values[concat_ranges(texts.offsets[rows] + offsets, sizes)],
        lengths_to_offsets(sizes),
    )
    return [portion["key"].take(rows), anchors, offsets, segments.to_binary()]


def _search_blocks(block_segments: DataFrame, width: int) -> DataFrame:
    def search_batch(portion: pa.RecordBatch) -> Columns:
        keys, data = portion["members"].flatten().flatten()
        segments = RaggedArray.of_bytes(data)
        blocks = RaggedArray(
            segments.values,
            segments.offsets[
                lengths_to_offsets(portion["members"].value_lengths().to_numpy())
            ],
        )
        repeated_starts = _find_repeated_windows(blocks, segments, width)
        rows = segments.row_at(repeated_starts)
        run_starts, window_counts = find_runs(
            repeated_starts + rows - np.arange(len(repeated_starts))
        )
        starts = repeated_starts[run_starts] - segments.offsets[rows[run_starts]]
        return [keys.take(rows[run_starts]), starts, starts + window_counts + width - 1]

    blocks = aggregate(
        block_segments,
        "anchor",
        "salt",
        members="collect_list(struct(piece, data))",
        size="sum(length(data))",
    )
    sorted_blocks = blocks.select("members", "size").sortWithinPartitions("size")
    return map_batches(
        sorted_blocks, search_batch, "key binary, start int, end int", "size"
    )


def _find_repeated_windows(
    blocks: RaggedArray, segments: RaggedArray, width: int
) -> np.ndarray:
    """Return the sorted start offsets of windows that equal an adjacent window in their block's suffix array."""
    is_window_start = np.zeros(len(blocks.values), bool)
    is_window_start[
        concat_ranges(segments.offsets[:-1], segments.lengths - width + 1)
    ] = True
    order = suffix_arrays(blocks).values
    order = order[is_window_start[order]]

    windows = sliding_window_view(blocks.values, width)
    is_repeated = np.zeros(len(blocks.values), bool)
    batch_size = COMPARE_BATCH_BYTES // width + 1
    for batch_start in range(0, len(order), batch_size):
        starts = order[batch_start : batch_start + batch_size + 1]
        contents = windows[starts]
        is_equal = (contents[1:] == contents[:-1]).all(axis=1)
        is_repeated[starts[1:][is_equal]] = is_repeated[starts[:-1][is_equal]] = True
    return np.flatnonzero(is_repeated)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each key.

    Starts and ends are sorted independently; a merged span ends wherever the next start exceeds the current end.
    """
    endpoints = aggregate(
        spans,
        "key",
        starts="sort_array(collect_list(start))",
        ends="sort_array(collect_list(end))",
    )
    start = expr("filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])").alias(
        "start"
    )
    end = expr(
        "filter(ends, (stop, i) -> i + 1 = size(ends) OR starts[i + 1] > stop)"
    ).alias("end")
    return endpoints.select("key", arrays_zip(start, end).alias("spans"))


def _remove_spans(portion: pa.RecordBatch) -> Columns:
    texts = RaggedArray.of_bytes(portion["data"])
    rows = portion["spans"].value_parent_indices().to_numpy()
    starts, ends = (field.to_numpy() for field in portion["spans"].flatten().flatten())
    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(texts.offsets[rows] + starts, ends - starts)] = False
    return [*portion.columns[:-1], texts.where(keep_mask).to_binary()]
