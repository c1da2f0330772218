"""Pairwise comparison of a tile's shingle sets: prune with bitmaps, then verify by exact intersection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from millrace.llm.ragged import RaggedArray
from millrace.llm.shingles import JaccardThreshold


def parity_bitmaps(sets: RaggedArray) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, with at least one bit per shingle. Each shingle toggles one bit."""
    num_words = int(sets.lengths.max(initial=0)) // 64 + 1
    bitmaps = np.zeros(len(sets) * num_words, np.uint64)
    bits = (sets.values % np.uint64(64 * num_words)).view(np.int64)
    np.bitwise_xor.at(
        bitmaps,
        sets.rows() * num_words + (bits >> 6),
        np.uint64(1) << (bits & 63).view(np.uint64),
    )
    return bitmaps.reshape(len(sets), num_words)


def overlap_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap between set ``probe`` and each of ``candidates``.

    Shared shingles toggle the same bits, so each differing bit implies a shingle that is in only one set.
    """
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (sizes[probe] + sizes[candidates] - hamming_distances) // 2,
        np.minimum(sizes[probe], sizes[candidates]),
    )


def exact_overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted arrays of distinct values."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )


def find_similar_pairs(
    sets: RaggedArray,
    is_right_side: np.ndarray,
    threshold: JaccardThreshold,
    skip_connected: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(left, right, overlap)`` for the pairs in a tile that meet the threshold.

    Sets flagged in ``is_right_side`` are compared with the unflagged sets. If none is flagged, all pairs are compared.
    With ``skip_connected``, pairs already connected by earlier matches in the tile are skipped.
    """
    sizes = sets.lengths
    bitmaps = parity_bitmaps(sets)
    component_ids = np.arange(len(sets))
    right_indices = np.flatnonzero(is_right_side)
    for left in np.flatnonzero(~is_right_side):
        candidates = (
            right_indices if len(right_indices) else np.arange(left + 1, len(sets))
        )
        candidates = candidates[component_ids[candidates] != component_ids[left]]
        bounds = overlap_bounds(bitmaps, sizes, left, candidates)
        for right in candidates[
            threshold.is_reached(bounds, sizes[left] + sizes[candidates])
        ]:
            if component_ids[right] == component_ids[left]:
                continue
            overlap = exact_overlap(sets[left], sets[right])
            if threshold.is_reached(overlap, sizes[left] + sizes[right]):
                yield left, right, overlap
                if skip_connected:
                    component_ids[component_ids == component_ids[right]] = (
                        component_ids[left]
                    )
