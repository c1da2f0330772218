"""Vectorised byte-pair encoding (BPE) merges: in each step, every sequence merges its own lowest-ranked pair."""

from __future__ import annotations

import numpy as np
import pandas as pd

from millrace.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules. Rank ``r`` replaces the adjacent tokens ``left[r]`` and ``right[r]`` with ``merged[r]``."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        # Merging all occurrences of a pair at once is only valid if no merge enables a lower-ranked one.
        ranks = np.arange(len(merged))
        creation_rank = np.full(
            np.concatenate([left, right, merged]).max(initial=0) + 1, -1
        )
        np.maximum.at(creation_rank, merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        self._pairs = pd.Index(_pair_keys(left, right))
        self._merged = merged

    def apply(self, sequences: RaggedArray) -> RaggedArray:
        """Apply all merges to ``sequences`` and return the resulting symbols. Each sequence must be non-empty."""
        if not len(sequences):
            return sequences
        symbols = sequences.values.copy()
        lengths = sequences.lengths
        rows = np.arange(len(sequences))
        ranks = np.empty(len(symbols), np.int32)
        stale = np.ones(len(symbols), bool)
        finished = []
        while len(rows):
            offsets = lengths_to_offsets(lengths)
            changed = np.flatnonzero(stale[:-1])
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
            ranks[offsets[1:] - 1] = NO_MERGE

            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            active = min_ranks != NO_MERGE
            keep_mask = np.repeat(active, lengths)
            finished.append((rows[~active], lengths[~active], symbols[~keep_mask]))

            positions = _drop_overlaps(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[positions] = self._merged[ranks[positions]]
            keep_mask[positions + 1] = False
            stale[:] = False
            stale[positions] = stale[positions - 1] = True
            lengths = lengths - np.diff(np.searchsorted(positions, offsets))
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale = stale[keep_mask]
            rows, lengths = rows[active], lengths[active]

        rows, lengths, symbols = map(np.concatenate, zip(*finished))
        return RaggedArray(symbols, lengths_to_offsets(lengths)).take(np.argsort(rows))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pair_keys(left, right))
        return np.where(ranks < 0, NO_MERGE, ranks)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Where occurrences of a pair overlap, as in ``aaaa``, keep every other one, starting from the left."""
    _, lengths = find_runs(positions - np.arange(len(positions)))
    return positions[concat_ranges(0, lengths) % 2 == 0]
