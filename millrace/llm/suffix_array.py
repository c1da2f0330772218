"""Suffix array construction by Lyndon grouping, vectorized across independent blocks.

Uses Baier's non-recursive algorithm ("Linear-time suffix sorting", 2016), with the second phase from
Bertram, Ellert and Fischer ("Lyndon words accelerate suffix sorting", 2021). Each suffix is processed
once per phase. Each step processes one group from every block, so it takes only a few array
operations regardless of the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from millrace.llm.ragged import RaggedArray, concat_ranges, find_runs


class _Step(NamedTuple):
    """One finalized group per block. A suffix is its group's Lyndon word ``repeats`` times, then its ``follower``."""

    suffixes: np.ndarray
    repeats: np.ndarray
    follower: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray


def suffix_arrays(blocks: RaggedArray) -> RaggedArray:
    """Return each byte block's suffixes in lexicographic order, as positions in ``blocks.values``."""
    num_suffixes = len(blocks.values)
    rank = np.zeros(num_suffixes + 1, np.int64)
    order = np.empty(num_suffixes, np.int64)
    for step in reversed(list(_group_by_lyndon_prefix(blocks))):
        # A follower is in a lower group, so its rank is final. The end-of-block sentinel has the lowest rank.
        sort_keys = step.repeats * (num_suffixes + 1) + rank[step.follower]
        members = step.suffixes[
            np.lexsort((sort_keys, np.repeat(step.slots, step.sizes)))
        ]
        slots = concat_ranges(step.slots, step.sizes)
        order[slots] = members
        rank[members] = slots + 1
    return blocks.with_values(order)


def _group_by_lyndon_prefix(blocks: RaggedArray) -> Iterator[_Step]:
    """Finalize and yield each block's groups in descending order.

    Unprocessed suffixes form a linked list in text order. By the time a group is finalized, all greater
    suffixes have been unlinked, so the predecessor of a run of its members is their previous smaller suffix.
    The run extends that parent's Lyndon prefix, which moves the parent above the rest of its own group.
    """
    sentinel = len(blocks.values)
    is_non_empty = blocks.lengths > 0
    starts = blocks.offsets[:-1][is_non_empty]
    ends = blocks.offsets[1:][is_non_empty]
    prev_suffix = np.arange(-1, sentinel)
    next_suffix = np.arange(1, sentinel + 2)
    prev_suffix[starts] = next_suffix[ends - 1] = sentinel
    groups = _Groups(blocks)
    while len(ends):
        slots = groups.ending_at[ends]
        suffixes = groups.members(slots)
        is_run_start = np.ones(len(suffixes), bool)
        is_run_start[1:] = prev_suffix[suffixes[1:]] != suffixes[:-1]
        run_starts, lengths = find_runs(np.cumsum(is_run_start))
        parents = prev_suffix[suffixes[run_starts]]
        followers = next_suffix[suffixes[run_starts + lengths - 1]]
        next_suffix[parents], prev_suffix[followers] = followers, parents
        yield _Step(
            suffixes,
            -concat_ranges(-lengths, lengths),
            np.repeat(followers, lengths),
            slots,
            ends - slots,
        )

        has_parent = parents != sentinel
        groups.lift(parents[has_parent], lengths[has_parent])
        has_more_groups = slots > starts
        starts = starts[has_more_groups]
        ends = slots[has_more_groups]


class _Groups:
    """Suffixes grouped by their current prefix. A group is identified by its first slot in the suffix array.

    Members are stored once, in text order, when a group is created. Those moved out later are skipped on read.
    """

    def __init__(self, blocks: RaggedArray):
        num_suffixes = len(blocks.values)
        self.ending_at, self._group, self._size, self._list_start, self._list_size = (
            np.zeros((5, num_suffixes + 1), np.int32)
        )
        self._lists = np.empty(2 * num_suffixes, np.int32)
        self._listed = 0
        first_byte_keys = blocks.rows() * 256 + blocks.values
        suffixes = np.argsort(first_byte_keys, kind="stable")
        starts, sizes = find_runs(first_byte_keys[suffixes])
        self._form(suffixes, starts, sizes, slots=starts)

    def members(self, slots: np.ndarray) -> np.ndarray:
        sizes = self._list_size[slots]
        candidates = self._lists[concat_ranges(self._list_start[slots], sizes)]
        return candidates[self._group[candidates] == np.repeat(slots, sizes)]

    def lift(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move ``suffixes`` into new groups at the upper end of their current groups, one per run length."""
        keys = self._group[suffixes].astype(np.int64) << 32 | run_lengths
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        old_slots = keys >> 32
        starts, num_moved = find_runs(old_slots)
        old_slots = old_slots[starts]
        self._size[old_slots] = num_remaining = self._size[old_slots] - num_moved
        ends = old_slots + num_remaining
        self.ending_at[ends[num_remaining > 0]] = old_slots[num_remaining > 0]
        starts, sizes = find_runs(keys)
        self._form(
            suffixes[order], starts, sizes, slots=concat_ranges(ends, num_moved)[starts]
        )

    def _form(
        self,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        self._group[suffixes] = np.repeat(slots, sizes)
        self._size[slots] = self._list_size[slots] = sizes
        self.ending_at[slots + sizes] = slots
        self._list_start[slots] = self._listed + starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)
