"""Approximate passage matching: a q-gram filter on diagonal bands, followed by banded alignment.

By the q-gram lemma, an occurrence of a passage of ``m`` characters with at most ``k`` edits preserves at
least ``m + 1 - q(k + 1)`` of its q-grams, and these lie on ``k + 1`` adjacent diagonals of the
item-by-text matrix. Diagonals are grouped into bins of width ``k + 1`` and a band is two adjacent bins, so
bands overlap and one of them contains the whole occurrence. The filter therefore has no false negatives.

Passages are sliding windows over an item, so an item's q-grams are indexed once and the threshold is
checked per window along each band. The lemma holds for any gram length: long grams select a few candidate
bands, and short grams then prune the passages that share only a phrase with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from millrace.llm.hashing import rolling_hashes
from millrace.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# Batch sizes that limit memory use: q-gram hits, characters scanned along bands, and bands being aligned.
HITS_AT_ONCE = 1 << 20
CHARS_AT_ONCE = 1 << 17
BANDS_AT_ONCE = 1 << 13


class PassageIndex:
    """A q-gram index over the passages of ``items`` (rows of code points), allowing ``edit_rate`` edits per character.

    Every window of ``passage_chars`` characters is a passage. If an item is shorter, or no length is given,
    the whole item is one passage. Passage ids are ordered by item and then by start offset.
    """

    def __init__(
        self,
        items: RaggedArray,
        q: int,
        edit_rate: float,
        passage_chars: int | None = None,
    ):
        self._items = items.with_values(items.values.astype(np.int32))
        self._q = q
        self._longest = int(items.lengths.max(initial=0))
        self._widths = np.minimum(items.lengths, passage_chars or self._longest)
        self._first_passages = lengths_to_offsets(items.lengths - self._widths + 1)
        self._budgets = np.floor(self._widths * edit_rate + 1e-9).astype(np.int64)
        self._needed = self._widths + 1 - q * (self._budgets + 1)
        if (self._needed < 1).any():
            raise ValueError(
                f"edits at a rate of {edit_rate} can spoil all {q}-grams of a passage; lower either"
            )
        self._bin_width = int(self._budgets.max(initial=0)) + 1
        self._widest = int(self._widths.max(initial=0))

        # The hash table stores no keys: a collision only adds a false hit, and alignment verifies every candidate.
        grams = concat_ranges(items.offsets[:-1], items.lengths - q + 1)
        self._bits = len(grams).bit_length() + 3
        slots = self._slots(items.values)[grams]
        grams = grams[np.argsort(slots, kind="stable")]
        self._slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._gram_item = items.row_at(grams).astype(np.int32)
        self._gram_place = (grams - items.offsets[self._gram_item]).astype(np.int32)

    def search(self, texts: RaggedArray) -> np.ndarray:
        """Return a (text, passage, minimum edit distance) row for each passage found within its edit budget."""
        # Pad each text so that no passage's band spans two texts. The padding value matches no character.
        padding = self._widest + 2 * self._bin_width
        starts = texts.offsets[:-1] + padding * np.arange(1, len(texts) + 1)
        padded = np.zeros(len(texts.values) + padding * (len(texts) + 1), np.int32)
        padded[concat_ranges(starts, texts.lengths)] = texts.values

        matches = [np.empty(0, np.int64)]
        num_passages = self._first_passages[-1]
        for items, diagonals, passage_starts in self._candidates(padded):
            edits = self._align(padded, items, diagonals, passage_starts)
            rows = (
                np.searchsorted(starts, diagonals + passage_starts + padding, "left")
                - 1
            )
            pairs = rows * num_passages + self._first_passages[items] + passage_starts
            matches.append(
                _distinct(
                    (pairs * self._bin_width + edits)[edits <= self._budgets[items]]
                )
            )
        pairs, edits = np.divmod(np.sort(np.concatenate(matches)), self._bin_width)
        best = find_runs(pairs)[0]
        return np.column_stack([*np.divmod(pairs[best], num_passages), edits[best]])

    def search_items(self, texts: RaggedArray) -> np.ndarray:
        """Return a (text, item, matched passage count, minimum edit distance) row for each matching text and item."""
        rows, passages, edits = self.search(texts).T
        items = np.searchsorted(self._first_passages, passages, "right") - 1
        run_starts, counts = find_runs(rows * len(self._items) + items)
        return np.column_stack(
            [
                rows[run_starts],
                items[run_starts],
                counts,
                np.minimum.reduceat(edits, run_starts),
            ]
        )

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        hashes = rolling_hashes(code_points, self._q)
        hashes ^= hashes >> np.uint64(32)
        return (hashes & np.uint64((1 << self._bits) - 1)).view(np.int64)

    def _candidates(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of alignment candidates as (item, first diagonal of the band, start offset in the item)."""
        for bands in self._dense_bands(text):
            for first, size in _batches(bands[-1] + self._widest, CHARS_AT_ONCE):
                passages = self._dense_passages(text, *bands[:, first : first + size])
                for start in range(0, passages.shape[1], BANDS_AT_ONCE):
                    yield passages[:, start : start + BANDS_AT_ONCE]

    def _dense_bands(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the bands in which at least one passage meets the q-gram threshold.

        Each band is (item, first diagonal, first start, number of starts), where the starts cover those passages.
        """
        slots = self._slots(text)
        slot_starts = self._slot_offsets[slots]
        counts = self._slot_offsets[slots + 1] - slot_starts
        positions = np.flatnonzero((counts > 0) & (text[: len(slots)] != 0))
        num_bins = (len(text) + self._longest) // self._bin_width + 2
        for first, size in _batches(counts[positions], HITS_AT_ONCE):
            # Extend each batch so that it fully contains any occurrence that starts in it.
            batch_end = positions[first + size - 1] + self._widest + self._bin_width
            batch = positions[first : np.searchsorted(positions, batch_end)]
            grams = concat_ranges(slot_starts[batch], counts[batch])
            gram_offsets = self._gram_place[grams]
            cells = self._gram_item[grams].astype(np.int64) * num_bins
            # Shift the diagonals to make them non-negative.
            cells += (
                np.repeat(batch + self._longest, counts[batch]) - gram_offsets
            ) // self._bin_width

            # Deduplicate hits so that each q-gram of an item counts once per bin, even in periodic text.
            hits = _distinct(cells * self._longest + gram_offsets)
            cells = hits // self._longest
            cell_starts, hit_counts = find_runs(cells)
            cells = cells[cell_starts]
            min_hits = self._needed[cells // num_bins]
            band_counts = hit_counts + np.append(
                np.where(cells[1:] == cells[:-1] + 1, hit_counts[1:], 0), 0
            )
            bands = np.union1d(
                cells[band_counts >= min_hits], cells[hit_counts >= min_hits] - 1
            )
            bands, starts, sizes = self._dense_starts(hits, bands, bands // num_bins)
            yield np.stack(
                [
                    bands // num_bins,
                    bands % num_bins * self._bin_width - self._longest,
                    starts,
                    sizes,
                ]
            )

    def _dense_starts(
        self, hits: np.ndarray, bands: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the bands with enough hits in one passage, and each band's range of starts as (first, count)."""
        hit_starts, hit_ends = np.searchsorted(
            hits, np.stack([bands, bands + 2]) * self._longest
        )
        band_idx = np.repeat(np.arange(len(bands)), hit_ends - hit_starts)
        gram_offsets = (
            hits[concat_ranges(hit_starts, hit_ends - hit_starts)] % self._longest
        )
        band_idx, gram_offsets = np.divmod(
            _distinct(band_idx * self._longest + gram_offsets), self._longest
        )

        # Given its first hit, a passage must extend far enough to include the hit that meets the threshold.
        items = items[band_idx]
        last_hit_idx = np.arange(len(gram_offsets)) + self._needed[items] - 1
        min_starts = np.maximum(
            gram_offsets.take(last_hit_idx, mode="clip")
            + self._q
            - self._widths[items],
            0,
        )
        max_starts = np.minimum(
            gram_offsets, self._items.lengths[items] - self._widths[items]
        )
        dense = np.flatnonzero(
            (last_hit_idx < np.searchsorted(band_idx, band_idx, "right"))
            & (min_starts <= max_starts)
        )
        first_idx, sizes = find_runs(band_idx[dense])
        first_idx, last_idx = dense[first_idx], dense[first_idx + sizes - 1]
        return (
            bands[band_idx[first_idx]],
            min_starts[first_idx],
            max_starts[last_idx] - min_starts[first_idx] + 1,
        )

    def _dense_passages(
        self,
        text: np.ndarray,
        items: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return (item, diagonal, start) for the passages in the bands that also meet the short-gram threshold."""
        q = max(1, self._q // 2)
        band_width = 2 * self._bin_width
        lengths = sizes + self._widths[items] + band_width
        item_chars = self._items.values.take(
            concat_ranges(self._items.offsets[items] + starts, lengths), mode="clip"
        )[:-band_width]
        text_chars = text.take(concat_ranges(diagonals + starts, lengths), mode="clip")
        has_match = np.zeros(len(item_chars) - q + 1, bool)
        for shift in range(band_width):
            is_equal = item_chars == text_chars[shift : shift + len(item_chars)]
            for _ in range(q - 1):
                is_equal = is_equal[:-1] & is_equal[1:]
            has_match |= is_equal

        cumulative_hits = lengths_to_offsets(has_match)
        offsets = lengths_to_offsets(lengths)
        window_starts = concat_ranges(offsets[:-1], sizes)
        num_grams = self._widths[items] - q + 1
        hit_counts = (
            cumulative_hits[window_starts + np.repeat(num_grams, sizes)]
            - cumulative_hits[window_starts]
        )
        window_starts = window_starts[
            hit_counts >= np.repeat(num_grams - q * self._budgets[items], sizes)
        ]
        bands = np.searchsorted(offsets, window_starts, "right") - 1
        return np.stack(
            [
                items[bands],
                diagonals[bands],
                starts[bands] + window_starts - offsets[bands],
            ]
        )

    def _align(
        self,
        text: np.ndarray,
        items: np.ndarray,
        diagonals: np.ndarray,
        places: np.ndarray,
    ) -> np.ndarray:
        """Compute each passage's minimum edit distance to any substring of the text, restricted to its band."""
        lengths = self._widths[items]
        starts = self._items.offsets[items] + places
        band_width = 2 * self._bin_width
        regions = text.take(
            diagonals + places + np.arange(self._widest + band_width)[:, None],
            mode="clip",
        )
        costs = np.zeros(
            (band_width, len(items)), np.min_scalar_type(self._widest + band_width)
        )
        edits = np.empty(len(items), np.int64)
        # The length of any run of insertions is a sum of these powers of two.
        gap_sizes = [1 << power for power in range((band_width - 1).bit_length())]
        for position in range(lengths.max()):
            item_chars = self._items.values.take(starts + position, mode="clip")
            prev_costs = costs
            costs = costs + (regions[position : position + band_width] != item_chars)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for gap in gap_sizes:
                np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
            if (is_complete := lengths == position + 1).any():
                edits[is_complete] = costs.min(axis=0)[is_complete]
        return edits


def _batches(sizes: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Return (first row, row count) for batches of consecutive rows whose sizes sum to about ``batch_size``."""
    return zip(*find_runs(lengths_to_offsets(sizes)[:-1] // batch_size))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_runs(values)[0]]
