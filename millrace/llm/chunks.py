"""Content-defined chunking of texts and merging of the per-chunk token ids."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np

from millrace.llm.hashing import rolling_hashes
from millrace.llm.ragged import RaggedArray

# A chunk boundary depends only on this many preceding bytes, so an edit moves only nearby boundaries.
HASH_WINDOW_BYTES = 32

# Lookup table of the bytes that can start a whitespace character in UTF-8.
IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))

# The first repair window covers the word at the chunk boundary and one intact word on either side.
INITIAL_WINDOW_RADIUS = 2

Encode = Callable[[Sequence[bytes]], list[bytes]]


def split_chunks(texts: RaggedArray, mean_bytes: int) -> list[list[bytes]]:
    """Split UTF-8 texts between characters where the rolling hash is in the lowest ``1 / mean_bytes`` of its range."""
    data = texts.values
    cuts = (
        np.flatnonzero(
            rolling_hashes(data[:-1], HASH_WINDOW_BYTES) <= (2**64 - 1) // mean_bytes
        )
        + HASH_WINDOW_BYTES
    )
    cuts = cuts[
        (cuts - texts.offsets[texts.row_at(cuts)] >= HASH_WINDOW_BYTES)
        & ((data[cuts] & 0xC0) != 0x80)
    ]
    # Enforce a minimum gap between cut points, or periodic text could be split at every repetition.
    cuts = cuts[np.diff(cuts, prepend=0) >= min(HASH_WINDOW_BYTES, mean_bytes // 2)]
    bounds = np.union1d(cuts, texts.offsets)
    buffer = data.tobytes()
    chunks = [buffer[start:end] for start, end in pairwise(bounds.tolist())]
    return [
        chunks[first:last]
        for first, last in pairwise(np.searchsorted(bounds, texts.offsets).tolist())
    ]


class ChunkedText:
    """A text and the packed token ids of its independently encoded chunks, which may be wrong near chunk boundaries."""

    def __init__(self, chunks: Sequence[bytes], ids: Sequence[bytes]):
        self.text, self.ids = b"".join(chunks), ids
        self.bounds = [0, *accumulate(map(len, chunks))]
        data = np.frombuffer(self.text, np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        self._word_starts = np.concatenate(
            [[0], spaces[~IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]], [len(data)]]
        )

    def windows(self, radius: int) -> list[list[int]]:
        """Return byte ranges of ``radius`` word starts on each side of every chunk boundary, merging any that touch."""
        next_words = np.searchsorted(self._word_starts, self.bounds[1:-1])
        starts = self._word_starts.take(next_words - radius, mode="clip").tolist()
        ends = self._word_starts.take(next_words + radius - 1, mode="clip").tolist()
        merged = []
        for start, end in zip(starts, ends):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = end
            else:
                merged.append([start, end])
        return merged

    def probes(self, windows: list[list[int]]) -> Iterator[bytes]:
        """Yield three slices to encode per window: its first-chunk overlap, the full window, and its last-chunk overlap."""
        for start, end in windows:
            first, last = self._chunks_at(start, end)
            yield self.text[start : self.bounds[first + 1]]
            yield self.text[start:end]
            yield self.text[self.bounds[last] : end]

    def splice(
        self, windows: list[list[int]], encoded_probes: Sequence[bytes]
    ) -> bytes | None:
        """Return the token ids of the full text, or None if any window's edge tokens do not match its chunks."""
        parts = list(self.ids[:1])
        for (start, end), tail, window_ids, head in zip(
            windows, encoded_probes[::3], encoded_probes[1::3], encoded_probes[2::3]
        ):
            left = parts.pop()
            right = self.ids[self._chunks_at(start, end)[1]]
            left_matches = start == 0 or (
                tail[:4] == window_ids[:4] and left.endswith(tail)
            )
            right_matches = end == len(self.text) or (
                head[-4:] == window_ids[-4:] and right.startswith(head)
            )
            if not (left_matches and right_matches):
                return None
            parts += [left[: len(left) - len(tail)], window_ids, right[len(head) :]]
        return b"".join(parts)

    def _chunks_at(self, start: int, end: int) -> tuple[int, int]:
        return bisect_right(self.bounds, start) - 1, bisect_left(self.bounds, end) - 1


def repair_chunk_boundaries(
    texts: Sequence[ChunkedText], encode: Encode
) -> list[bytes]:
    """Return the packed token ids of each full text, corrected at chunk boundaries.

    A window around each boundary is re-encoded and replaces the per-chunk ids once its edge tokens match
    theirs exactly. The window doubles until they match, at worst covering the full text. Windows end at
    word starts, which no pre-token of a supported tokenizer crosses, so a match guarantees correct ids.
    """
    results: list[bytes | None] = [None] * len(texts)
    radius = INITIAL_WINDOW_RADIUS
    while windows := {
        row: texts[row].windows(radius)
        for row, ids in enumerate(results)
        if ids is None
    }:
        encoded_probes = iter(
            encode(
                [
                    probe
                    for row, spans in windows.items()
                    for probe in texts[row].probes(spans)
                ]
            )
        )
        for row, spans in windows.items():
            results[row] = texts[row].splice(
                spans, [next(encoded_probes) for _ in range(3 * len(spans))]
            )
        radius *= 2
    return results
