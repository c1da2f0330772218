"""Vectorized word shingling and signature generation for Jaccard similarity joins."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from millrace.llm.hashing import mix64, slice_hashes
from millrace.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def shingle_sets(texts: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words. A text with no words yields none.
    """
    is_word_byte = ~IS_WHITESPACE[texts.values]
    boundaries = texts.edges()
    boundaries[1:-1] |= is_word_byte[1:] != is_word_byte[:-1]
    starts = np.flatnonzero(is_word_byte & boundaries[:-1])
    ends = np.flatnonzero(is_word_byte & boundaries[1:]) + 1
    hashes = RaggedArray(
        slice_hashes(ASCII_LOWER[texts.values], starts, ends),
        np.searchsorted(starts, texts.offsets),
    )

    widths = np.minimum(hashes.lengths, shingle_size)
    counts = np.where(widths > 0, hashes.lengths - widths + 1, 0)
    shingle_starts = concat_ranges(hashes.offsets[:-1], counts)
    widths = np.repeat(widths, counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for i in range(shingle_size):
        shingles = np.where(
            i < widths,
            mix64(shingles + hashes.values.take(shingle_starts + i, mode="clip")),
            shingles,
        )

    sorted_shingles = RaggedArray(shingles, lengths_to_offsets(counts))
    for row in sorted_shingles:
        row.sort()
    is_first_occurrence = sorted_shingles.edges()[:-1]
    is_first_occurrence[1:] |= shingles[1:] != shingles[:-1]
    return sorted_shingles.where(is_first_occurrence)


@dataclass(frozen=True)
class Signatures:
    """Signature hashes, with one entry per set and size band in which that set could have a match."""

    rows: np.ndarray
    bands: np.ndarray
    spare: np.ndarray
    hashes: RaggedArray


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity and the bounds it implies for given set sizes. Uses integer arithmetic only."""

    ratio: Fraction

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(Fraction(similarity).limit_denominator(1_000_000))

    def is_reached(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.ratio.denominator
            >= (size_sum - overlap) * self.ratio.numerator
        )

    def signatures(self, sets: RaggedArray) -> Signatures:
        """Compute signatures such that two similar sets share more than ``spare`` of them in the larger set's band.

        Band ``b`` covers set sizes with bit length ``b``. Each band splits the shingle hash space into a fixed
        number of buckets, and a signature hashes a set's shingles in one bucket. Each shingle in the symmetric
        difference changes one signature, so if both sets emit their largest buckets, and more of them than the
        maximum number of differences, the surplus must match. Buckets hold several shingles, so chance matches
        are rare.
        """
        non_empty_rows = np.flatnonzero(sets.lengths)
        sizes = sets.lengths[non_empty_rows]
        min_band = _bit_lengths(sizes)
        band_counts = _bit_lengths(sizes + self._most_differences(sizes)) - min_band + 1
        rows = np.repeat(non_empty_rows, band_counts)
        bands = concat_ranges(min_band, band_counts)
        sizes = sets.lengths[rows]

        # Use more buckets than the band's largest set emits, so every set can skip its sparsest buckets.
        num_buckets = self._listed((1 << bands) - 1) * 5 // 4 + 8
        offsets = lengths_to_offsets(num_buckets)
        shingles = sets.take(rows).values
        bucket_ids = np.repeat(offsets[:-1], sizes) + (
            (shingles >> 33).view(np.int64) * np.repeat(num_buckets, sizes) >> 31
        )
        bucket_hashes = mix64(concat_ranges(bands << 32, num_buckets))
        np.add.at(bucket_hashes, bucket_ids, shingles)

        entry_ids = np.repeat(np.arange(len(rows)), num_buckets)
        largest_first = np.argsort(
            (entry_ids << 32) - np.bincount(bucket_ids, minlength=len(entry_ids)),
            kind="stable",
        )
        num_signatures = self._listed(sizes)
        hashes = bucket_hashes[
            largest_first[concat_ranges(offsets[:-1], num_signatures)]
        ].view(np.int64)
        min_match_size = -(-sizes * self.ratio.numerator // self.ratio.denominator)
        return Signatures(
            rows,
            bands,
            self._surplus(min_match_size),
            RaggedArray(hashes, lengths_to_offsets(num_signatures)),
        )

    def _most_differences(self, sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (self.ratio.denominator - self.ratio.numerator)
            // self.ratio.numerator
        )

    def _surplus(self, sizes: np.ndarray) -> np.ndarray:
        return self._most_differences(sizes) // 4 + 1

    def _listed(self, sizes: np.ndarray) -> np.ndarray:
        return self._most_differences(sizes) + 1 + self._surplus(sizes)


def _bit_lengths(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)
