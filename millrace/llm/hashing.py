"""Vectorised 64-bit hashing of array slices. Equal slices have equal hashes regardless of position."""

from __future__ import annotations

import numpy as np

# Any odd number has an inverse modulo 2**64. This one is 2**64 divided by the golden ratio.
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of every full window ``values[i:i + width]``. Callers should use the high bits."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    sums = _prefix_sums(values)
    hashes = sums[width:] - sums[:-width]
    hashes *= _powers(INVERSE_BASE, len(hashes))
    return hashes


def slice_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the hash of ``values[start:end]`` for each pair of start and end offsets."""
    sums = _prefix_sums(values)
    return mix64((sums[ends] - sums[starts]) * _powers(INVERSE_BASE, len(sums))[starts])


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    terms = _powers(BASE, len(values) + 1)
    # Add one so that zero bytes affect the hash.
    terms[1:] *= values.astype(np.uint32) + np.uint32(1)
    return np.cumsum(terms, out=terms)


def _powers(base: int, count: int) -> np.ndarray:
    """Return powers 1 to ``count`` of ``base``, computed as the outer product of two short power tables."""
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = np.ones(count // len(low) + 1, np.uint64)
    high[1:] = low[-1]
    return np.multiply.outer(np.cumprod(high), low).ravel()[:count]
