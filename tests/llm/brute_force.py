"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def remove_repeats(texts, width):
    """Remove repeated ``width``-byte substrings, yielding each text's maximal removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + width]
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    for data in encoded:
        mask, span_end = [], 0
        for position in range(len(data)):
            if counts[data[position : position + width]] > 1:
                span_end = position + width
            mask.append(position < span_end)
        spans = [
            list(group)
            for is_removed, group in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        yield [(span[0], span[-1] + 1) for span in spans], remaining


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        }
        if words
        else set()
    )


def find_similar_pairs(sets, min_similarity):
    """Return the Jaccard similarity of each pair of sets at or above ``min_similarity``, keyed by index pair."""
    threshold = Fraction(str(min_similarity))
    indexed_sets = [
        (index, items, len(items)) for index, items in enumerate(sets) if items
    ]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a, m), (j, b, n) in combinations(indexed_sets, 2)
        if (overlap := len(a & b)) * threshold.denominator
        >= (m + n - overlap) * threshold.numerator
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def compute_text_stats(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_base_secrets(text):
    """Return detected secrets as (kind, start, end) tuples, ordered by start offset and then kind precedence."""
    text = text or ""
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *match.span())
        for match in re.finditer(pattern, text, re.A | re.I)
        if len(match[2]) >= 8
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(findings, key=lambda finding: finding[1])


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (passage_char != text_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)
