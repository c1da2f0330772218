"""Suffix automata and vectorized greedy longest-match parsing of texts into phrases."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from millrace.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Texts are split into lanes of this many bytes and parsed in lockstep. Each lane starts a new phrase.
LANE_BYTES = 256

# Pads the last lane of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF


@dataclass(frozen=True)
class Lanes:
    """Texts split into lanes. ``steps[i]`` holds byte ``i`` of every lane; ``offsets`` holds each text's first lane."""

    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> Lanes:
        offsets = lengths_to_offsets(-(-texts.lengths // LANE_BYTES))
        padded = np.full(offsets[-1] * LANE_BYTES, PADDING, np.uint8)
        padded[concat_ranges(offsets[:-1] * LANE_BYTES, texts.lengths)] = texts.values
        return cls(np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T), offsets)


class SuffixAutomaton:
    """The minimal suffix automaton of ``sample``, whose paths are exactly its substrings (Blumer et al., 1985).

    It is stored, and serialized to executors, as a list of at most three transitions per sample byte.
    """

    def __init__(self, sample: bytes):
        transitions = [{}]
        suffix_link = [-1]
        max_length = [0]
        last = 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte], state = last, suffix_link[state]
            if state < 0:
                continue
            next_state = transitions[state][byte]
            if max_length[next_state] == max_length[state] + 1:
                suffix_link[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            max_length.append(max_length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(byte) == next_state:
                transitions[state][byte], state = clone, suffix_link[state]

        self.sample_bytes = len(sample)
        self.states = len(transitions)
        edges = [
            (state, byte, target)
            for state, row in enumerate(transitions)
            for byte, target in row.items()
        ]
        self.transitions = np.array(edges, np.int32).reshape(-1, 3)


class PhraseCounter:
    """A dense transition table in which a byte that cannot extend the current phrase starts a new one.

    Each entry is twice the row offset of the next state, plus one if the transition starts a new phrase.
    """

    def __init__(self, automaton: SuffixAutomaton):
        sources, labels, targets = automaton.transitions.T
        alphabet = np.unique(labels)
        unknown_column = len(alphabet)
        padding_column = len(alphabet) + 1
        width = len(alphabet) + 2
        self._columns = np.full(256, unknown_column, np.int32)
        self._columns[alphabet], self._columns[PADDING] = (
            np.arange(len(alphabet)),
            padding_column,
        )

        # Add a dead state with no transitions. Every lane starts in it, and unknown bytes lead to it.
        self._dead_end = automaton.states * width
        restarts = np.full(width, self._dead_end, np.int32)
        restarts[self._columns[labels[sources == 0]]] = targets[sources == 0] * width
        table = np.tile(2 * restarts + 1, (automaton.states + 1, 1))
        table[sources, self._columns[labels]] = 2 * width * targets
        table[:, padding_column] = 2 * width * np.arange(len(table))
        self._table = table.ravel()

    def count(self, lanes: Lanes) -> np.ndarray:
        """Return the number of phrases in each text's greedy longest-match parse."""
        row_offsets = np.full(lanes.steps.shape[1], self._dead_end, np.int32)
        phrase_counts = np.zeros_like(row_offsets)
        for step in lanes.steps:
            entries = self._table.take(row_offsets + self._columns.take(step))
            phrase_counts += entries & 1
            row_offsets = entries >> 1
        return RaggedArray(phrase_counts, lanes.offsets).sums()
