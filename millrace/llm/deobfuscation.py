"""Restore obfuscated words using noisy-channel decoding.

Each span that looks obfuscated becomes a lattice: every observed character has candidate decodings, each
with a channel cost for the obfuscation it implies. Viterbi decoding finds the path that minimizes the sum
of the channel costs and the character language model costs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

from millrace.llm.character_model import ORDER, WORD_START, CharacterModel
from millrace.llm.ragged import CharacterTable

# Maps each leetspeak symbol to the letters it can represent. An asterisk masks any vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel costs, as negative log probabilities, for: a symbol substituted for a letter, an extra repeated character,
# a separator inside a word, a separator that ends a word, and a symbol that is only noise.
LOOKALIKE_COST = 1.0
REPEAT_COST = 2.0
SPACING_COST = 0.5
WORD_BREAK_COST = 4.0
NOISE_COST = 7.0

# A doubled letter is treated as normal spelling unless its language model cost exceeds this threshold.
ODD_DOUBLE_COST = 7.0

LOOKALIKE_SYMBOL = f"[{re.escape(''.join(LOOKALIKES))}]"
LETTER = r"[^\W\d_]"
GLYPH = f"(?:{LETTER}|{LOOKALIKE_SYMBOL})"
OBFUSCATION_PATTERN = re.compile(
    rf"""(?<!{GLYPH})(?:
        (?P<spaced> {GLYPH} (?: [ ._/-]{{1,2}} {GLYPH} (?![^\W_]) ){{2,}} )
      | (?P<mixed> (?: {LOOKALIKE_SYMBOL}++ {LETTER} | {LETTER}++ (?! [!*|+]++ (?!{GLYPH}) ) {LOOKALIKE_SYMBOL} ) {GLYPH}*+ )
      | (?P<doubled> {LETTER}*? (?P<letter> {LETTER} ) (?P=letter) {LETTER}*+ )
    )""",
    re.VERBOSE,
)
DOUBLED_CHAR_PATTERN = re.compile(r"(.)(?=\1)")

IS_LETTER, IS_SIGN = 1, 2

CACHE_SIZE = 100_000


class Deobfuscator:
    """Reverses leetspeak (``1d10t``), spacing (``i d i o t``, ``i.d.i.o.t``) and repetition (``idiooot``)."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._kinds = CharacterTable(_classify_character)
        self._cost: Callable[[str], float] | None = None
        self._restored: Callable[[str], str] | None = None

    def restore(self, text: str) -> str:
        """Lowercase the text and replace each span that looks obfuscated with its most likely decoding."""
        if self._restored is None:
            self._cost, self._restored = lru_cache(CACHE_SIZE)(
                self._model.cost
            ), lru_cache(CACHE_SIZE)(self._restore)
        text, parts, last_end = text.lower(), [], 0
        for start in self._possible_starts(text):
            if start >= last_end and (match := OBFUSCATION_PATTERN.match(text, start)):
                parts += [text[last_end:start], self._restored(match[0])]
                last_end = match.end()
        return "".join([*parts, text[last_end:]])

    def _possible_starts(self, text: str) -> list[int]:
        """Return the start offsets of the few words that may be obfuscated.

        These contain a lookalike symbol or an unlikely doubled letter, or are the first of two
        consecutive single-character words.
        """
        padded = f"{WORD_START}{text} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        char_types = self._kinds(code_points)
        starts, ends = (
            (np.flatnonzero((char_types[1:] > 0) != (char_types[:-1] > 0)) + 1)
            .reshape(-1, 2)
            .T
        )
        is_single_char = ends - starts == 1
        is_candidate = is_single_char & np.roll(is_single_char, -1)
        is_candidate[np.searchsorted(ends, np.flatnonzero(char_types == IS_SIGN))] = (
            True
        )

        repeat_ends = (
            np.flatnonzero(
                (code_points[1:] == code_points[:-1]) & (char_types[1:] == IS_LETTER)
            )
            + 2
        )
        word_indices = np.searchsorted(ends, repeat_ends)
        spans = zip(
            np.maximum(repeat_ends - ORDER, starts[word_indices]).tolist(),
            repeat_ends.tolist(),
        )
        is_candidate[
            word_indices[
                [
                    self._cost(padded[start:end].rjust(ORDER)) > ODD_DOUBLE_COST
                    for start, end in spans
                ]
            ]
        ] = True
        return (starts[is_candidate] - len(WORD_START)).tolist()

    def _restore(self, observed: str) -> str:
        if observed.isalpha():
            padded = WORD_START + observed
            repeat_ngrams = (
                padded[match.end() : match.end() + ORDER]
                for match in DOUBLED_CHAR_PATTERN.finditer(observed)
            )
            return (
                self._decode(observed)
                if any(self._cost(ngram) > ODD_DOUBLE_COST for ngram in repeat_ngrams)
                else observed
            )
        return self._decode(observed) if any(map(str.isalpha, observed)) else observed

    def _decode(self, observed: str) -> str:
        """Run Viterbi decoding, keeping only the lowest-cost path for each language model context."""
        paths = {WORD_START: (0.0, None)}
        for candidates in _build_lattice(observed):
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for letter, channel_cost in candidates:
                    if not letter or (letter == " " and context == WORD_START):
                        next_context = context
                        path = (cost + channel_cost, backpointer)
                    else:
                        next_context = (
                            WORD_START if letter == " " else context[1:] + letter
                        )
                        path = (
                            cost + channel_cost + self._cost(context + letter),
                            (letter, backpointer),
                        )
                    if (
                        next_context not in next_paths
                        or path[0] < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = path
            paths = next_paths

        letters, (_, backpointer) = [], paths[WORD_START]
        while backpointer:
            letter, backpointer = backpointer
            letters.append(letter)
        return "".join(reversed(letters)).strip()


def _classify_character(character: str) -> int:
    return (
        IS_SIGN
        if character in LOOKALIKES
        else IS_LETTER if re.match(LETTER, character) else 0
    )


def _build_lattice(observed: str) -> Iterator[list[tuple[str, float]]]:
    """Yield (candidate, cost) pairs for each observed character. A candidate is a letter, a word break or a deletion."""
    last_letter_pos = max(
        pos for pos, character in enumerate(observed) if character.isalpha()
    )
    for pos, character in enumerate(observed):
        if character.isalpha():
            candidates = [(character, 0.0)]
        elif character in LOOKALIKES:
            candidates = [(letter, LOOKALIKE_COST) for letter in LOOKALIKES[character]]
            is_punctuation = pos > last_letter_pos and not character.isdigit()
            candidates += [
                ("", NOISE_COST),
                (" ", LOOKALIKE_COST if is_punctuation else NOISE_COST),
            ]
        else:
            candidates = [("", SPACING_COST), (" ", WORD_BREAK_COST)]
        yield (
            [*candidates, ("", REPEAT_COST)]
            if pos and character == observed[pos - 1]
            else candidates
        )
    yield [(" ", 0.0)]
