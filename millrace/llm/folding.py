"""Text normalization that removes differences in case, punctuation and whitespace."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from millrace.llm.ragged import CharacterTable, RaggedArray

SPACE_CODE_POINT = ord(" ")


class TextNormalizer:
    """Case-folds text and keeps only characters in the given Unicode ``categories`` (``L``, ``M``, ``N``).

    Each run of other characters between words or after the last word is collapsed to a single space.
    """

    def __init__(self, categories: str):
        def normalize_character(character: str) -> int:
            if unicodedata.category(character)[0] not in categories:
                return SPACE_CODE_POINT
            return ord(min(character.casefold(), character.lower(), key=len)[0])

        self._fold = CharacterTable(normalize_character)

    def __call__(self, texts: pa.Array | list[str]) -> RaggedArray:
        """Return the normalized code points of each text."""
        code_points = RaggedArray.of_bytes(texts).code_points()
        normalized = self._fold(code_points.values)
        in_word = normalized != SPACE_CODE_POINT
        ends_word = np.append(False, in_word)[:-1] & ~code_points.edges()[:-1]
        return code_points.with_values(normalized).where(in_word | ends_word)
