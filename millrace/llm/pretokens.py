"""Split texts into pre-tokens, the spans within which byte-pair encoding applies merges.

Both supported modes split at transitions between letters, numbers, whitespace and other characters,
so the boundaries for a batch of texts can be found with a few vectorised comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.ragged import CharacterTable, RaggedArray, lengths_to_offsets

LETTER, NUMBER, OTHER, SPACE = range(4)

# English contraction suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def kind_of(character: str) -> int:
    """Classify a character using the tokenizer library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for kind, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(split(example + character)) == 1:
            return kind
    return SPACE


class PreTokenizer:
    """With ``keep_space``, a space joins the next pre-token. Otherwise whitespace is dropped and digits are split."""

    def __init__(self, keep_space: bool):
        self.keep_space = keep_space
        self._kinds = CharacterTable(kind_of)

    def split(self, texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of the UTF-8 ``texts`` as one ordered array, and each text's offsets into it."""
        characters = texts.code_points()
        code_points = characters.values
        is_text_boundary = characters.edges()
        kinds = self._kinds(code_points).astype(np.uint8)
        split_mask = is_text_boundary.copy()
        split_mask[1:-1] |= kinds[1:] != kinds[:-1]
        if self.keep_space:
            last_spaces = np.flatnonzero(
                (kinds == SPACE) & split_mask[1:] & ~is_text_boundary[1:]
            )
            split_mask[last_spaces] = True
            split_mask[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        else:
            split_mask[:-1] |= kinds == NUMBER
        _split_contractions(characters, split_mask)

        boundaries = np.flatnonzero(split_mask)
        pretokens = RaggedArray(code_points, boundaries).utf8().to_binary()
        offsets = np.searchsorted(boundaries, characters.offsets)
        if self.keep_space:
            return pretokens, offsets
        non_space_mask = kinds[boundaries[:-1]] != SPACE
        return (
            pretokens.filter(non_space_mask),
            lengths_to_offsets(non_space_mask)[offsets],
        )


def _split_contractions(characters: RaggedArray, split_mask: np.ndarray) -> None:
    apostrophes = np.flatnonzero((characters.values == ord("'")) & split_mask[:-1])
    remaining_chars = (
        characters.offsets[characters.row_at(apostrophes) + 1] - apostrophes
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_chars > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[characters.values[matches + offset] == ord(letter)]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True
