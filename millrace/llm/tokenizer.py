"""A vectorized byte-pair encoding (BPE) tokenizer loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import normalizers

from millrace.llm.merging import MergeTable
from millrace.llm.pretokens import PreTokenizer
from millrace.llm.ragged import RaggedArray, lengths_to_offsets

ID_TYPE = "<u4"

# Required settings for each of the two supported tokenizer types.
BYTE_LEVEL_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
    "decoder": {"type": "ByteLevel"},
}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_LEVEL_CONFIG = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {"pattern": {"Regex": WORD_PATTERN}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
    "decoder": None,
}
SUPPORTED_MODEL_CONFIG = {
    "type": "BPE",
    "dropout": None,
    "continuing_subword_prefix": None,
    "ignore_merges": False,
}
SUPPORTED_ADDED_TOKEN_CONFIG = {
    "single_word": False,
    "lstrip": False,
    "rstrip": False,
    "normalized": False,
}

# UTF-8 lead bytes for U+0300 and above. Text without them is already in NFC and needs no special casing rules.
NON_LATIN_LEAD_BYTE = re.compile(rb"[\xcc-\xff]")

# Each task caches the token ids of the pre-tokens it has merged, and clears the cache when it exceeds this size.
MAX_REMEMBERED_BYTES = 48 << 20
BYTES_PER_ENTRY = 120


class Tokenizer:
    """Encodes and decodes like the ``tokenizers`` library with ``add_special_tokens=False``.

    Special token strings within a text are encoded as a single token. Raises ``ValueError`` unless the
    file describes a byte-level or lowercasing word-level BPE tokenizer.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._byte_level = _matches_config(config, BYTE_LEVEL_CONFIG)
        is_supported = _matches_config(model, SUPPORTED_MODEL_CONFIG) and all(
            _matches_config(token, SUPPORTED_ADDED_TOKEN_CONFIG)
            for token in added_tokens
        )
        if not (
            is_supported
            and (self._byte_level or _matches_config(config, WORD_LEVEL_CONFIG))
        ):
            raise ValueError(
                f"{path} is neither a plain byte-level nor a plain word-level BPE tokenizer"
            )

        vocab, alphabet = model["vocab"], _byte_alphabet()
        self._inner_ids = np.array([vocab[char] for char in alphabet], ID_TYPE)
        self._final_ids = np.array(
            [vocab[char + (model["end_of_word_suffix"] or "")] for char in alphabet],
            ID_TYPE,
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            *np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], ID_TYPE)
            .reshape(-1, 3)
            .T
        )
        self._pretokenizer = PreTokenizer(keep_space=self._byte_level)
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

        self._special_ids = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                token.translate(byte_decoder).encode("latin-1")
                if self._byte_level
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token_id: content for content, token_id in self._special_ids.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        sequences, indices = self._merge(texts)
        return indices.with_values(sequences.lengths[indices.values]).sums()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as little-endian unsigned 32-bit integers."""
        sequences, indices = self._merge(texts)
        ids = sequences.take(indices.values)
        return (
            RaggedArray(ids.values, ids.offsets[indices.offsets])
            .to_binary()
            .to_pylist()
        )

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each row of packed token ids to text. Word-level tokens are joined with spaces."""
        ids = RaggedArray.of_bytes(packed_ids, ID_TYPE)
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._spellings.take(ids.values)
        )
        joined = pc.binary_join(
            tokens, pa.scalar(b"" if self._byte_level else b" ", pa.large_binary())
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _merge(self, texts: Sequence[bytes]) -> tuple[RaggedArray, RaggedArray]:
        """Return the token id sequence of each distinct pre-token, and each text as indices into those sequences."""
        splits = [self._special.split(text) for text in texts]
        segments = [segment for split in splits for segment in split[::2]]
        special_ids = np.array(
            [self._special_ids[token] for split in splits for token in split[1::2]],
            ID_TYPE,
        )
        segment_offsets = lengths_to_offsets([len(split) // 2 + 1 for split in splits])

        normalized = (
            segments
            if self._byte_level
            else [_normalize_nfc_lowercase(segment) for segment in segments]
        )
        pretokens, offsets = self._pretokenizer.split(RaggedArray.of_bytes(normalized))
        encoded = pc.dictionary_encode(pretokens)
        distinct = self._symbols_of(encoded.dictionary)

        # Each special token is a sequence of length one. One precedes every segment except the first of a text.
        lengths = np.concatenate(
            [distinct.lengths, np.ones(len(special_ids), np.int64)]
        )
        sequences = RaggedArray(
            np.concatenate([distinct.values, special_ids]), lengths_to_offsets(lengths)
        )
        special_rows = np.arange(len(distinct), len(sequences))
        indices = np.insert(
            encoded.indices.to_numpy(),
            np.delete(offsets, segment_offsets),
            special_rows,
        )
        special_offsets = segment_offsets - np.arange(len(segment_offsets))
        return sequences, RaggedArray(
            indices, offsets[segment_offsets] + special_offsets
        )

    def _symbols_of(self, pretokens: pa.Array) -> RaggedArray:
        """Return the token ids for each of the distinct ``pretokens``, applying BPE merges only on cache misses."""
        if self._remembered_bytes > MAX_REMEMBERED_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        cache_keys = pretokens.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            list(map(self._remembered.get, cache_keys)), pa.large_binary()
        )
        if packed_ids.null_count:
            is_miss = packed_ids.is_null()
            uncached = RaggedArray.of_bytes(pretokens.filter(is_miss))
            symbols = self._inner_ids[uncached.values]
            symbols[uncached.offsets[1:] - 1] = self._final_ids[
                uncached.values[uncached.offsets[1:] - 1]
            ]
            merged = self._merges.apply(uncached.with_values(symbols)).to_binary()
            self._remembered.update(
                zip(
                    cache_keys[np.asarray(is_miss)],
                    merged.to_numpy(zero_copy_only=False),
                )
            )
            self._remembered_bytes += (
                uncached.values.nbytes + merged.nbytes + BYTES_PER_ENTRY * len(merged)
            )
            packed_ids = pc.replace_with_mask(packed_ids, is_miss, merged)
        return RaggedArray.of_bytes(packed_ids, ID_TYPE)


def _matches_config(value: object, wanted: object) -> bool:
    """Return whether a JSON value matches ``wanted``, ignoring extra keys. Null, false and empty are equivalent."""
    if isinstance(wanted, dict):
        return isinstance(value, dict) and all(
            _matches_config(value.get(key), expected)
            for key, expected in wanted.items()
        )
    if isinstance(wanted, list):
        return (
            isinstance(value, list)
            and len(value) == len(wanted)
            and all(map(_matches_config, value, wanted))
        )
    return (value or None) == (wanted or None)


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character. Visible Latin-1 bytes map to themselves, the rest to U+0100 onward."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        )
        for byte in range(256)
    ]


def _normalize_nfc_lowercase(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    if not NON_LATIN_LEAD_BYTE.search(text):
        return text.decode().lower().encode()
    return (
        normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        .normalize_str(text.decode())
        .encode()
    )
