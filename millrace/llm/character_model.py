"""A character n-gram language model trained on the words of a corpus."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import storage
from millrace.llm.folding import SPACE_CODE_POINT, TextNormalizer
from millrace.llm.frames import Columns, map_batches, batch_slices, stage, sanitize_text
from millrace.llm.hashing import rolling_hashes
from millrace.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from millrace.operators.frames import aggregate

# Each character is predicted from the previous ORDER - 1. Words are left-padded with spaces and end with one space.
ORDER = 4
WORD_START = " " * (ORDER - 1)

# Uniform prior probability of a character, used as the base case for interpolation.
UNSEEN_PROBABILITY = 1 / 256

# N-gram counts are pre-aggregated over this many bytes of text before the shuffle.
COUNT_BATCH_BYTES = 16 << 20

# A stored model is read in pages of this many rows (about 1 MB in memory). Tasks keep pages in an LRU cache.
ROWS_PER_PAGE = 20_000
MAX_CACHED_PAGES = 128


class CharacterModel:
    """Witten-Bell interpolation of all orders up to ``ORDER``, built from the highest-order n-gram counts."""

    def __init__(self, counts: Mapping[str, int]):
        self._counts, self._totals = Counter(), Counter()
        for ngram, count in counts.items():
            for start in range(ORDER):
                self._counts[ngram[start:]] += count
                self._totals[ngram[start:-1]] += count
        self._choices = Counter(ngram[:-1] for ngram in self._counts)

    def cost(self, ngram: str) -> float:
        """Return the negative log probability of the last character given the preceding ones."""
        probability = UNSEEN_PROBABILITY
        for start in reversed(range(len(ngram))):
            total, num_distinct = self._followers(ngram[start:-1])
            if num_distinct:
                probability = (
                    self._count(ngram[start:]) + num_distinct * probability
                ) / (total + num_distinct)
        return -math.log(probability)

    def _count(self, ngram: str) -> int:
        return self._counts[ngram]

    def _followers(self, context: str) -> tuple[int, int]:
        """Return the total and distinct counts of characters observed after ``context``."""
        return self._totals[context], self._choices[context]


class StoredCharacterModel(CharacterModel):
    """A model built from ``gram`` and ``n`` columns, stored as sorted Parquet in the shared folder and read by page."""

    def __init__(self, counts: DataFrame):
        suffixes = counts.selectExpr(
            f"explode(transform(sequence(1, {ORDER}), at -> substr(gram, at))) AS gram",
            "n",
        )
        # Emit two rows per n-gram: its own count and its contribution to the counts of its context.
        entries = aggregate(suffixes, "gram", n="sum(n)").selectExpr(
            "stack(2, gram, n, 0L, 0L, left(gram, length(gram) - 1), 0L, n, 1L) AS (gram, n, total, choices)"
        )
        table = stage(
            aggregate(
                entries, "gram", n="sum(n)", total="sum(total)", choices="sum(choices)"
            )
        )

        spark = counts.sparkSession
        folder = storage.new_run_folder(spark, "characters")
        table.orderBy("gram").write.option("maxRecordsPerFile", ROWS_PER_PAGE).parquet(
            folder
        )
        file_ngrams = spark.read.parquet(storage.escape_glob(folder)).selectExpr(
            "_metadata.file_name AS file", "gram"
        )
        pages = (
            aggregate(file_ngrams, "file", gram="min(gram)").toArrow().sort_by("gram")
        )
        self._folder = storage.to_uri(spark, folder)
        self._files = pages["file"].to_pylist()
        self._first_grams = pages["gram"].to_pylist()

    def _count(self, ngram: str) -> int:
        return self._row(ngram)[0]

    def _followers(self, context: str) -> tuple[int, int]:
        return self._row(context)[1:]

    def _row(self, ngram: str) -> tuple[int, int, int]:
        if page := bisect_right(self._first_grams, ngram):
            ngrams, stats = _read_page(f"{self._folder}/{self._files[page - 1]}")
            row = ngrams.searchsorted(ngram, "right") - 1
            if str(ngrams[row]) == ngram:
                return tuple(stats[row].tolist())
        return 0, 0, 0


def train_character_model(docs: DataFrame, max_grams: int = 200_000) -> CharacterModel:
    """Train a model on the character n-grams of every word in ``text``, without pruning.

    A model with up to ``max_grams`` distinct n-grams is sent to every task. A larger one is stored in the
    shared folder, which tasks must then be able to read through Arrow. Both give the same costs.
    """
    normalizer = TextNormalizer("LM")

    def count_batch(batch: pa.RecordBatch) -> Columns:
        slice_counts = pa.concat_tables(
            _count_ngrams(normalizer(batch["text"][rows]))
            for rows in batch_slices(batch["text"])
        )
        totals = slice_counts.group_by("gram", use_threads=False).aggregate(
            [("n", "sum")]
        )
        return [totals["gram"].combine_chunks(), totals["n_sum"].combine_chunks()]

    partial_counts = map_batches(
        docs.select(sanitize_text()),
        count_batch,
        "gram string, n long",
        portion_bytes=COUNT_BATCH_BYTES,
    )
    totals = stage(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")))
    if totals.count() > max_grams:
        return StoredCharacterModel(totals)
    counts = totals.toArrow()
    return CharacterModel(
        dict(zip(counts["gram"].to_pylist(), counts["n"].to_pylist()))
    )


def split_words(normalized: RaggedArray) -> pa.LargeListArray:
    """Split each normalized text into words."""
    is_letter = normalized.values != SPACE_CODE_POINT
    starts = np.flatnonzero(
        is_letter & (normalized.edges()[:-1] | np.append(False, ~is_letter)[:-1])
    )
    words = (
        RaggedArray(normalized.values, np.append(starts, len(is_letter)))
        .where(is_letter)
        .utf8()
        .to_binary()
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(starts, normalized.offsets), words.view(pa.large_string())
    )


@lru_cache(MAX_CACHED_PAGES)
def _read_page(uri: str) -> tuple[np.ndarray, np.ndarray]:
    # Hadoop and Arrow have different names for the S3 scheme.
    file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    with file_system.open_input_file(path) as file:
        ngrams, *stats = pq.ParquetFile(file).read(use_threads=False).columns
    return np.array(ngrams.to_pylist(), f"U{ORDER}"), np.column_stack(
        [column.to_numpy() for column in stats]
    )


def _count_ngrams(normalized: RaggedArray) -> pa.Table:
    unique_words, frequencies = pc.value_counts(
        split_words(normalized).flatten()
    ).flatten()
    words = RaggedArray.of_bytes(unique_words).code_points()
    starts = lengths_to_offsets(words.lengths + ORDER)
    padded = np.full(starts[-1], SPACE_CODE_POINT, np.uint32)
    padded[concat_ranges(starts[:-1] + ORDER - 1, words.lengths)] = words.values

    positions = concat_ranges(starts[:-1], words.lengths + 1)
    encoded = pc.dictionary_encode(pa.array(rolling_hashes(padded, ORDER)[positions]))
    ngram_ids = encoded.indices.to_numpy()
    ngram_starts = np.empty(len(encoded.dictionary), np.int64)
    ngram_starts[ngram_ids] = positions
    ngrams = RaggedArray(
        padded[np.add.outer(ngram_starts, np.arange(ORDER)).ravel()],
        ORDER * np.arange(len(ngram_starts) + 1),
    )
    counts = np.bincount(
        ngram_ids, np.repeat(frequencies.to_numpy(), words.lengths + 1)
    ).astype(np.int64)
    return pa.table({"gram": ngrams.utf8().to_binary(), "n": counts})
