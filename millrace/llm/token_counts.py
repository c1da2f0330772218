"""Per-document token counts, computed without materializing each document's tokens."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from millrace.llm.frames import map_column, sanitize_text
from millrace.llm.tokenizer import Tokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one pass without a shuffle.

    Each task stores the distinct pre-tokens of a batch in one ragged array, applies the lowest-ranked
    BPE merge to all of them in lockstep until no merges remain, and counts the resulting tokens.

    Null or empty texts have zero tokens, and long texts are not truncated. Identical pairs merge left to
    right. Null ids and duplicate rows are preserved, empty input gives an empty result, and other
    columns are ignored.
    """
    tokenizer = Tokenizer(tokenizer_path)
    texts = docs.select("doc_id", sanitize_text().cast("binary").alias("text"))
    texts_with_size = texts.withColumn("n_bytes", length("text").cast("long"))
    return map_column(
        texts_with_size,
        lambda batch: [tokenizer.count(batch.to_pylist())],
        "n_tokens long",
    )
