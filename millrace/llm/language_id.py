"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training text. Encoding
a phrase costs the logarithm of the training text's length, so the phrase count times that logarithm,
per byte, estimates the cross entropy. The language with the lowest cross entropy is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    sort_array,
    substring,
    xxhash64,
)

from millrace.llm.folding import TextNormalizer
from millrace.llm.frames import (
    Columns,
    map_column,
    batch_slices,
    stratified_sample,
    sanitize_text,
)
from millrace.llm.ragged import CharacterTable
from millrace.llm.suffix_automaton import Lanes, PhraseCounter, SuffixAutomaton

UNDETERMINED = "und"

# Lookup tables are built for one language at a time, so memory does not grow with the number of languages.
# Batches of this size amortise the cost of building each table.
LAYOUT_BATCH_BYTES = 16 << 20


def train_language_models(
    labelled: DataFrame,
    excerpts: int = 400,
    excerpt_chars: int = 160,
    max_languages: int = 200,
) -> dict[str, SuffixAutomaton]:
    """Build a suffix automaton for each ``lang`` from up to ``excerpts`` texts, using one excerpt per text.

    Texts and offsets are chosen by hash, so training is deterministic. The three numeric parameters
    bound the data collected to the driver and the model size, about 2 MB per language by default.
    Rows with a null language or no letters are ignored.
    """
    valid_docs = labelled.select("doc_id", "lang", sanitize_text()).where(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    sample = stratified_sample(
        valid_docs, "lang", xxhash64("doc_id", "text"), excerpts, max_languages
    )
    cleaned = sample.select(
        "lang", regexp_replace("text", r"[^\p{L}\p{M}]+", " ").alias("text")
    )
    start = (
        pmod(F.hash("text"), greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    )
    excerpts_df = cleaned.groupBy("lang").agg(
        sort_array(collect_set(substring("text", start, excerpt_chars)))
    )
    normalize = TextNormalizer("LM")
    return {
        lang: SuffixAutomaton(normalize([" ".join(texts)]).utf8().values.tobytes())
        for lang, texts in excerpts_df.collect()
    }


def identify_languages(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text and without a shuffle.

    The score is the relative reduction in code length of the best language over the second best. It is 0
    for a tie, which is broken alphabetically, and 1 if there is only one language.

    Text that is null or has no letters gets ``und`` with score 0, as does every text if ``automata`` is
    empty. Null ids and duplicate rows pass through, empty input gives an empty result, and other
    columns are ignored.
    """
    languages = sorted(automata)
    if not languages:
        return docs.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    normalize = TextNormalizer("LM")
    is_letter = CharacterTable(str.isalpha)

    def predict_batch(texts: pa.Array) -> Columns:
        lanes, letter_counts = [], []
        for batch_slice in batch_slices(texts):
            normalized = normalize(texts[batch_slice])
            lanes.append(Lanes.of(normalized.utf8()))
            letter_counts.append(
                normalized.with_values(is_letter(normalized.values)).sums()
            )
        bits = np.array(
            [
                *(_code_lengths(automata[lang], lanes) for lang in languages),
                np.full(len(texts), np.inf),
            ]
        )
        best, second_best = np.sort(bits, axis=0)[:2]
        has_letters = np.concatenate(letter_counts) > 0
        predictions = np.where(
            has_letters, np.array(languages, object)[bits.argmin(axis=0)], UNDETERMINED
        )
        return [
            predictions,
            np.where(has_letters, 1 - best / np.maximum(second_best, 1), 0),
        ]

    texts = docs.select("doc_id", sanitize_text())
    return map_column(
        texts,
        predict_batch,
        "lang_pred string, score double",
        portion_bytes=LAYOUT_BATCH_BYTES,
    )


def _code_lengths(automaton: SuffixAutomaton, lanes: list[Lanes]) -> np.ndarray:
    """Return each text's code length in bits, encoding a phrase as an offset into the sample plus a one-byte length."""
    counter = PhraseCounter(automaton)
    return np.concatenate([counter.count(batch) for batch in lanes]) * (
        np.log2(automaton.sample_bytes + 1) + 8
    )
