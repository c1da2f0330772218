"""Toxicity scoring of documents after deobfuscation.

The classifier is trained on labels in two steps. First, document frequencies identify the terms associated with
toxic documents, and each is weighted by its likelihood ratio. Logistic regression then maps a document's top
term weights to a probability, so the score is not diluted in long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64

from millrace.llm.character_model import CharacterModel, split_words
from millrace.llm.deobfuscation import Deobfuscator
from millrace.llm.folding import TextNormalizer
from millrace.llm.frames import (
    Columns,
    digest,
    map_column,
    map_batches,
    stratified_sample,
    stage,
    sanitize_text,
)
from millrace.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from millrace.llm.ragged import concat_ranges, find_runs
from millrace.operators.frames import aggregate, with_columns

# A term is a word or a stem shared by its inflections. A stem is a prefix of this length plus a hyphen.
STEM_CHARS = 5

# A term is added to the lexicon if it is this many times more likely in toxic documents and the difference is
# significant: its G statistic (likelihood-ratio test) must be at least MIN_G_STATISTIC.
MIN_RATIO = 10
MIN_G_STATISTIC = 12.0

# A document's features are its top-k word weights. Weights are quantized to WEIGHT_STEP and capped at MAX_WEIGHT,
# so the feature vectors of any number of documents fit in a histogram of fewer than 20,000 bins.
TOP_K_TERMS = 3
WEIGHT_STEP = 0.5
MAX_WEIGHT = 16.0


@dataclass(frozen=True)
class Lexicon:
    """Terms with their toxic and clean document frequencies, plus the total training documents in each class."""

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    all_toxic: int
    all_clean: int

    def describe(
        self, words: pa.Array, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return features for each list of distinct words: its top weights in descending order and a constant 1.

        For training documents, pass ``training_labels`` to exclude each document from the term counts
        (leave-one-out), so that it is treated like an unseen document.
        """
        rows = words.value_parent_indices().to_numpy()
        flat_words = words.flatten()
        weights = np.zeros(len(flat_words))
        for terms in (flat_words, _stems(flat_words)):
            term_indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            matches = np.flatnonzero(term_indices >= 0)
            toxic = self.toxic[term_indices[matches]]
            clean = self.clean[term_indices[matches]]
            if training_labels is not None:
                toxic = toxic - training_labels[rows[matches]]
                clean = clean - 1 + training_labels[rows[matches]]
            ratio = (toxic / (self.all_toxic + 1)) / (
                (clean + 1) / (self.all_clean + 1)
            )
            weights[matches] = np.maximum(
                weights[matches], np.log(np.maximum(ratio / MIN_RATIO, 1))
            )

        matches = np.flatnonzero(weights)
        matches = matches[np.lexsort((-weights[matches], rows[matches]))]
        ranks = concat_ranges(0, find_runs(rows[matches])[1])
        matches = matches[ranks < TOP_K_TERMS]
        ranks = ranks[ranks < TOP_K_TERMS]
        features = np.zeros((len(words), TOP_K_TERMS + 1))
        features[rows[matches], ranks] = np.minimum(
            np.ceil(weights[matches] / WEIGHT_STEP) * WEIGHT_STEP, MAX_WEIGHT
        )
        features[:, TOP_K_TERMS] = 1
        return features


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray


def deobfuscate_texts(docs: DataFrame, character_model: CharacterModel) -> DataFrame:
    """Return ``doc_id`` and the lowercased, deobfuscated text (``restored``) for each row. Null text becomes empty."""
    deobfuscator = Deobfuscator(character_model)
    texts = docs.select("doc_id", sanitize_text())
    return map_column(
        texts,
        lambda batch: [list(map(deobfuscator.restore, batch.to_pylist()))],
        "restored string",
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    character_model: CharacterModel,
    max_labels: int = 500_000,
    max_terms: int = 50_000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train on the documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1), deduplicated by text and label.

    Up to ``max_labels`` labels are sampled by hash and broadcast to avoid shuffling the corpus. Only the
    ``max_terms`` most significant terms and a feature histogram are collected to the driver. Null ids and
    labels are ignored. With no labelled documents, every score is 0.5.
    """
    valid_labels = labels.selectExpr(
        "doc_id", "int(boolean(toxic)) AS toxic", "0 AS pool"
    ).dropna()
    sampled_labels = stratified_sample(
        valid_labels, "pool", xxhash64("doc_id", "toxic"), max_labels, max_classes=1
    )
    examples = (
        docs.select("doc_id", sanitize_text())
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )
    deduplicated_df = (
        examples.withColumn("key", digest("text"))
        .dropDuplicates(["key", "toxic"])
        .drop("key")
    )
    extract_words = _WordExtractor(character_model)
    words_df = stage(
        map_column(
            deduplicated_df, lambda texts: [extract_words(texts)], "words array<string>"
        )
    )
    lexicon = _learn_lexicon(words_df, max_terms)

    def featurize(batch: pa.RecordBatch) -> Columns:
        return [
            batch["toxic"],
            lexicon.describe(batch["words"], batch["toxic"].to_numpy()).tolist(),
        ]

    features_df = map_batches(
        with_columns(words_df, size="8 * size(words)"),
        featurize,
        "toxic int, x array<double>",
        "size",
    )
    histogram = (
        features_df.groupBy("x", "toxic").count().orderBy("x", "toxic").toArrow()
    )
    features = SparseMatrix.of_dense(
        np.array(histogram["x"].to_pylist()).reshape(-1, TOP_K_TERMS + 1)
    )
    coefficients = fit_logistic(
        features, histogram["toxic"].to_numpy(), histogram["count"].to_numpy(), penalty
    )
    return ToxicityModel(character_model, lexicon, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity probability ``score`` for each row's full text, without a shuffle.

    Null or empty texts score the same as texts with no lexicon terms, and identical texts get identical scores.
    Null ids and duplicate rows are preserved, empty input gives an empty result, and other columns are ignored.
    """
    extract_words = _WordExtractor(model.characters)

    def score_batch(texts: pa.Array) -> Columns:
        return [
            sigmoid(model.lexicon.describe(extract_words(texts)) @ model.coefficients)
        ]

    return map_column(
        docs.select("doc_id", sanitize_text()), score_batch, "score double"
    )


class _WordExtractor:
    """Extracts the distinct words of each text after deobfuscation."""

    def __init__(self, character_model: CharacterModel):
        self._restorer = Deobfuscator(character_model)
        self._fold = TextNormalizer("LM")

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(
            self._fold([self._restorer.restore(text) for text in texts.to_pylist()])
        )
        encoded = pc.dictionary_encode(words.flatten())
        pairs = np.sort(
            words.value_parent_indices().to_numpy() << 32 | encoded.indices.to_numpy()
        )
        pairs = pairs[find_runs(pairs)[0]]
        offsets = np.searchsorted(pairs, np.arange(len(words) + 1) << 32)
        return pa.LargeListArray.from_arrays(
            offsets, encoded.dictionary.take(pairs & 0xFFFFFFFF)
        )


def _stems(words: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(words, STEM_CHARS, 2**31 - 1, "-")


def _learn_lexicon(words_df: DataFrame, max_terms: int) -> Lexicon:
    total_toxic, total_clean = words_df.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    stems = f"transform(filter(words, word -> length(word) >= {STEM_CHARS}), word -> left(word, {STEM_CHARS}) || '-')"
    terms = words_df.selectExpr(
        "toxic AS label", f"explode(concat(words, array_distinct({stems}))) AS term"
    )
    counts = aggregate(terms, "term", toxic="sum(label)", clean="sum(1 - label)")

    candidates = counts.where(
        f"toxic * {total_clean + 1}D >= {MIN_RATIO} * greatest(clean, 1) * {total_toxic + 1}D"
    )
    toxic_prior = (total_toxic + 1) / (total_toxic + total_clean + 2)
    g_summand = "{0} * ln(greatest({0}, 1) / (toxic + clean) / {1}D)".format
    scored_terms = with_columns(
        candidates,
        g=f"2 * ({g_summand('toxic', toxic_prior)} + {g_summand('clean', 1 - toxic_prior)})",
    )
    top_terms = (
        scored_terms.where(f"g >= {MIN_G_STATISTIC}")
        .orderBy(desc("g"), "term")
        .limit(max_terms)
        .toArrow()
    )
    toxic = top_terms["toxic"].to_numpy()
    clean = top_terms["clean"].to_numpy()
    return Lexicon(
        top_terms["term"].combine_chunks(), toxic, clean, total_toxic, total_clean
    )
