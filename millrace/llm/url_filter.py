"""URL filtering by longest matching allow/block rule, with a character n-gram model as the fallback."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from millrace.llm.frames import Columns, map_column, stratified_sample, sanitize_text
from millrace.llm.hashing import mix64, rolling_hashes
from millrace.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from millrace.llm.ragged import RaggedArray, concat_ranges

ALLOW, BLOCK = "allow", "block"

URL_PARTS = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

NGRAM_SIZES = (3, 4, 5)
NUM_HASHED_FEATURES = 1 << 18

# Hostname keywords for gambling, pharmacy spam, adult, advertising and piracy sites.
SPAM_WORDS = """
    bet bets betting casino jackpot poker slots
    cialis pills viagra
    escort porn xxx
    ads adserver popunder spam
    keygen warez
""".split()


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def with_host_and_path(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the ASCII-lowercased ``host`` and the ``path`` of ``url`` (empty if it lacks ``://``)."""
    host, path = (
        regexp_extract(sanitize_text("url"), URL_PARTS, group) for group in (1, 2)
    )
    return df.select(
        *columns,
        translate(host, UPPER_CASE, UPPER_CASE.lower()).alias("host"),
        path.alias("path"),
    )


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Bootstrap labels for an unlabelled crawl: a ``url`` is ``blocked`` if its host has a keyword as a whole word.

    A model trained on these labels also detects concatenated keywords and other patterns common to such sites.
    """
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"
    hosts = with_host_and_path(pages, "url").where("host != ''")
    return hosts.select("url", col("host").rlike(pattern).alias("blocked"))


def train_url_model(
    labelled_df: DataFrame, examples_per_class: int = 2000, penalty: float = 0.05
) -> np.ndarray:
    """Fit logistic regression coefficients on ``url`` and ``blocked``, using up to ``examples_per_class`` rows per class.

    Rows are sampled by hash, and class weights are balanced. Unlabelled rows are ignored, and duplicates
    count once. If either class has no examples, all coefficients are zero and every score is 0.5.
    """
    examples = with_host_and_path(
        labelled_df.where("blocked IS NOT NULL"), "blocked"
    ).distinct()
    sample = stratified_sample(
        examples, "blocked", xxhash64("host", "path"), examples_per_class, max_classes=2
    )
    table = (
        sample.select(_delimited_host_and_path(), col("blocked").cast("int"))
        .toArrow()
        .sort_by("marked")
    )
    labels = table["blocked"].to_numpy()
    counts = np.bincount(labels, minlength=2)
    if not counts.all():
        return np.zeros(NUM_HASHED_FEATURES + 1)
    return fit_logistic(
        _extract_features(table["marked"].combine_chunks()),
        labels,
        counts.mean() / counts[labels],
        penalty,
    )


def classify_urls(
    pages: DataFrame,
    model: np.ndarray,
    rules: Sequence[Rule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model ``score`` per row, without a shuffle.

    The matching rule with the longest combined host and path takes precedence. Ties go to the longer host,
    then to the block rule. If no rule matches, a URL is blocked when its score exceeds ``block_threshold``.

    URLs that are null, empty or missing ``://`` get an empty host and path and fall back to the model. Long
    URLs are not truncated. Null ids and duplicate rows are preserved, empty input gives an empty result,
    and other columns are ignored.
    """

    def score_batch(delimited_urls: pa.Array) -> Columns:
        return [sigmoid(_extract_features(delimited_urls).times(model))]

    parsed_df = with_host_and_path(pages, "page_id")
    scored_df = map_column(
        parsed_df.select("*", _delimited_host_and_path()),
        score_batch,
        "score double",
        "marked",
        portion_bytes=1 << 18,
    )
    with_rule_df = scored_df.withColumn("fit", _longest_matching_rule(rules))
    verdict = coalesce(
        "fit.verdict", when(col("score") > block_threshold, BLOCK).otherwise(ALLOW)
    )
    return with_rule_df.select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict"), "score"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    matches = []
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict}")
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matches.append(when(host_matches & col("path").startswith(rule.path), outcome))
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _delimited_host_and_path() -> Column:
    """Wrap the host and path in delimiters that neither can contain, so n-grams capture their boundaries."""
    return concat(lit("#"), "host", lit("#?"), "path", lit("#")).alias("marked")


def _extract_features(delimited_urls: pa.Array) -> SparseMatrix:
    """Return hashed n-gram counts, normalized separately for host and path, with an intercept in the last column."""
    urls = RaggedArray.of_bytes(delimited_urls)
    parts = RaggedArray(
        urls.values, np.union1d(urls.offsets, np.flatnonzero(urls.values == ord("?")))
    )
    counts = [np.maximum(parts.lengths - width + 1, 0) for width in NGRAM_SIZES]
    hashes = [
        rolling_hashes(parts.values, w)[concat_ranges(parts.offsets[:-1], n)]
        for w, n in zip(NGRAM_SIZES, counts)
    ]
    part_ids = np.concatenate([np.repeat(np.arange(len(parts)), n) for n in counts])
    columns = (
        mix64(np.concatenate(hashes) ^ (part_ids % 2 << 62).view(np.uint64))
        % NUM_HASHED_FEATURES
    ).view(np.int64)
    return SparseMatrix(
        np.concatenate([part_ids // 2, np.arange(len(urls))]),
        np.concatenate([columns, np.full(len(urls), NUM_HASHED_FEATURES)]),
        np.concatenate([1 / np.sqrt(sum(counts)[part_ids]), np.ones(len(urls))]),
        (len(urls), NUM_HASHED_FEATURES + 1),
    )
