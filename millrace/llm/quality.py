"""Quality filtering with built-in expressions: two fixed rules, then robust outlier detection by language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.llm.frames import digest, drop_rows_by_key, row_key, stage, sanitize_text
from millrace.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from millrace.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from millrace.operators.frames import aggregate, with_columns

# The SQL expression and minimum standard deviation of each feature. Smaller differences carry no quality
# signal, even in a group where, for example, most documents contain no symbols.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("log1p(n_symbols / n_words)", 0.03),
    "repeated_lines": ("log1p(n_dup_lines / n_words)", 0.02),
    "repeated_words": ("log1p(n_repeat_words / n_words)", 0.10),
    "letters": ("asin(sqrt(n_letters / word_chars))", 0.07),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.08),
}

# Features are quantized to integers, with this many steps per minimum standard deviation.
STEPS = 32

# A document's peer groups, from narrowest to widest: same language and source, same language, all documents.
SCOPES = (
    "array(xxhash64(to_json(array(lang, source))), xxhash64(to_json(array(lang))), 0L)"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and outlier detection.

    A document fails the base rules with fewer than ``min_words`` words or over ``max_repeat_percent`` percent
    repeated words. It is an outlier if its distance from its peer group exceeds the threshold that gives a
    false positive rate of ``false_alarms`` on normally distributed data. Its peer group is the narrowest
    scope with at least ``min_peers`` distinct documents that pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-6
    min_peers: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the text statistics, ``base_failed``, ``kept`` and the robust ``distance`` for each row.

    A null or empty text has no words and fails the base rules; long texts are not truncated. A null
    language or source forms its own group. Texts are deduplicated before fitting so that duplicates
    cannot skew an estimate, and equal statistics give equal results. The distance is null if the base
    rules fail or the whole table has too few peers; in the second case the document is kept. Null ids and
    duplicate rows pass through, an empty table gives an empty result, and other columns are ignored.
    """
    return _assess(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with all their columns."""
    return drop_rows_by_key(
        docs, row_key("lang", "source"), _assess(docs, rules).where("NOT kept")
    )


def _assess(docs: DataFrame, rules: QualityRules) -> DataFrame:
    keys = row_key("lang", "source"), digest(sanitize_text()).alias("text_key")
    stats = compute_text_statistics(
        docs.select("doc_id", "lang", "source", *keys, sanitize_text())
    )
    failed_expr = f"n_words < {max(1, rules.min_words)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    rows = stage(
        with_columns(
            stats, base_failed=failed_expr, row="monotonically_increasing_id()"
        )
    )

    features = [
        f"int(round({expr} * {STEPS / min_stddev}D)) AS {name}"
        for name, (expr, min_stddev) in FEATURES.items()
    ]
    passed = rows.where("NOT base_failed")
    vectors = passed.selectExpr(
        "row", "text_key", f"posexplode({SCOPES}) AS (width, scope)", *features
    )
    deduplicated = vectors.select("scope", "text_key", *FEATURES).distinct()
    weighted = stage(aggregate(deduplicated, "scope", *FEATURES, texts="count(*)"))
    estimator = RobustCovariance(
        weighted, FEATURES, ridge=STEPS**2, min_rows=rules.min_peers, weight="texts"
    )

    distances = aggregate(
        estimator.distances(vectors), "row", squared="min_by(squared_distance, width)"
    )
    threshold = chi_squared_quantile(1 - rules.false_alarms, len(FEATURES))
    kept_expr = f"NOT base_failed AND coalesce(squared <= {threshold}, true)"
    return with_columns(
        rows.join(distances, "row", "left"), kept=kept_expr, distance="sqrt(squared)"
    )
