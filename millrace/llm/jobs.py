"""Predefined corpus jobs. Each applies one operator to a table in a data directory and returns per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from millrace.llm.character_model import train_character_model
from millrace.llm.decontamination import find_contamination
from millrace.llm.encoding import decode_documents, encode_documents
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.language_id import identify_languages, train_language_models
from millrace.llm.quality import assess_quality
from millrace.llm.repeated_passages import remove_repeated_passages
from millrace.llm.secret_scan import BASE_KINDS, scan_secrets
from millrace.llm.tables import (
    read_corpus_table,
    resolve_tokenizer_path,
    repartition_if_small,
)
from millrace.llm.token_counts import count_tokens
from millrace.llm.toxicity import score_toxicity, train_toxicity
from millrace.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    label_by_host_words,
    train_url_model,
)

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def compute_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those exceeding a context length of ``limit`` tokens."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def measure_repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 400
) -> DataFrame:
    """Report how much of each document is in repeated passages, along with a hash of the remaining text."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and hashes of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return decode_documents(
        encode_documents(_read_documents(spark, data_dir), tokenizer_path),
        tokenizer_path,
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a hash of pattern matches, and all findings as ``kind:start:end``."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_findings(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, and whether it passes the base rules and is not an outlier among its peers."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, using models trained on the non-holdout documents."""
    automata = train_language_models(
        read_corpus_table(spark, data_dir).where(~_is_holdout())
    )
    predictions = identify_languages(_read_documents(spark, data_dir), automata)
    return predictions.select("doc_id", _is_holdout(), "lang_pred", "score")


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text, and which benchmark items it matches."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def similarity_classes(
    spark: SparkSession, data_dir: str, *, words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Return each document's shingle count and the minimum id in its cluster of exact and near duplicates."""
    return JaccardJoin(_read_documents(spark, data_dir), words, similarity).classes()


def classify_page_urls(
    spark: SparkSession, data_dir: str, *, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL. Without ``labelled`` URLs, training labels come from words in the hostnames."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = train_url_model(
        label_by_host_words(pages) if labelled is None else labelled
    )
    return classify_urls(pages, model, URL_RULES)


def compute_toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity after deobfuscation, using a model trained on the non-holdout labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_holdout())
    model = train_toxicity(docs, labels, train_character_model(docs))
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_holdout(), "score", predicted
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir))


def _is_holdout() -> Column:
    """Flag a third of the documents, chosen deterministically by id, as the holdout set for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
