"""Corpus preprocessing: quality filtering, near-duplicate removal, decontamination, secret redaction, tokenization.

Every stage takes ``(spark, docs, data_dir)``. Its output is written to Parquet and read back as the
next stage's input, so no stage is recomputed and losing an executor only reruns that executor's tasks.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millrace.llm.decontamination import filter_uncontaminated
from millrace.llm.encoding import decode_documents, encode_documents
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.quality import filter_by_quality
from millrace.llm.secret_scan import redact_secrets
from millrace.llm.tables import (
    read_corpus_table,
    resolve_tokenizer_path,
    repartition_if_small,
)
from millrace.storage import new_run_folder, save


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null or empty text. Keep other nulls, duplicates and columns."""
    return filter_by_quality(repartition_if_small(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Exact duplicates share a cluster. Texts with no words are not clustered and are all kept. Columns are preserved.
    """
    return JaccardJoin(
        repartition_if_small(docs), words=5, similarity=0.8
    ).representatives()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows containing a passage from the benchmark in ``data_dir``. Keep null or empty texts and all columns."""
    return filter_uncontaminated(
        repartition_if_small(docs), read_corpus_table(spark, data_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows and columns are preserved, and null text stays null."""
    return redact_secrets(repartition_if_small(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, packed ``token_ids``, ``n_tokens`` and a hash of the decoded text.

    Null or empty text produces no tokens. Other columns are dropped.
    """
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    return decode_documents(
        encode_documents(repartition_if_small(docs), tokenizer_path), tokenizer_path
    ).selectExpr(
        "doc_id",
        "token_ids",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final stage's output.

    Each stage writes to a directory named after it under ``output_dir`` (default: a new directory in the
    shared folder) and fails if it already exists. Empty input produces an empty result.
    """
    run_dir = output_dir or new_run_folder(spark, "corpus")
    docs = read_corpus_table(spark, data_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), f"{run_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="where each stage writes its result")
    args = parser.parse_args()
    encoded_df = run(
        SparkSession.builder.appName("corpus").getOrCreate(),
        args.data_dir,
        args.output_dir,
    )
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
