import hashlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql.functions import length

import corpus_pipeline
from millrace.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    numbered,
    prose,
)
from tests.support import assert_rows, records

ITEM = prose("item", 40)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs the pipeline on rows and returns the input DataFrame and each stage's output."""

    def run_pipeline(rows):
        docs_df = documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        return docs_df, [
            spark.read.parquet(str(tmp_path / "out" / name))
            for name, _ in corpus_pipeline.STAGES
        ]

    return run_pipeline


def test_each_stage_consumes_previous_stage_output(run):
    injected_texts = {
        50: prose(50).replace(" ", " | "),
        51: prose(0),
        52: make_near_duplicate(prose(1), 1, 1),
        53: f"{prose(53)} {ITEM}",
        # Dummy password to exercise redaction.
        54: f"{prose(54)} password=made-up-value end",
    }
    rows = numbered(map(prose, range(40))) + [
        (doc_id, text, "en", "web") for doc_id, text in injected_texts.items()
    ]
    docs_df, (*cleaned_dfs, tokenized_df) = run(rows + EDGE_CASE_ROWS)

    remaining_ids = [row[0] for row in rows + EDGE_CASE_ROWS]
    for stage_df, dropped_ids in zip(
        cleaned_dfs, ([50, 900, 901, 902, None], [51, 52, 904], [53], []), strict=True
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert stage_df.dtypes == docs_df.dtypes
        assert_rows(stage_df.select("doc_id"), zip(remaining_ids))

    redacted = f"{prose(54)} [REDACTED] end"
    assert_rows(
        cleaned_dfs[-1].where("doc_id = 54").select("text", "n_chars"),
        [(redacted, len(redacted))],
    )
    tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path("word_bpe_49k.json"))
    )
    expected = []
    for row in records(cleaned_dfs[-1]):
        token_ids = tokenizer.encode(row["text"]).ids
        decoded_hash = hashlib.sha256(tokenizer.decode(token_ids).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                np.array(token_ids, "<u4").tobytes(),
                len(token_ids),
                decoded_hash,
            )
        )
    assert_rows(tokenized_df, expected)


def test_empty_corpus(run):
    _, stage_dfs = run([])
    assert all(df.isEmpty() for df in stage_dfs)
