import hashlib
import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from millrace.llm import encoding, jobs
from millrace.llm.chunks import ChunkedText, repair_chunk_boundaries, split_chunks
from millrace.llm.encoding import decode_documents, encode_documents, unpack_ids
from millrace.llm.merging import MergeTable
from millrace.llm.ragged import RaggedArray
from millrace.llm.tables import resolve_tokenizer_path
from millrace.llm.token_counts import count_tokens
from millrace.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    numbered,
    prose,
    read_rows,
)
from tests.support import assert_rows

BYTE_LEVEL, WORD_LEVEL = FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")

# Contractions, unusual whitespace, combining marks, special casing, recent Unicode additions and special tokens.
FRAGMENTS = [
    *"aB1!'\n\0é²漢😀İΣ\u00a0\u3000\x1c\x85\u0301\u1c89\U00011f04",
    *(
        " ",
        " ",
        "  ",
        "'s",
        "'re",
        "ll",
        "23",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def get_reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def generate_edge_case_texts(count):
    """Generate `count` texts from random edge-case fragments, plus one very long word."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(90))) for _ in range(count)
    ] + ["a" * 5001]


@pytest.mark.parametrize("name", FILES)
def test_vectorized_bpe_matches_reference_tokenizer(name):
    tokenizer = Tokenizer(resolve_tokenizer_path(name))
    texts = generate_edge_case_texts(2000)
    utf8_texts = [text.encode() for text in texts]
    expected = [get_reference_token_ids(name, text) for text in texts]
    assert tokenizer.encode(utf8_texts) == list(map(packed, expected))
    assert tokenizer.count(utf8_texts).tolist() == list(map(len, expected))

    truncated_ids = [ids[:-1] for ids in expected]
    decoded = tokenizer.decode(pa.array(map(packed, truncated_ids)))
    assert decoded == library(name).decode_batch(
        truncated_ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("chunk_bytes", [2, 16, 64])
def test_chunk_boundary_repair_matches_full_text_encoding(name, chunk_bytes):
    tokenizer = Tokenizer(resolve_tokenizer_path(name))
    texts = generate_edge_case_texts(500)
    chunks_per_text = split_chunks(RaggedArray.of_bytes(texts), chunk_bytes)
    distinct_chunks = list({chunk for chunks in chunks_per_text for chunk in chunks})
    ids_by_chunk = dict(zip(distinct_chunks, tokenizer.encode(distinct_chunks)))
    chunked_texts = [
        ChunkedText(chunks, [ids_by_chunk[chunk] for chunk in chunks])
        for chunks in chunks_per_text
    ]

    expected = [packed(get_reference_token_ids(name, text)) for text in texts]
    assert [b"".join(chunked_text.ids) for chunked_text in chunked_texts] != expected
    assert repair_chunk_boundaries(chunked_texts, tokenizer.encode) == expected


@pytest.mark.parametrize("name", FILES)
def test_word_merges_are_cached_until_cache_is_full(name, monkeypatch):
    merge_batch_sizes = []
    original_apply = MergeTable.apply
    monkeypatch.setattr(
        MergeTable,
        "apply",
        lambda merge_table, words: merge_batch_sizes.append(len(words))
        or original_apply(merge_table, words),
    )
    tokenizer = Tokenizer(resolve_tokenizer_path(name))
    text = prose(1)
    expected = [packed(get_reference_token_ids(name, text))]
    assert (
        tokenizer.encode([text.encode()])
        == tokenizer.encode([text.encode()])
        == expected
    )
    assert len(merge_batch_sizes) == 1

    monkeypatch.setattr("millrace.llm.tokenizer.MAX_REMEMBERED_BYTES", 100)
    assert tokenizer.encode([text.encode()]) == expected
    assert merge_batch_sizes == merge_batch_sizes[:1] * 2


def test_repair_window_expands_until_boundary_tokens_match():
    def fake_encode(texts):
        """Simulate an encoding in which one token spans several words."""
        calls.append(texts)
        return [packed(list(text.replace(b" b c d", b"#"))) for text in texts]

    calls = []
    chunks = [b"v w x y z a b c", b" d e f v w x y z"]
    (repaired,) = repair_chunk_boundaries(
        [ChunkedText(chunks, [packed(list(chunk)) for chunk in chunks])], fake_encode
    )
    assert repaired == packed(list(b"v w x y z a# e f v w x y z")) and len(calls) > 1


def test_insertion_does_not_change_distant_chunks():
    text = prose(1, 3000)
    before, after = split_chunks(
        RaggedArray.of_bytes([text, "A new start. " + text]), 256
    )
    assert len(before) > 30 and before[2:] == after[-len(before[2:]) :]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_count_tokens_handles_edge_case_rows(spark, rows):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(get_reference_token_ids(BYTE_LEVEL, text)),
        )
        for doc_id, text, *_ in rows
    ]
    assert_rows(
        count_tokens(documents(spark, rows), resolve_tokenizer_path(BYTE_LEVEL)),
        expected,
    )


@pytest.mark.parametrize("name", FILES)
def test_round_trips_edge_case_rows_and_near_duplicates(spark, name):
    rows = EDGE_CASE_ROWS + numbered(
        [
            *(make_near_duplicate(prose(1, 400), seed, 2) for seed in range(100)),
            *generate_edge_case_texts(50),
        ]
    )
    encoded_df = encode_documents(
        documents(spark, rows), resolve_tokenizer_path(name), chunk_bytes=64
    )
    decoded_df = decode_documents(encoded_df, resolve_tokenizer_path(name)).select(
        "doc_id", unpack_ids("token_ids"), "decoded"
    )

    expected_ids = [get_reference_token_ids(name, text) for _, text, *_ in rows]
    expected_texts = library(name).decode_batch(expected_ids, skip_special_tokens=False)
    assert_rows(
        decoded_df,
        [
            (row[0], ids, text)
            for row, ids, text in zip(rows, expected_ids, expected_texts)
        ],
    )
    assert name == WORD_LEVEL or expected_texts == [text or "" for _, text, *_ in rows]


def test_decode_handles_empty_input_and_null_ids(spark):
    path = resolve_tokenizer_path(WORD_LEVEL)
    assert decode_documents(
        encode_documents(documents(spark, []), path), path
    ).isEmpty()
    assert_rows(
        decode_documents(spark.sql("SELECT 1 doc_id, binary(NULL) token_ids"), path),
        [(1, None, "")],
    )


def test_shared_chunk_is_encoded_once_across_tasks(spark, many_tasks, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)

    class CountingTokenizer(Tokenizer):
        def encode(self, texts):
            encoded_bytes.add(sum(map(len, texts)))
            return super().encode(texts)

    monkeypatch.setattr(encoding, "Tokenizer", CountingTokenizer)
    passage = prose("shared", 5000)
    docs_df = documents(
        spark, numbered(f"Reader {number} writes: {passage}" for number in range(40))
    )
    assert (
        len(encode_documents(docs_df, resolve_tokenizer_path(WORD_LEVEL)).collect())
        == 40
    )
    assert len(passage) < encoded_bytes.value < 6 * len(passage)


def test_rejects_unsupported_tokenizer_configs(tmp_path):
    config = json.loads(resolve_tokenizer_path(BYTE_LEVEL).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="neither"):
        Tokenizer(tmp_path / "other.json")
    with pytest.raises(ValueError, match="later merge"):
        MergeTable(
            left=np.array([3, 0]), right=np.array([0, 1]), merged=np.array([2, 3])
        )


def test_compute_token_counts(spark, data_dir):
    counts = [
        (row, len(get_reference_token_ids(BYTE_LEVEL, row["text"])))
        for row in read_rows(data_dir)
    ]
    result_df = jobs.compute_token_counts(spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert_rows(
        result_df,
        [
            (row["doc_id"], len(row["text"].encode()), count, count > 1024)
            for row, count in counts
        ],
    )


def test_bpe_round_trip(spark, data_dir):
    expected = []
    for row in read_rows(data_dir):
        ids = get_reference_token_ids(WORD_LEVEL, row["text"])
        contents = (
            packed(ids),
            library(WORD_LEVEL).decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    result_df = jobs.run_bpe_round_trip(spark, data_dir)
    digest_dtypes = [("ids_sha256", "string"), ("decoded_sha256", "string")]
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_tokens", "bigint"),
        *digest_dtypes,
    ]
    assert_rows(result_df, expected)
