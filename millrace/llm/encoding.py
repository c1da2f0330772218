"""Byte-pair encoding and decoding of a corpus. Chunks shared between documents are encoded only once."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    explode,
    lit,
    regexp_extract_all,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest
from zstandard import ZstdCompressor, ZstdDecompressor

from millrace.llm.chunks import ChunkedText, repair_chunk_boundaries, split_chunks
from millrace.llm.frames import (
    Columns,
    join_salted,
    map_column,
    map_batches,
    prefilter_for_join,
    stage,
    sanitize_text,
)
from millrace.llm.ragged import RaggedArray
from millrace.llm.tokenizer import Tokenizer
from millrace.operators.frames import aggregate


def encode_documents(
    docs: DataFrame, tokenizer_path: str | Path, chunk_bytes: int = 1024
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, with ids packed as little-endian unsigned 32-bit integers.

    A rolling hash splits the texts into chunks of about ``chunk_bytes``. Chunks that occur in multiple
    documents are encoded once and joined back to each; the rest are encoded with their document. Chunk
    boundaries are then repaired, so the result equals encoding the full text, for any chunk size.

    Null or empty texts produce no tokens, and long texts are not truncated. Null document ids and duplicate
    rows are preserved, an empty input gives an empty result, and other columns are ignored.
    """
    tokenizer = Tokenizer(tokenizer_path)
    # The address is only a join key for shared chunks. On a hash collision, documents just receive extra chunks.
    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "address", xxhash64("doc_id", "text")
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        shared_chunks = batch["offers"].flatten()
        shared_ids = dict(
            zip(
                shared_chunks.field("chunk").to_pylist(),
                shared_chunks.field("ids").to_pylist(),
            )
        )
        doc_chunks = split_chunks(_decompress_texts(batch["text"]), chunk_bytes)
        ids_by_chunk = {
            chunk: shared_ids.get(xxh3_128_digest(chunk))
            for chunks in doc_chunks
            for chunk in chunks
        }
        unencoded_chunks = [chunk for chunk, ids in ids_by_chunk.items() if ids is None]
        ids_by_chunk.update(zip(unencoded_chunks, tokenizer.encode(unencoded_chunks)))
        chunked_texts = [
            ChunkedText(chunks, [ids_by_chunk[chunk] for chunk in chunks])
            for chunks in doc_chunks
        ]
        return [
            batch["doc_id"],
            repair_chunk_boundaries(chunked_texts, tokenizer.encode),
        ]

    joined = _compress_texts(texts).join(
        _encode_shared_chunks(texts, tokenizer, chunk_bytes), "address", "left"
    )
    return map_batches(
        joined,
        encode_batch,
        StructType([texts.schema["doc_id"]]).add("token_ids", "binary"),
        "size",
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` text for each row, including special tokens.

    Null or empty token ids decode to an empty string. Each input row gives one output row; other columns are ignored.
    """
    tokenizer = Tokenizer(tokenizer_path)
    rows = encoded.select("doc_id", "token_ids")
    return map_column(
        rows,
        lambda ids: [ids, tokenizer.decode(ids)],
        "token_ids binary, decoded string",
        "token_ids",
    )


def unpack_ids(packed: Column | str) -> Column:
    """Unpack binary token ids into an array of longs."""

    def parse_uint32(little_endian_hex: Column) -> Column:
        big_endian_hex = concat(
            *(substring(little_endian_hex, start, 2) for start in (7, 5, 3, 1))
        )
        return conv(big_endian_hex, 16, 10).cast("long")

    return transform(regexp_extract_all(F.hex(packed), lit(".{8}"), 0), parse_uint32)


def _encode_shared_chunks(
    texts: DataFrame, tokenizer: Tokenizer, chunk_bytes: int
) -> DataFrame:
    """Encode chunks shared between documents, returning their fingerprints and token ids as ``offers`` per ``address``."""

    def fingerprint_chunks(batch: pa.Array) -> Columns:
        doc_chunks = split_chunks(RaggedArray.of_bytes(batch), chunk_bytes)
        return [
            [list(dict.fromkeys(map(xxh3_128_digest, chunks))) for chunks in doc_chunks]
        ]

    def encode_owned_chunks(batch: pa.RecordBatch) -> Columns:
        owned = set(batch["owned"].flatten().to_pylist())
        chunks = (
            chunk
            for text in split_chunks(_decompress_texts(batch["text"]), chunk_bytes)
            for chunk in text
        )
        owned_chunks = {
            fingerprint: chunk
            for chunk in chunks
            if (fingerprint := xxh3_128_digest(chunk)) in owned
        }
        return [list(owned_chunks), tokenizer.encode(list(owned_chunks.values()))]

    texts = texts.select("address", "text")
    fingerprints = map_column(texts, fingerprint_chunks, "chunks array<binary>")
    occurrences = stage(
        fingerprints.select("address", explode("chunks").alias("chunk"))
    )
    chunk_stats = aggregate(
        occurrences, "chunk", n="count(*)", address="min(address)", last="max(address)"
    )
    shared_chunks = stage(chunk_stats.where("address != last").drop("last"))

    chunks_by_owner = aggregate(shared_chunks, "address", owned="collect_list(chunk)")
    owners = _compress_texts(
        prefilter_for_join(texts, chunks_by_owner.select("address"))
    ).join(chunks_by_owner, "address")
    encoded = stage(
        map_batches(
            owners.dropDuplicates(["address"]),
            encode_owned_chunks,
            "chunk binary, ids binary",
            "size",
        )
    )
    encoded_occurrences = join_salted(
        occurrences, encoded, "chunk", deal_by="address", counts=shared_chunks
    )
    return aggregate(
        encoded_occurrences, "address", offers="collect_list(struct(chunk, ids))"
    )


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress each ``text`` with Zstandard before a shuffle and record its uncompressed ``size``.

    With the shuffle codec alone, prose would be about 50% larger.
    """

    def compress(batch: pa.Array) -> Columns:
        data = RaggedArray.of_bytes(batch)
        return [list(map(ZstdCompressor(level=1).compress, data)), data.lengths]

    return map_column(texts, compress, "text binary, size long")


def _decompress_texts(texts: pa.Array) -> RaggedArray:
    return RaggedArray.of_bytes(
        list(map(ZstdDecompressor().decompress, texts.to_pylist()))
    )
