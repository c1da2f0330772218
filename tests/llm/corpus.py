"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use themselves, added to inputs to test for name collisions.
CLASHING_NAMES = """
    key row_key KEY_ row n salt ways data words kept score n_tokens n_words token_ids findings spans anchor
    component_id node address scope distance lang_pred held_out contaminated matches host path rule verdict
""".split()


def prose(seed, words=120, letters="aeioubcdfghklmnprst"):
    """Generate sentences of random words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    vocabulary = (
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in vocabulary)


def make_near_duplicate(text, seed, num_edits):
    """Return a copy of ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[index] = f"edit{rng.randrange(4)}"
    return " ".join(words)


LONG_TEXT = prose("long", 60_000)

# Nulls in every column, empty and blank texts, a very long text, a duplicate row, and two texts with the same ID.
EDGE_CASE_ROWS = [
    (900, None, "en", "web"),
    (901, "", None, "web"),
    (902, " \n\t", "en", None),
    (None, prose("nameless"), None, None),
    (None, None, None, None),
    (903, LONG_TEXT, "en", "web"),
    *[(904, prose("repeated"), "en", "web")] * 2,
    (905, prose("one"), "en", "web"),
    (905, prose("other") + " naïve 漢字 😀", "en", "web"),
]


def numbered(texts, lang="en", source="web", start=0):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, start)]


def documents(spark, rows):
    """Build a documents DataFrame from ``rows``, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
