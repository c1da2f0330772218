import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from millrace.llm import jobs
from millrace.llm.ragged import RaggedArray
from millrace.llm.repeated_passages import remove_repeated_passages
from millrace.llm.suffix_array import suffix_arrays
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    numbered,
    prose,
    read_rows,
)
from tests.support import assert_rows


@examples(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=6
    )
)
def test_suffix_arrays_sort_suffixes_within_each_block(texts):
    blocks = RaggedArray.of_bytes(texts)
    for text, start, suffix_array in zip(texts, blocks.offsets, suffix_arrays(blocks)):
        assert (suffix_array - start).tolist() == sorted(
            range(len(text)), key=lambda position: text[position:]
        )


def assert_matches_brute_force(spark, rows, width):
    reference_results = brute_force.remove_repeats(
        [text for _, text, *_ in rows], width
    )
    expected = [
        (row[0], len((row[1] or "").encode()), *result)
        for row, result in zip(rows, reference_results)
    ]
    assert_rows(remove_repeated_passages(documents(spark, rows), width), expected)


def test_handles_edge_case_rows_and_passage_boundaries(spark):
    passage = prose("passage", 200)
    other_passage = prose("another", 200)
    texts = [
        f"A{passage[:400]}B",
        f"C{passage[:400]}D",
        f"E{passage[500:899]}F",
        f"G{passage[500:899]}H",
        f"{other_passage[:450]} between {other_passage[:450]}",
        "é" * 201,
        "ab" * 200 + "a",
        # Concatenated, the next two texts would duplicate the third, but matches do not span documents.
        other_passage[500:750],
        other_passage[750:1000],
        other_passage[500:1000],
        LONG_TEXT[-500:],
    ]
    assert_matches_brute_force(spark, numbered(texts) + EDGE_CASE_ROWS, 400)


def test_removes_common_passage_across_multiple_blocks(spark, many_tasks):
    texts = [
        prose(seed, 40, "ab") + prose("common", 90) + prose(-seed, 40, "ab")
        for seed in range(1, 200)
    ]
    assert_matches_brute_force(spark, numbered(texts + texts[:1] * 100), 400)


@pytest.mark.parametrize("width", [1, 14])
def test_matches_brute_force_on_two_letter_alphabet(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(spark, numbered([*texts, "abc"]), width)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


def test_measure_repeated_passages(spark, data_root):
    rows = read_rows(data_root / "sf0.001")
    expected = []
    for row, (spans, retained_bytes) in zip(
        rows, brute_force.remove_repeats([row["text"] for row in rows], 400)
    ):
        size = len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    result_df = jobs.measure_repeated_passages(spark, str(data_root / "sf0.001"))
    bigint_dtypes = [
        (name, "bigint") for name in ("doc_id", "n_bytes", "n_removed", "n_spans")
    ]
    assert result_df.dtypes == [*bigint_dtypes, ("kept_sha256", "string")]
    assert_rows(result_df, expected)
