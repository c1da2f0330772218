import random

import pytest

from millrace.llm import decontamination, jobs, qgram_filter
from millrace.llm.decontamination import (
    MatchRules,
    find_contamination,
    filter_uncontaminated,
)
from millrace.llm.qgram_filter import PassageIndex
from millrace.llm.ragged import RaggedArray
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    numbered,
    prose,
    read_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, records

SHORT_ITEM = "which river runs through the old capital"
LONG_ITEM = prose("item", 100)
ITEMS = [
    *[(1, SHORT_ITEM)] * 2,
    (2, LONG_ITEM),
    (3, LONG_ITEM),
    (4, None),
    (5, ""),
    (6, "yes"),
    (None, prose(0, 15)),
]


def make_benchmark_df(spark, items=ITEMS):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def apply_random_edits(text, num_edits, rng):
    """Return a copy of ``text`` with random character insertions, deletions and substitutions."""
    characters = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(characters))
        characters[position : position + rng.randrange(2)] = rng.choice(["", *"abcd"])
    return "".join(characters)


@pytest.mark.parametrize("hits_at_once", [1 << 20, 50])
def test_qgram_filter_finds_all_matches_within_edit_budget(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(11)

    def make_noise(length_limit):
        return "".join(rng.choices("abcd", k=rng.randrange(length_limit)))

    passages = [make_noise(30) + "abcdabcd" for _ in range(12)] + ["ab" * 15]
    texts = ["", "ab" * 60]
    for _ in range(120):
        texts.append(
            make_noise(3) * 8
            + apply_random_edits(rng.choice(passages), rng.randrange(8), rng)
            + make_noise(3)
        )
    expected = [
        [text_idx, passage_idx, edits]
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := brute_force.min_substring_edit_distance(passage, text))
        <= len(passage) * 15 // 100
    ]
    index = PassageIndex(
        RaggedArray.of_bytes(passages).code_points(), q=4, edit_rate=0.15
    )
    assert index.search(RaggedArray.of_bytes(texts).code_points()).tolist() == expected


@pytest.mark.parametrize("at_once", [1 << 20, 50])
def test_sliding_window_search_matches_brute_force(monkeypatch, at_once):
    for limit_name in ("HITS_AT_ONCE", "CHARS_AT_ONCE", "BANDS_AT_ONCE"):
        monkeypatch.setattr(qgram_filter, limit_name, at_once)
    rng = random.Random(at_once)
    items = ["".join(rng.choices("abcd", k=size)) for size in (150, 12, 20, 21, 45)] + [
        "ab" * 15
    ]
    texts = [items[0][-20:], "", "ab" * 30]
    for item in items * 8:
        start = rng.randrange(max(1, len(item) - 20))
        texts.append(
            apply_random_edits(
                item[start : start + rng.randrange(16, 40)], rng.randrange(6), rng
            )
        )
    passages = [
        item[start : start + 20]
        for item in items
        for start in range(max(1, len(item) - 19))
    ]
    expected = [
        [text_idx, passage_idx, edits]
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := brute_force.min_substring_edit_distance(passage, text))
        <= len(passage) * 15 // 100
    ]
    index = PassageIndex(
        RaggedArray.of_bytes(items).code_points(), q=4, edit_rate=0.15, passage_chars=20
    )
    assert index.search(RaggedArray.of_bytes(texts).code_points()).tolist() == expected


def test_detects_quote_from_any_item_offset(spark):
    normalized = LONG_ITEM.replace(".", "")
    verbatim = [normalized[start : start + 80] for start in range(len(normalized) - 79)]
    # Inject enough substitutions to use the entire edit budget.
    with_typos = [
        "".join("7" if i % 10 == 5 else char for i, char in enumerate(quote))
        for quote in verbatim
    ]
    rows = numbered(f"0{quote}0" for quote in verbatim + with_typos)
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, [(2, LONG_ITEM)])
    )
    assert_rows(
        result_df.select("doc_id", "matches.edits"),
        enumerate([[0]] * len(verbatim) + [[8]] * len(verbatim)),
    )


def test_counts_each_passage_once_across_item_chunks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGES_PER_PIECE", 7)
    rng = random.Random(12)
    item = "".join(rng.choices("abcdefgh", k=101))
    passages = [item[start : start + 80] for start in range(len(item) - 79)]
    texts = [
        item,
        item * 2,
        *passages,
        *(
            apply_random_edits(passage, rng.randrange(6, 14), rng)
            for passage in passages
        ),
    ]
    expected = []
    for text in texts:
        distances = [
            edits
            for passage in passages
            if (edits := brute_force.min_substring_edit_distance(passage, text)) <= 8
        ]
        expected.append(([len(distances)], [min(distances)]) if distances else ([], []))
    result_df = find_contamination(
        documents(spark, numbered(texts)), make_benchmark_df(spark, [(1, item)])
    )
    result_df = result_df.select("doc_id", "matches.passages", "matches.edits")
    assert_rows(result_df, [(doc_id, *match) for doc_id, match in enumerate(expected)])


def test_rejects_edit_rate_beyond_qgram_lemma_bound():
    with pytest.raises(ValueError, match="lower either"):
        PassageIndex(
            RaggedArray.of_bytes([LONG_ITEM]).code_points(), q=8, edit_rate=0.2
        )


@pytest.mark.parametrize("index_chars", [1_000_000, 600])
def test_detects_edited_partial_and_reformatted_leaks_among_edge_case_rows(
    spark, index_chars
):
    leaks = {
        SHORT_ITEM: [1],
        "Q: WHICH | RIVER | RUNS... THROUGH\nthe old capital?": [1],
        "whxch rxver runs thxough the old capxtal": [1],
        f"{prose(1)} {make_near_duplicate(LONG_ITEM, 1, 4)} {prose(2)}": [2, 3],
        f"{LONG_TEXT} {LONG_ITEM[200:420]}": [2, 3],
        f"{prose(0, 15)} {SHORT_ITEM}": [None, 1],
    }
    near_misses = [
        "whxch rxver rxns thxough the old capxtal",
        "yes",
        LONG_ITEM[:60],
        LONG_ITEM[60:120],
    ]
    clean_rows = numbered(near_misses, start=50) + EDGE_CASE_ROWS
    docs_df = documents(spark, numbered(leaks) * 2 + clean_rows)
    rules = MatchRules(index_chars=index_chars)

    result_df = find_contamination(docs_df, make_benchmark_df(spark), rules)
    result_df = result_df.select("doc_id", "contaminated", "n_items", "matches.item_id")
    expected = [
        (doc_id, True, len(item_ids), item_ids)
        for doc_id, item_ids in enumerate(leaks.values())
    ] * 2
    assert_rows(result_df, expected + [(row[0], False, 0, []) for row in clean_rows])
    assert_rows(
        filter_uncontaminated(docs_df, make_benchmark_df(spark), rules),
        records(documents(spark, clean_rows)),
    )


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), make_benchmark_df(spark)).isEmpty()
    assert_rows(
        find_contamination(
            documents(spark, numbered([SHORT_ITEM])), make_benchmark_df(spark, [])
        ),
        [(0, False, 0, [])],
    )


def test_benchmark_contamination(spark, data_dir):
    items = read_rows(data_dir, "benchmark")
    expected_matches = {
        row["doc_id"]: [
            item["item_id"]
            for item in items
            if item["text"].lower() in row["text"].lower()
        ]
        for row in read_rows(data_dir)
    }
    result_df = jobs.detect_benchmark_contamination(spark, data_dir)
    assert any(expected_matches.values()) and result_df.columns == [
        "doc_id",
        "contaminated",
        "n_items",
        "matches",
    ]
    assert_rows(result_df.select("doc_id", "matches.item_id"), expected_matches.items())
