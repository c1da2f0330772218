import random

import duckdb
import numpy as np
import pytest

from millrace.llm import jaccard_join, jobs
from millrace.llm.components import connected_components
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.ragged import RaggedArray
from millrace.llm.shingles import JaccardThreshold, shingle_sets
from millrace.llm.tiles import exact_overlap, overlap_bounds, parity_bitmaps
from millrace.plans.statements import get_job_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    numbered,
    prose,
)
from tests.support import assert_rows, records
from tests.test_query_plans import collect_shuffle_stats


def make_near_duplicate_groups():
    """Generate near-duplicates of varied lengths that straddle similarity thresholds and size band boundaries."""
    rng = random.Random(5)
    texts = []
    for num_words in (1, 2, 3, 5, 9, 18, 34, 66, 70, 130, 260):
        base_text = prose(num_words, num_words + num_words // 6)
        for seed in range(14):
            truncated = " ".join(
                base_text.split()[
                    : num_words + rng.randint(-num_words // 8, num_words // 6)
                ]
            )
            texts.append(
                make_near_duplicate(truncated, seed, rng.randrange(num_words // 25 + 2))
            )
    return texts


@pytest.mark.parametrize(
    ("words", "similarity"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 0.3), (3, 1.0)]
)
def test_signature_overlap_of_similar_sets_exceeds_slack(words, similarity):
    texts = make_near_duplicate_groups()
    sets = shingle_sets(RaggedArray.of_bytes(texts), words)
    expected_sets = [brute_force.shingles(text, words) for text in texts]
    assert sets.lengths.tolist() == list(map(len, expected_sets))

    signatures = JaccardThreshold.of(similarity).signatures(sets)
    entries = dict(
        zip(
            zip(signatures.rows, signatures.bands),
            zip(signatures.spare, map(set, signatures.hashes)),
        )
    )
    for pair in brute_force.find_similar_pairs(expected_sets, similarity):
        band = max(len(expected_sets[row]) for row in pair).bit_length()
        (left_slack, left_hashes), (right_slack, right_hashes) = (
            entries[row, band] for row in pair
        )
        assert len(left_hashes & right_hashes) > max(left_slack, right_slack)


def test_bitmap_filter_upper_bounds_overlap_and_prunes_most_pairs():
    sets = shingle_sets(
        RaggedArray.of_bytes([text for text in make_near_duplicate_groups() if text]), 3
    )
    bitmaps = parity_bitmaps(sets)
    indices = np.arange(len(sets))
    num_candidates = 0
    for i in indices:
        bounds = overlap_bounds(bitmaps, sets.lengths, i, indices)
        assert all(bounds >= [exact_overlap(sets[i], other) for other in sets])
        num_candidates += (
            JaccardThreshold.of(0.9)
            .is_reached(bounds, sets.lengths[i] + sets.lengths)
            .sum()
        )
    assert num_candidates < len(sets) ** 2 / 20


@pytest.mark.parametrize(
    ("words", "similarity", "cell_sets"), [(3, 0.9, 256), (5, 0.8, 3)]
)
def test_pairs_and_clusters_match_brute_force(
    spark, monkeypatch, words, similarity, cell_sets
):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", cell_sets)
    texts = make_near_duplicate_groups()
    sets = [brute_force.shingles(text, words) for text in texts]
    edges = brute_force.find_similar_pairs(sets, similarity)
    roots = brute_force.find_connected_components(range(len(texts)), edges)

    join = JaccardJoin(documents(spark, numbered(texts)), words, similarity)
    assert_rows(
        join.classes(),
        [(doc_id, len(sets[doc_id]), root) for doc_id, root in roots.items()],
    )
    assert_rows(
        join.copies(),
        [(doc_id, texts.index(text)) for doc_id, text in enumerate(texts)],
    )
    canonical_ids = set(map(texts.index, texts))
    assert_rows(
        join.pairs(),
        [
            (*pair, jaccard)
            for pair, jaccard in edges.items()
            if canonical_ids.issuperset(pair)
        ],
    )


def test_edge_case_rows_and_similarity_exactly_at_threshold(spark):
    base_text = "a b c d e f g h i j k l"
    texts = [
        base_text,
        base_text[:-2].upper(),
        base_text[4:],
        "Two\twords",
        "two  words\n",
        "É",
        "é",
    ]
    texts += [make_near_duplicate(LONG_TEXT, 1, 50), ""]
    docs_df = documents(
        spark, numbered(texts) + EDGE_CASE_ROWS + [(None, base_text, None, None)]
    )
    join = JaccardJoin(docs_df, words=3, similarity=0.9)

    expected_clusters = [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 6),
        (7, 7),
        (8, 8),
        (None, 0),
    ]
    expected_clusters += [
        (row[0], 7 if row[0] == 903 else row[0]) for row in EDGE_CASE_ROWS
    ]
    assert_rows(join.classes().drop("n_shingles"), expected_clusters)
    deduped_df = join.representatives()
    assert deduped_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_rows(
        deduped_df.select("doc_id"),
        zip([0, 2, 3, 5, 6, 7, 8, 900, 901, 902, None, None, 904, 905, 905]),
    )


def test_empty_table(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.classes().isEmpty() and join.pairs().isEmpty()


def test_plans_no_tiles_within_large_near_duplicate_cluster(spark, monkeypatch):
    plans, plan_tiles = [], jaccard_join._plan_tiles
    monkeypatch.setattr(
        jaccard_join,
        "_plan_tiles",
        lambda df: plans.append(plan_tiles(df)) or plans[-1],
    )
    docs_df = documents(
        spark, numbered(f"{prose(1, 90)} visitor{i}" for i in range(3000))
    )
    assert_rows(
        JaccardJoin(docs_df).classes().groupBy("component_id").count(), [(0, 3000)]
    )
    assert plans[0].isEmpty()


def test_connected_components_on_long_chains_and_large_stars(spark):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain[:150], chain[1:150]), *zip(chain[150:], chain[151:])]
    edges += [(999, leaf) for leaf in range(400, 900)]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        spark.createDataFrame(edges + [(5, 5)], "node long, other long")
    )
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_cluster_near_duplicates_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(
            get_job_sql("similarity_classes", "millrace.llm")
        ).fetchall()
    result_df = jobs.similarity_classes(spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint>"
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("max_keys", [100, 0])
def test_unique_documents_skip_shuffle_when_duplicate_keys_fit_broadcast(
    spark, monkeypatch, max_keys
):
    for module in ("jaccard_join", "frames"):
        monkeypatch.setattr(f"millrace.llm.{module}.MAX_BROADCAST_KEYS", max_keys)
    expected_rows = numbered([*map(prose, range(30)), "", "", None])
    duplicate_rows = [
        expected_rows[0],
        *numbered([prose(0), make_near_duplicate(prose(1), 1, 1)], start=100),
    ]
    deduped_df = JaccardJoin(
        documents(spark, expected_rows + duplicate_rows)
    ).representatives()
    num_shuffled = sum(
        row_count
        for columns, row_count in collect_shuffle_stats(deduped_df)
        if ":string" in columns
    )
    assert (num_shuffled <= 3) == bool(max_keys)
    assert_rows(deduped_df, records(documents(spark, expected_rows)))
