import random
import re
import unicodedata

import numpy as np
import pytest

from millrace import storage
from millrace.llm import jobs, robust_covariance
from millrace.llm.quality import assess_quality, filter_by_quality
from millrace.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from millrace.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, numbered, prose, read_rows
from tests.support import assert_rows, records


def add_currency_signs(text):
    """Append a currency sign to every third word to simulate e-commerce text."""
    return " ".join(
        word + "$" * (index % 3 == 0) for index, word in enumerate(text.split())
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(8)
    fragments = ["a", "b", "é😀", "#", " ", " ", "\n", "\r", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=size % 70)) for size in range(2000)]
    stats_df = compute_text_statistics(
        documents(spark, numbered(texts)).select("doc_id", "text")
    ).select("doc_id", *COUNT_COLUMNS[:5])
    assert_rows(
        stats_df,
        [
            (doc_id, *brute_force.compute_text_stats(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_counts_letters_and_uppercase_in_any_script(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("azAZ1#éÉΣ漢😀\u0301\u00a0 \t\n\v\f\r", k=size % 40))
        for size in range(500)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        categories = list(map(unicodedata.category, text))
        letter_count = sum(category[0] in "LM" for category in categories)
        expected.append(
            (
                doc_id,
                *brute_force.compute_text_stats(text),
                letter_count,
                categories.count("Lu"),
            )
        )
    assert_rows(
        compute_text_statistics(
            documents(spark, numbered(texts)).select("doc_id", "text")
        ),
        expected,
    )


def test_chi_squared_quantiles_match_reference_values():
    quantiles = [
        chi_squared_quantile(*case) for case in ((0.5, 6), (0.975, 2), (0.999, 5))
    ]
    assert quantiles == pytest.approx([5.348, 7.378, 20.515], abs=0.002)


@pytest.mark.parametrize("max_broadcast", [10, 0])
def test_covariance_estimate_is_robust_to_one_third_outliers(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_MODELS", max_broadcast)
    rng = np.random.default_rng(9)
    covariance = np.array([[10_000, 8000], [8000, 10_000]])
    inliers = rng.multivariate_normal([0, 500], covariance, 2000)
    outliers = rng.normal([300, 200], 10, (1000, 2))
    rows = [
        (scope, int(x) + 1000 * scope, int(y))
        for scope in (0, 1)
        for x, y in [*inliers, *outliers]
    ]
    vectors_df = spark.createDataFrame([*rows, (2, 0, 0)], "scope long, x int, y int")

    estimator = RobustCovariance(vectors_df, ["x", "y"], ridge=1, min_rows=2)
    for scope, model in enumerate(records(estimator.models.orderBy("scope"))):
        assert scope < 2 and model["centre"] == pytest.approx(
            [1000 * scope, 500], abs=10
        )
        assert np.linalg.inv(np.reshape(model["precision"], (2, 2))) == pytest.approx(
            covariance, rel=0.2
        )
        assert model["log_det"] == pytest.approx(
            -np.log(np.linalg.det(np.reshape(model["precision"], (2, 2))))
        )
    assert (
        estimator.distances(vectors_df).where("squared_distance > 25").count() == 2000
    )


def test_weighted_rows_are_equivalent_to_repeated_rows(spark):
    rng = random.Random(10)
    rows = [
        (0, rng.randrange(100), rng.randrange(100), rng.randint(5, 20))
        for _ in range(10)
    ]
    rows += [(0, rng.randrange(500, 600), rng.randrange(100), 1) for _ in range(15)]
    weighted_df = spark.createDataFrame(rows, "scope long, x int, y int, times int")
    repeated_df = weighted_df.selectExpr(
        "scope", "x", "y", "explode(sequence(1, times))"
    )

    [model] = records(
        RobustCovariance(
            weighted_df, ["x", "y"], ridge=1, min_rows=30, weight="times"
        ).models
    )
    [expected] = records(
        RobustCovariance(repeated_df, ["x", "y"], ridge=1, min_rows=30).models
    )
    assert model == expected and model["centre"][0] < 100


def test_distinct_texts_with_equal_statistics_are_counted_separately(spark):
    rng, words = random.Random(14), prose(0).split()
    shuffled_rows = numbered(
        " ".join(rng.sample(words, len(words))) for _ in range(120)
    )
    # Synthetic low-quality texts: fewer than the shuffled texts, but with more varied statistics.
    low_quality_rows = numbered(
        (add_currency_signs(prose(seed)) for seed in range(40)), start=200
    )
    verdicts_df = assess_quality(
        documents(spark, shuffled_rows + low_quality_rows)
    ).select("doc_id", "kept")
    assert_rows(
        verdicts_df,
        [(row[0], True) for row in shuffled_rows]
        + [(row[0], False) for row in low_quality_rows],
    )


def test_quality_is_assessed_per_language_and_source(spark):
    normal_rows = numbered(prose(seed) for seed in range(80))
    shop_rows = numbered(
        (add_currency_signs(prose(seed)) for seed in range(100, 140)),
        source="shop",
        start=100,
    )
    rare_rows = [(200, prose(200), "en", "rare"), (201, prose(201), "xx", "web")]
    # Synthetic low-quality texts. Duplicates of the first outnumber all other documents from its source.
    low_quality_rows = numbered(
        [add_currency_signs(prose(300))] * 200
        + [prose(301).upper(), "too short", "again and " * 60],
        start=300,
    )
    docs_df = documents(
        spark,
        normal_rows
        + shop_rows
        + rare_rows
        + low_quality_rows
        + [(600, prose(600).upper(), "xx", None)]
        + EDGE_CASE_ROWS,
    )

    expected = (
        normal_rows
        + shop_rows
        + rare_rows
        + [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    )
    assert_rows(filter_by_quality(docs_df), records(documents(spark, expected)))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_falls_back_to_base_rules_with_too_few_documents(spark, rows):
    counts = [(row[0], *brute_force.compute_text_stats(row[1])) for row in rows]
    verdicts_df = assess_quality(documents(spark, rows)).drop(*COUNT_COLUMNS[5:])
    assert_rows(verdicts_df, [(*row, row[1] == 0, row[1] > 0, None) for row in counts])


def test_evaluate_quality_matches_labels_without_python_udfs(
    spark, data_dir, monkeypatch
):
    staged_dfs, original_stage = [], storage.stage
    monkeypatch.setattr(
        storage, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    result_df = jobs.evaluate_quality(spark, data_dir)
    for df in [*staged_dfs, result_df]:
        assert not re.search(
            "Python|Arrow|Pandas|RDD", df._jdf.queryExecution().analyzed().toString()
        )
    bigint_dtypes = [(name, "bigint") for name in ("doc_id", *COUNT_COLUMNS[:5])]
    assert result_df.dtypes[:8] == [
        *bigint_dtypes,
        ("base_failed", "boolean"),
        ("kept", "boolean"),
    ]

    counts = [
        (row["doc_id"], *brute_force.compute_text_stats(row["text"]))
        for row in read_rows(data_dir)
    ]
    assert_rows(
        result_df.drop("kept", "distance"),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in counts],
    )
    verdicts_by_id = {row["doc_id"]: row for row in records(result_df)}
    for label in read_rows(data_dir, "labels"):
        verdict = verdicts_by_id[label["doc_id"]]
        assert verdict["kept"] == (label["quality"] == 1 and not verdict["base_failed"])
