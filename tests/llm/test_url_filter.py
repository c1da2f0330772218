"""Tests for URL filtering. All URLs are synthetic."""

import numpy as np
import pytest

from millrace.llm import jobs
from millrace.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from millrace.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    label_by_host_words,
    train_url_model,
)
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import assert_rows, records


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(label_by_host_words(make_pages_df(spark, [])))


def test_fit_logistic_recovers_known_coefficients():
    rng = np.random.default_rng(12)
    features = rng.normal(size=(20_000, 3))
    true_coefficients = np.array([2.0, -1.0, 0.0])
    labels = rng.random(len(features)) < sigmoid(features @ true_coefficients)
    coefficients = fit_logistic(
        SparseMatrix.of_dense(features), labels, np.ones(len(labels)), penalty=0.01
    )
    assert coefficients == pytest.approx(true_coefficients, abs=0.1)


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = {
        "https://WWW.Example.NET/en/Page?x=/de/#y": (
            "www.example.net",
            "/en/Page",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, ALLOW),
        "http://internet/": ("internet", "/", None, ALLOW),
        "x?y://ÉX.example.com/de/a\nb://c": (
            "Éx.example.com",
            "/de/a\nb://c",
            "example.com/de/",
            BLOCK,
        ),
        f"ftp://a.org/fr/{'x' * 300_000}": (
            "a.org",
            f"/fr/{'x' * 300_000}",
            "org/fr/",
            ALLOW,
        ),
        **dict.fromkeys(["example.net/en/", "", "://", None], ("", "", None, ALLOW)),
    }
    rows = [*enumerate(cases), (None, None), (3, "http://net/")]
    verdicts_df = classify_urls(make_pages_df(spark, rows), untrained, jobs.URL_RULES)
    assert_rows(verdicts_df, [(page_id, *cases[url], 0.5) for page_id, url in rows])


def test_handles_rule_ties_and_empty_input(spark, untrained):
    rules = [
        Rule(BLOCK, "test", "/ab"),
        Rule(ALLOW, "a.test", "/"),
        Rule(ALLOW, "b.test"),
        Rule(BLOCK, "b.test"),
    ]
    verdicts_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.test/ab"), (2, "http://b.test/")]),
        untrained,
        rules,
    )
    assert_rows(verdicts_df.select("page_id", "verdict"), [(1, ALLOW), (2, BLOCK)])
    assert classify_urls(make_pages_df(spark, []), untrained).isEmpty()


def test_model_generalizes_to_unseen_urls(spark):
    site_names = prose("sites", 600).replace(".", "").split()
    url_templates = {
        "https://{}casino.example/": True,
        "http://{}.example/buy-pills/now": True,
        "https://{}.example/recipes/soup": False,
        "http://www.{}.example/": False,
    }
    labelled_rows = [
        (template.format(name), blocked)
        for name in site_names
        for template, blocked in url_templates.items()
    ]
    train_rows = labelled_rows[:800] + [(None, False), ("http://a.example/", None)]
    holdout_rows = labelled_rows[800:]
    model = train_url_model(
        with_clashing_columns(
            spark.createDataFrame(train_rows, "url string, blocked boolean")
        ),
        300,
    )

    predictions = records(
        classify_urls(
            make_pages_df(
                spark, [(page_id, url) for page_id, (url, _) in enumerate(holdout_rows)]
            ),
            model,
        )
    )
    assert (
        np.mean(
            [
                (row["verdict"] == BLOCK) == holdout_rows[row["page_id"]][1]
                for row in predictions
            ]
        )
        > 0.99
    )


def test_classify_page_urls(spark, data_dir):
    result_df = jobs.classify_page_urls(spark, data_dir)
    string_dtypes = [(name, "string") for name in ("host", "path", "rule", "verdict")]
    assert result_df.dtypes[:5] == [("page_id", "bigint"), *string_dtypes]
    model_verdicts_df = result_df.where("rule IS NULL").selectExpr(
        "host RLIKE 'casino|bets|pills|ads-|spam'", "verdict"
    )
    assert_rows(model_verdicts_df.distinct(), [(True, BLOCK), (False, ALLOW)])
