import numpy as np
import pytest
from pyspark.sql.functions import lit

from newsgauge.llm.url_filter import (
    Rule,
    UrlModel,
    hashed_ngram_features,
    extract_host,
    classify_urls,
    extract_path,
)
from tests.llm.corpus import get_executed_plan

# Synthetic URLs under the reserved .example top-level domain.
LABELLED_URLS = [
    (f"https://{prefix}-{keyword}.example/{keyword}/{i}", blocked)
    for blocked, keywords in (
        (True, "casino pills poker"),
        (False, "museum garden science"),
    )
    for i, prefix in enumerate(["best", "my", "top", "city"])
    for keyword in keywords.split()
]
UNTRAINED_MODEL = UrlModel([0.0] * 16)


def make_urls_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


@pytest.fixture(scope="module")
def labelled(spark):
    edge_case_rows = [
        (None, True),
        ("https://unlabelled.example/", None),
        LABELLED_URLS[0],
    ]
    return spark.createDataFrame(
        LABELLED_URLS + edge_case_rows, "url string, blocked boolean"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return UrlModel.fit(labelled, n_buckets=1024, l2=0.01)


@pytest.mark.parametrize("false_block_cost", [1, 2])
def test_fit_converges_to_same_optimum_as_newtons_method(labelled, false_block_cost):
    model = UrlModel.fit(
        labelled, n_buckets=1024, l2=0.01, false_block_cost=false_block_cost
    )
    ngrams = hashed_ngram_features(extract_host("url"), extract_path("url"), 1024)
    rows = (
        labelled.dropna().distinct().select("blocked", ngrams.alias("grams")).collect()
    )
    features = np.zeros((len(rows), 1025))
    labels = np.array([row.blocked for row in rows])
    features[:, -1] = 1
    for i, row in enumerate(rows):
        for bucket, value in row.grams:
            features[i, bucket] += value
    weights = np.zeros(1025)
    sample_weights = np.where(labels, 1, false_block_cost) / len(rows)
    for _ in range(8):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (
            sample_weights * p * (1 - p)
        ) @ features + 0.01 * np.eye(1025)
        weights -= np.linalg.solve(
            hessian, features.T @ (sample_weights * (p - labels)) + 0.01 * weights
        )
    assert [*model.weights, model.bias] == pytest.approx(weights, abs=0.05)


def test_model_classifies_unseen_hosts_and_paths(spark, model):
    expected = {
        "http://royal-casino.test/": "block",
        "http://plain.test/poker/pills": "block",
        "http://sciencemuseum.test/": "allow",
        "http://plain.test/garden": "allow",
    }
    assert {
        row.url: row.verdict
        for row in classify_urls(make_urls_df(spark, expected), model).collect()
    } == expected


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        Rule("allow", "test", "/"),
        Rule("block", "site.test", "/en/"),
        Rule("allow", "www.site.test", "/en/"),
        Rule("allow", "tie.test"),
        Rule("block", "tie.test"),
    ]
    cases = {
        "http://site.test/en/1": ("site.test", "/en/1", "site.test/en/", "block"),
        "HTTP://A.WWW.Site.test/en/É?x=/#y": (
            "a.www.site.test",
            "/en/É",
            "www.site.test/en/",
            "allow",
        ),
        "http://website.test/en/": ("website.test", "/en/", "test/", "allow"),
        "http://site.test/EN/#/en/": ("site.test", "/EN/", "test/", "allow"),
        "http://site.test?to=http://x/en/": ("site.test", "", None, "allow"),
        "http://É.test:80/a\nb": ("É.test:80", "/a\nb", None, "allow"),
        "ftp://tie.test": ("tie.test", "", "tie.test", "block"),
        "site.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_rows = classify_urls(
        make_urls_df(spark, cases), UNTRAINED_MODEL, rules
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == cases


def test_handles_long_duplicate_urls_and_column_name_collisions(spark, model):
    long_url = "http://plain.test/" + "x" * 50_000 + "/poker" * 20_000
    pages_df = make_urls_df(spark, [long_url, long_url]).withColumns(
        dict.fromkeys(["Host", "a.b", "verdict"], lit(1))
    )
    classified_df = classify_urls(pages_df, model)
    assert (
        classified_df.columns
        == "page_id url a.b host path rule verdict block_probability".split()
    )
    assert [row.verdict for row in classified_df.collect()] == ["block", "block"]
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Exchange", "Python")
    )


def test_handles_empty_input(spark, labelled):
    model = UrlModel.fit(labelled.limit(0), n_buckets=8)
    assert (
        classify_urls(make_urls_df(spark, ["http://a.test/"]), model)
        .first()
        .block_probability
        == 0.5
    )
    assert classify_urls(make_urls_df(spark, []), model).count() == 0
