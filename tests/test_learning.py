"""Tests that validate fitted models against independent solvers or on held-out data."""

import logging
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql.functions import col, regexp_extract, when

from newsgauge.models import calibration, naive_bayes, topics, trust
from newsgauge.models.scorer import classify
from newsgauge.plans import common_sql as sql
from newsgauge.plans import learning
from newsgauge.schemas import FACT_CHECK, POST, POST_KEY
from newsgauge.sources.inputs import read_input
from tests.builders import (
    SECONDS_PER_DAY,
    make_df,
    append_parquet_file,
    make_post,
    values,
)
from tests.expected import run_sql


def make_verdict_rows(**verdicts_by_post_id) -> list[dict]:
    return [
        {"post_id": post_id, "verdict": verdict}
        for post_id, verdict in verdicts_by_post_id.items()
    ]


def make_verdicts_df(spark, **verdicts_by_post_id):
    return make_df(spark, make_verdict_rows(**verdicts_by_post_id), FACT_CHECK)


def collect_in_key_order(df, column: str) -> list:
    return [row[-1] for row in values(df, *POST_KEY, column)]


def pool_adjacent_violators(labels_by_score: dict[float, list[int]]) -> list[float]:
    blocks = []
    for score in sorted(labels_by_score):
        blocks.append([sum(labels_by_score[score]), len(labels_by_score[score]), 1])
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]
        ):
            blocks[-2:] = [np.add(blocks[-2], blocks[-1])]
    return [
        n_fake / n_labels
        for n_fake, n_labels, n_scores in blocks
        for _ in range(n_scores)
    ]


@pytest.mark.parametrize("folder", ["crowded_dir", "sample_dir"])
def test_calibration_matches_isotonic_regression_with_linear_interpolation(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = run_sql(
        f"""SELECT prob_fake::DOUBLE AS score, verdict FROM posts LEFT JOIN fact_checks USING (post_id)
            WHERE {sql.IS_SCORED} ORDER BY {sql.KEY}""",
        data_dir,
    )
    labels_by_score = defaultdict(list)
    for row in rows.to_pylist():
        if row["verdict"] in ("Fake", "True"):
            labels_by_score[row["score"]].append(row["verdict"] == "Fake")
    expected = np.interp(
        rows["score"], sorted(labels_by_score), pool_adjacent_violators(labels_by_score)
    )
    actual = collect_in_key_order(
        learning.calibrate_scores(spark, data_dir), "calibrated_prob"
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_calibration_saves_model_and_returns_null_without_usable_verdicts(
    spark, tmp_path
):
    posts = make_df(
        spark,
        [
            make_post("a", prob_fake=0.25),
            make_post("b", prob_fake=0.75),
            make_post("pending"),
        ],
        POST,
    )
    calibration.calibrate(
        posts, make_verdicts_df(spark, a="True", b="Fake"), str(tmp_path / "fitted")
    )
    assert IsotonicRegressionModel.load(str(tmp_path / "fitted")).predict(0.5) == 0.5
    uncalibrated_posts = calibration.calibrate(
        posts, make_verdicts_df(spark, a="Unclear"), str(tmp_path / "unfitted")
    )
    assert values(uncalibrated_posts, "post_id", "calibrated_prob") == [
        ("a", None),
        ("b", None),
    ]


@pytest.mark.parametrize("folder", ["crowded_dir", "sample_dir"])
def test_trust_score_matches_l2_regularized_logistic_regression(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    rows = run_sql(
        f"""WITH described AS {sql.ENRICHED_POSTS}
            SELECT 1.0::DOUBLE, prob_fake::DOUBLE AS p, avg(p) OVER (PARTITION BY domain),
                   (SELECT count(DISTINCT domain) >= 2 FROM described WHERE story = own.story)::DOUBLE,
                   CASE verdict WHEN 'True' THEN 1 WHEN 'Fake' THEN 0 ELSE -1 END
            FROM described own LEFT JOIN fact_checks USING (post_id)
            WHERE scored AND domain IS NOT NULL ORDER BY {sql.KEY}""",
        data_dir,
    )
    matrix = np.column_stack(rows.columns)
    features, labels = matrix[:, :4], matrix[:, 4]
    x, y = features[labels >= 0], labels[labels >= 0]
    weights = np.zeros(4)
    for _ in range(20_000):
        weights -= x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(
            y
        ) + 0.01 * weights * [0, 1, 1, 1]
    actual = collect_in_key_order(learning.learn_trust_score(spark, data_dir), "trust")
    assert actual == pytest.approx(1 / (1 + np.exp(-features @ weights)), abs=1e-7)


def test_trust_scores_and_saved_weights_are_null_with_single_class(spark, tmp_path):
    posts = make_df(
        spark,
        [make_post(post_id, prob_fake=0.5, url="http://a.example") for post_id in "ab"],
        POST,
    )
    result = trust.learn_trust(
        posts, make_verdicts_df(spark, a="True"), str(tmp_path / "m")
    )
    assert values(result, "trust") == [None, None]
    saved_weights = spark.read.parquet(str(tmp_path / "m")).first().asDict()
    assert saved_weights == dict.fromkeys(["intercept", *trust.FEATURES])


def test_trained_classifier_achieves_and_logs_high_auc_on_held_out_posts(
    spark, sample_dir, caplog
):
    with caplog.at_level(logging.INFO, "newsgauge"):
        scored_posts = learning.train_fake_classifier(spark, sample_dir)
    held_out_posts = read_input(spark, sample_dir, "posts").filter(
        "post_date >= '2025-11-03'"
    )
    assert values(scored_posts, *POST_KEY) == values(held_out_posts, *POST_KEY)
    labelled_posts = scored_posts.join(
        read_input(spark, sample_dir, "fact_checks"), "post_id"
    )
    fake_scores = np.array(
        values(labelled_posts.filter("verdict = 'Fake'"), "prob_fake")
    )
    true_scores = np.array(
        values(labelled_posts.filter("verdict = 'True'"), "prob_fake")
    )
    auc = np.mean(np.sign(fake_scores[:, None] - true_scores) / 2 + 0.5)
    assert auc > 0.8
    assert caplog.records[-1].args["roc_auc"] == pytest.approx(auc)


def test_held_out_verdicts_and_stored_scores_do_not_leak_into_training(spark, tmp_path):
    def train_and_score(
        run_name: str, held_out_verdict: str, stored_score: float
    ) -> list:
        titles = {
            "a": "shock cure",
            "b": "rates held",
            "later": "Cure!",
            "twin": "Cure!",
            "empty": None,
        }
        posts = [
            make_post(
                post_id,
                0 if len(post_id) == 1 else 5 * SECONDS_PER_DAY,
                title=title,
                prob_fake=stored_score,
            )
            for post_id, title in titles.items()
        ]
        verdicts = make_verdict_rows(a="Fake", b="True", later=held_out_verdict)
        append_parquet_file(tmp_path / run_name / "posts.parquet", posts, POST)
        append_parquet_file(
            tmp_path / run_name / "fact_checks.parquet", verdicts, FACT_CHECK
        )
        return collect_in_key_order(
            learning.train_fake_classifier(spark, str(tmp_path / run_name)), "prob_fake"
        )

    empty_score, held_out_score, duplicate_score = train_and_score("one", "Fake", 0.9)
    assert empty_score == 0.5 < held_out_score == duplicate_score
    assert train_and_score("other", "True", 0.1) == [
        empty_score,
        held_out_score,
        duplicate_score,
    ]


def test_model_trained_without_verdicts_predicts_equal_class_probabilities(
    spark, tmp_path
):
    posts = make_df(spark, [make_post("a")], POST)
    naive_bayes.train(posts, make_verdicts_df(spark), str(tmp_path / "model"))
    model = naive_bayes.load_trained(spark, str(tmp_path / "model"))
    assert values(classify(posts, model), "prob_fake") == [0.5]


def test_cross_validation_skips_folds_missing_a_training_class(spark):
    posts = make_df(
        spark,
        [
            make_post("a", title=None),
            make_post("b", title=None),
            make_post("c", 7 * SECONDS_PER_DAY),
        ],
        POST,
    )
    folds = naive_bayes.cross_validate(
        posts, make_verdicts_df(spark, a="Fake", b="True", c="True"), [1, 3]
    )
    assert values(folds, "smoothing", "n_train", "n_test", "brier") == [
        (1, 2, 1, 0.25),
        (3, 2, 1, 0.25),
    ]
    assert naive_bayes.select_best_smoothing(folds) == 1


def test_assign_topics_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    words_by_topic = {
        topic: [f"{topic}{n}" for n in range(25)] for topic in ("bank", "storm", "vote")
    }
    rows = [
        make_post(
            f"{topic}-{n}",
            title=" ".join(["the", *rng.sample(words, 4)]),
            subreddit=topic,
        )
        for topic, words in words_by_topic.items()
        for n in range(80)
    ]
    posts = make_df(
        spark,
        [*rows, make_post("none", title=None), make_post("rare", title="the aardvark")],
        POST,
    )
    assignments = topics.assign_topics(posts, n_topics=5).collect()
    assert sorted(row.post_id for row in assignments if row.topic is None) == ["none"]
    correct_assignments = [
        row for row in assignments if (row.top_words or "").startswith(row.subreddit)
    ]
    assert len(correct_assignments) >= 0.95 * len(rows)


def test_topic_purity_is_robust_to_duplicate_headlines_and_large_vocabulary(
    spark, sample_dir
):
    # Use the news section in the URL's first path segment as ground truth; it is not a model input.
    section = when(~col("is_self"), regexp_extract("url", "://[^/]+/([a-z]{2,})/", 1))
    posts = read_input(spark, sample_dir, "posts").select(
        section.alias("section"), "title", "text"
    )
    duplicate_posts = spark.range(posts.count() // 2).selectExpr(
        "'hot'", "'Breaking: moon stolen'", "NULL"
    )
    unique_word_posts = spark.range(300).selectExpr(
        "NULL",
        "concat_ws(' ', transform(sequence(1, 100), n -> concat('w', id, 'x', n)))",
        "NULL",
    )
    assignments = topics.assign_topics(
        posts.union(duplicate_posts).union(unique_word_posts)
    ).collect()

    n_without_words = posts.filter(
        r"NOT concat_ws('', title, text) RLIKE r'[\p{L}\p{N}]'"
    ).count()
    assert sum(row.topic is None for row in assignments) == n_without_words
    assert len({row.topic for row in assignments if row.section == "hot"}) == 1
    section_counts_by_topic = defaultdict(Counter)
    for row in assignments:
        if row.section not in (None, "", "hot"):
            section_counts_by_topic[row.topic][row.section] += 1
    n_in_majority = sum(
        max(counts.values()) for counts in section_counts_by_topic.values()
    )
    assert n_in_majority > 0.75 * sum(
        counts.total() for counts in section_counts_by_topic.values()
    )


def test_topic_report_counts_every_post(spark, sample_dir):
    report = learning.story_topics(spark, sample_dir)
    topic_sizes = values(report, "n_posts")
    assert sum(topic_sizes) == read_input(spark, sample_dir, "posts").count()
    assert max(topic_sizes) < 0.25 * sum(topic_sizes)
