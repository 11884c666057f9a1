"""Queries for model evaluation and training, using fact-check verdicts as labels."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsgauge.analytics import evaluation
from newsgauge.analytics.reliability import compute_reliability
from newsgauge.models import calibration, naive_bayes, topics, trust
from newsgauge.models.scorer import classify
from newsgauge.schemas import POST_KEY
from newsgauge.scratch import materialize, new_temp_path
from newsgauge.sources.inputs import read_input

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2025, 11, 3)


def evaluate_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored scores against the verdicts, overall and per subreddit.

    The positive class is Fake, predicted for scores above 0.85. Returns the confusion matrix counts,
    precision, recall, ROC AUC and Brier score; a ratio with a zero denominator is null.
    """
    return evaluation.evaluate(*_read_posts_and_verdicts(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each classification threshold against the verdicts.

    Returns one row per threshold, in 1% steps. ``is_best`` marks the highest F1 score, with ties
    broken by the higher threshold.
    """
    return evaluation.sweep_thresholds(*_read_posts_and_verdicts(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week drift in each subreddit's score distribution.

    ``drift`` is the population stability index (PSI) over ten score bins with add-one smoothing;
    0 means no change. It needs no labels, so it gives early warning of model degradation.
    """
    return evaluation.compute_weekly_drift(read_input(spark, data_dir, "posts"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a random sample of unlabelled posts, stratified by subreddit and score band.

    Samples up to 20 posts per stratum. The bands are low (up to 0.5), doubtful (up to 0.85) and
    fake. ``weight`` is the inverse sampling probability, for unbiased estimates from the verdicts.
    """
    return evaluation.stratified_sample(*_read_posts_and_verdicts(spark, data_dir))


def train_fake_classifier(
    spark: SparkSession, data_dir: str, first_held_out: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a text classifier on labelled posts before ``first_held_out``; score the holdout set.

    The model is saved and reloaded before scoring. Evaluation metrics for the labelled holdout
    posts are logged.
    """
    posts, fact_checks = _read_posts_and_verdicts(spark, data_dir)
    is_held_out = col("post_date") >= first_held_out
    model_path = new_temp_path(spark, "classifier")
    naive_bayes.train(posts.filter(~is_held_out), fact_checks, model_path)
    model = naive_bayes.load_trained(spark, model_path)
    scored = materialize(
        classify(posts.filter(is_held_out), model, [*POST_KEY, "subreddit"]), "held-out"
    )
    metrics = evaluation.evaluate(scored, fact_checks).filter("scope = 'all'").first()
    log.info("Quality on the held-out posts: %s", metrics.asDict())
    return scored.drop("subreddit")


def cross_validate_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes smoothing values using leave-one-week-out cross-validation.

    Returns one row per smoothing value and held-out week; a lower ``brier`` is better. The best
    smoothing value is logged.
    """
    folds = materialize(
        naive_bayes.cross_validate(*_read_posts_and_verdicts(spark, data_dir)), "folds"
    )
    log.info(
        "The smoothing with the lowest mean Brier score is %s",
        naive_bayes.select_best_smoothing(folds),
    )
    return folds


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scored post with its score calibrated to the fake rate observed in the verdicts.

    ``calibrated_prob`` is monotonically non-decreasing in the score, so it corrects the scale while
    preserving the ranking.
    """
    model_path = new_temp_path(spark, "calibration")
    return calibration.calibrate(*_read_posts_and_verdicts(spark, data_dir), model_path)


def learn_trust_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a trust score per link post from its score, source history and corroboration.

    ``trust`` is the predicted probability of a True fact-check verdict.
    """
    return trust.learn_trust(
        *_read_posts_and_verdicts(spark, data_dir), new_temp_path(spark, "trust")
    )


def story_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model, assign each post to a topic, and compute reliability per topic.

    Returns one row per topic, labelled by its ``top_words``, plus a null-topic row for posts with no
    tokens. The ``topics`` command saves the per-post assignments.
    """
    posts = read_input(spark, data_dir, "posts").select(
        *POST_KEY, "prob_fake", "title", "text"
    )
    return compute_reliability(
        materialize(topics.assign_topics(posts), "post-topics"), "topic", "top_words"
    )


def _read_posts_and_verdicts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "posts"), read_input(
        spark, data_dir, "fact_checks"
    )
