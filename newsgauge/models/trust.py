"""Learn a trust score per link from its classifier score, domain reputation and corroboration."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from newsgauge.analytics.stories import with_story_domains
from newsgauge.functions.origin import domain
from newsgauge.functions.scores import is_scored, probability, sigmoid
from newsgauge.functions.text import story
from newsgauge.models.verdicts import with_verdict
from newsgauge.operators.joins import skew_aware_left_join
from newsgauge.operators.rows import with_columns_once, with_non_null_columns
from newsgauge.schemas import POST_KEY
from newsgauge.scratch import cached, materialize

FEATURES = ["own_score", "domain_score", "corroborated"]


def learn_trust(posts: DataFrame, fact_checks: DataFrame, model_path: str) -> DataFrame:
    """Predict ``trust``, the probability of a True verdict, for each scored post with a domain.

    Fits a logistic regression and saves its weights and intercept as a one-row table at ``model_path``.
    If either class is missing from the verdicts, the weights, intercept and ``trust`` are null.
    """
    features = materialize(build_trust_features(posts), "trust-features")
    coefficients = _fit(with_verdict(features, fact_checks))
    weights = {
        name: lit(coefficients.get(name)).cast("double")
        for name in ["intercept", *FEATURES]
    }
    posts.sparkSession.range(0, 1, 1, 1).withColumns(weights).drop("id").write.parquet(
        model_path
    )
    log_odds = sum(
        (weights[name] * col(name) for name in FEATURES), weights["intercept"]
    )
    return features.select(*POST_KEY, sigmoid(log_odds).alias("trust"))


def build_trust_features(posts: DataFrame) -> DataFrame:
    """Build per-post features: score, domain mean score and a flag for stories on two or more domains."""
    links = with_non_null_columns(posts, domain=domain())
    domain_stats = (
        links.filter(is_scored())
        .groupBy("domain")
        .agg(count("*").alias("n_posts"), avg("prob_fake").alias("domain_score"))
    )
    story_links = with_columns_once(links, story=story()).select(
        *POST_KEY, "prob_fake", "domain", "story"
    )
    scored = with_story_domains(story_links).filter(is_scored()).drop("story")
    return skew_aware_left_join(scored, domain_stats, ["domain"], "n_posts").select(
        *POST_KEY,
        probability().alias("own_score"),
        "domain_score",
        (col("n_story_domains") >= 2).cast("double").alias("corroborated"),
    )


def _fit(labelled: DataFrame, l2_penalty: float = 0.005) -> dict[str, float]:
    """Minimize the mean log loss plus ``l2_penalty`` times the sum of squared weights."""
    training_data = labelled.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        (~col("ruled_fake")).cast("double").alias("label"),
    )
    with cached(training_data):
        if training_data.select("label").distinct().count() < 2:
            return {}
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-12
        )
        model = estimator.fit(training_data)
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }
