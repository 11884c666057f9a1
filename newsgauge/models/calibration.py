"""Calibrate classifier scores against fact-check verdicts."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from newsgauge.functions.scores import is_scored, probability
from newsgauge.models.verdicts import with_verdict
from newsgauge.schemas import POST_KEY


def calibrate(posts: DataFrame, fact_checks: DataFrame, model_path: str) -> DataFrame:
    """Compute ``calibrated_prob`` for each scored post; null if no scored post has a verdict.

    Fits an isotonic regression of verdicts on scores and saves it to ``model_path``. The saved
    model can be read with MLlib's ``IsotonicRegressionModel.load``.
    """
    scored = posts.filter(is_scored()).select(
        *POST_KEY, "prob_fake", probability().alias("score")
    )
    fake_rates = (
        with_verdict(scored, fact_checks)
        .groupBy("score")
        .agg(
            avg(col("ruled_fake").cast("int")).alias("fake_share"),
            count("*").alias("n_posts"),
        )
    )
    calibrator = IsotonicRegression(
        featuresCol="score",
        labelCol="fake_share",
        weightCol="n_posts",
        predictionCol="calibrated_prob",
    ).fit(fake_rates)
    calibrator.save(model_path)
    if len(calibrator.boundaries) == 0:
        return scored.withColumn("calibrated_prob", lit(None).cast("double")).drop(
            "score"
        )
    return calibrator.transform(scored).drop("score")
