"""Label posts with fact-check verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsgauge.functions.scores import FAKE, TRUE


def with_verdict(
    posts: DataFrame, fact_checks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the boolean label ``ruled_fake``, ignoring verdicts that are not exactly Fake or True.

    Both join inputs are direct scans, so adaptive query execution can handle skew in ``post_id``.
    """
    verdict = col("verdict")
    labels = fact_checks.filter(verdict.isin(FAKE, TRUE))
    return posts.join(
        labels.select("post_id", (verdict == FAKE).alias("ruled_fake")), "post_id", how
    )
