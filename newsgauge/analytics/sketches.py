"""Approximate aggregates from fixed-size sketches that can be merged across tasks and days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from newsgauge.analytics.moderation import filter_fake_posts
from newsgauge.functions.clock import start_of_week, utc_date
from newsgauge.functions.origin import domain, known_author
from newsgauge.functions.scores import is_scored
from newsgauge.operators.rows import with_non_null_columns
from newsgauge.schemas import BINARY, DATE, LONG, STRING, schema
from newsgauge.sources.tables import DayTable

_SUMMARY_SCHEMA = schema(
    day=DATE, subreddit=STRING, n_fake=LONG, authors=BINARY, urls=BINARY
)

# A HyperLogLog sketch with 2^14 registers uses at most 16 KB and has about 0.8% relative error.
_SKETCH_BITS = 14

# The quantile rank error is at most 1 / _QUANTILE_ACCURACY of a group's row count.
_QUANTILE_ACCURACY = 1000


def summary_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table that stores the output of ``build_daily_spreader_summaries``."""
    return DayTable(spark, path, _SUMMARY_SCHEMA, ["day", "subreddit"])


def build_daily_spreader_summaries(posts: DataFrame) -> DataFrame:
    """Count fake posts and build HLL sketches of their authors and URLs per subreddit and day."""
    return (
        filter_fake_posts(posts)
        .groupBy(utc_date("post_time").alias("day"), "subreddit")
        .agg(
            count("*").alias("n_fake"),
            _sketch_agg(known_author()).alias("authors"),
            _sketch_agg(col("url")).alias("urls"),
        )
    )


def estimate_spreaders_by_period(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct authors and URLs of fake posts per day, week and overall."""
    periods = summaries.withColumns(
        {"week": start_of_week("day"), "all": lit(None).cast("date")}
    )
    return (
        periods.unpivot(
            _SUMMARY_SCHEMA.names[1:], ["day", "week", "all"], "grain", "period_start"
        )
        .groupBy("subreddit", "grain", "period_start")
        .agg(
            F.sum("n_fake").alias("n_fake"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("n_authors"),
            hll_sketch_estimate(hll_union_agg("urls")).alias("n_urls"),
        )
    )


def compute_score_quantiles(posts: DataFrame) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of each domain's scores."""
    percentiles = [10, 50, 90]
    quantiles = percentile_approx(
        "prob_fake", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_non_null_columns(posts.filter(is_scored()), domain=domain())
        .groupBy("domain")
        .agg(
            count("*").alias("n_scored"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def _sketch_agg(column: Column) -> Column:
    """Build an HLL sketch, hashing values first because ``hll_sketch_agg`` skips empty strings."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _SKETCH_BITS)
