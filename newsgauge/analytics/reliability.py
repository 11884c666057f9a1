"""News reliability metrics by subreddit, author, domain and period.

Every report starts with a map-side partial aggregation, so a dominant subreddit, author or
domain does not cause skew. Window functions run only over daily or hourly aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from newsgauge.functions import clock
from newsgauge.functions.origin import domain, known_author
from newsgauge.functions.scores import is_fake, is_scored, valid_score
from newsgauge.models.scorer import Scorer
from newsgauge.operators.listings import WATCHED_SUBREDDITS, filter_watched_subreddits
from newsgauge.operators.messages import get_latest_posts, parse_valid_messages
from newsgauge.operators.rows import with_columns_once, with_non_null_columns
from newsgauge.operators.running import build_cumulative_histogram, median
from newsgauge.schemas import POST_KEY

_ADDITIVE_COLUMNS = ["n_posts", "n_scored", "n_fake", "score_sum"]


def compute_reliability(posts: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_posts``, ``n_scored``, ``n_fake`` and three ratios over scored posts per group."""
    return _with_ratios(posts.groupBy(*group_cols).agg(*_additive_aggs()))


def by_subreddit(posts: DataFrame) -> DataFrame:
    return compute_reliability(posts, "subreddit")


def by_domain(posts: DataFrame) -> DataFrame:
    return compute_reliability(with_non_null_columns(posts, domain=domain()), "domain")


def by_author(posts: DataFrame) -> DataFrame:
    """Compute reliability per known author, with the number of subreddits they post in."""
    author_stats = (
        posts.filter(known_author().isNotNull())
        .groupBy("author")
        .agg(*_additive_aggs(), count_distinct("subreddit").alias("n_subreddits"))
    )
    report = _with_ratios(author_stats)
    return report.select(*report.drop("n_subreddits").columns, "n_subreddits")


def by_period(posts: DataFrame) -> DataFrame:
    """Compute reliability per UTC hour, day and week by rolling up hourly aggregates."""
    hourly_stats = posts.groupBy(clock.utc_hour("post_time").alias("hour")).agg(
        *_additive_aggs()
    )
    periods = hourly_stats.withColumns(
        {
            "day": clock.start_of_day(clock.utc_date("hour")),
            "week": clock.start_of_day(clock.utc_week("hour")),
        }
    ).unpivot(_ADDITIVE_COLUMNS, ["hour", "day", "week"], "grain", "period_start")
    return _with_ratios(periods.groupBy("grain", "period_start").agg(*_rollup_aggs()))


def daily_by_dimension(posts: DataFrame) -> DataFrame:
    """Compute daily reliability per subreddit, author or domain in a single pass over the posts."""
    unpivoted = posts.select(
        clock.utc_date("post_time").alias("report_date"),
        "prob_fake",
        "subreddit",
        known_author().alias("author"),
        domain().alias("domain"),
    ).unpivot(
        ["report_date", "prob_fake"],
        ["subreddit", "author", "domain"],
        "dimension",
        "name",
    )
    return compute_reliability(
        unpivoted.filter("name IS NOT NULL"), "report_date", "dimension", "name"
    )


def build_report_from_messages(
    records: DataFrame, scorer: Scorer, subreddits: Sequence[str] = WATCHED_SUBREDDITS
) -> DataFrame:
    """Parse, deduplicate and score raw topic records, and report on the watched subreddits."""
    posts = filter_watched_subreddits(
        get_latest_posts(parse_valid_messages(records)), subreddits
    )
    return by_subreddit(scorer.probabilities(posts, [*POST_KEY, "subreddit"])).drop(
        "n_scored"
    )


def cube(posts: DataFrame) -> DataFrame:
    """Compute all subtotals by subreddit, domain and week; ``rolled_up`` is the grouping ID bitmask."""
    dimensions = ["subreddit", "domain", "week_start"]
    pre_aggregated = (
        with_columns_once(
            posts, domain=domain(), week_start=clock.utc_week("post_time")
        )
        .groupBy(*dimensions, known_author().alias("author"))
        .agg(*_additive_aggs())
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *_rollup_aggs(),
        count_distinct("author").alias("n_authors"),
    )
    return _with_ratios(totals).select(
        "rolled_up",
        *dimensions,
        "n_posts",
        "n_scored",
        "n_fake",
        "n_authors",
        "reliability",
    )


def compute_rolling_trend(posts: DataFrame) -> DataFrame:
    """Compute reliability per subreddit and day over the current and previous seven-day windows."""
    date_window = Window.partitionBy("subreddit").orderBy("report_date")
    active_days = (
        posts.filter("subreddit IS NOT NULL")
        .groupBy("subreddit", clock.utc_date("post_time").alias("report_date"))
        .agg(*_additive_aggs())
        .withColumn("next_active", lead("report_date").over(date_window))
    )
    days_covered = coalesce(datediff("next_active", "report_date"), lit(1))
    is_active = (col("offset") == 0).cast("int")
    all_days = active_days.withColumn(
        "offset", explode(sequence(lit(0), days_covered - 1))
    ).select(
        "subreddit",
        date_add("report_date", "offset").alias("report_date"),
        (is_active * col("n_scored")).alias("n_scored"),
        (is_active * col("score_sum")).alias("score_sum"),
    )

    def reliability_over(window) -> Column:
        return 1 - try_divide(
            F.sum("score_sum").over(window), F.sum("n_scored").over(window)
        )

    current_window = date_window.rowsBetween(-6, 0)
    previous_window = date_window.rowsBetween(-13, -7)
    return all_days.select(
        "subreddit",
        "report_date",
        "n_scored",
        F.sum("n_scored").over(current_window).alias("n_scored_7d"),
        reliability_over(current_window).alias("reliability_7d"),
        reliability_over(previous_window).alias("reliability_prev_7d"),
    )


def compute_upvote_weighted(posts: DataFrame) -> DataFrame:
    """Compute reliability per subreddit and post type, weighted by upvotes to reflect exposure."""
    scored = posts.filter(is_scored() & isnotnull("upvotes")).withColumn(
        "is_fake", is_fake()
    )
    histogram = build_cumulative_histogram(
        scored,
        ["subreddit", "is_self", "is_fake"],
        "upvotes",
        F.sum("prob_fake").alias("score_sum"),
    )
    fake, upvotes = col("is_fake"), col("upvotes")
    weight = greatest(upvotes, lit(0))
    total_weight = F.sum(weight * col("n_values"))
    fake_weight = F.sum(when(fake, weight * col("n_values")).otherwise(0))
    mean_score = try_divide(F.sum(weight * col("score_sum")), total_weight)
    return histogram.groupBy("subreddit", "is_self").agg(
        F.sum("n_values").alias("n_scored"),
        total_weight.alias("total_weight"),
        (1 - mean_score).alias("weighted_reliability"),
        try_divide(fake_weight, total_weight).alias("fake_vote_share"),
        median(when(fake, upvotes)).alias("median_fake_upvotes"),
        median(when(~fake, upvotes)).alias("median_true_upvotes"),
    )


def _additive_aggs() -> list[Column]:
    """Return the aggregates used to derive the ratios. Unlike ratios, they can be rolled up."""
    return [
        count("*").alias("n_posts"),
        count_if(is_scored()).alias("n_scored"),
        count_if(is_fake()).alias("n_fake"),
        F.sum(valid_score()).alias("score_sum"),
    ]


def _rollup_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS]


def _with_ratios(stats: DataFrame) -> DataFrame:
    mean_score = try_divide("score_sum", "n_scored")
    ratios = {
        "avg_prob_fake": mean_score,
        "fake_rate": try_divide("n_fake", "n_scored"),
        "reliability": 1 - mean_score,
    }
    return stats.withColumns(ratios).drop("score_sum")
