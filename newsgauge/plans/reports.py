"""Reliability, credibility and moderation reports on the post table."""

from pyspark.sql import DataFrame, SparkSession

from newsgauge.analytics import credibility, moderation, reliability, sketches
from newsgauge.jobs import publishing
from newsgauge.scratch import new_temp_path
from newsgauge.sources.inputs import read_input


def reliability_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute news reliability per subreddit.

    ``n_posts`` counts all rows. ``avg_prob_fake``, ``fake_rate`` and ``reliability``
    (``1 - avg_prob_fake``) use only scored posts and are null if there are none. The other reports
    share these columns.
    """
    return reliability.by_subreddit(read_input(spark, data_dir, "posts"))


def reliability_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute news reliability per author.

    Deleted accounts are excluded. ``n_subreddits`` counts the distinct subreddits an author posts in.
    """
    return reliability.by_author(read_input(spark, data_dir, "posts"))


def reliability_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability per linked news domain.

    Text posts and non-web URLs are excluded.
    """
    return reliability.by_domain(read_input(spark, data_dir, "posts"))


def reliability_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability per hour, day and week.

    Periods are based on ``post_time`` in UTC, and weeks start on Monday.
    """
    return reliability.by_period(read_input(spark, data_dir, "posts"))


def reliability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability by subreddit, domain and week, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask: 4 for all subreddits, 2 for all domains and 1 for all
    weeks. It distinguishes a subtotal from a group with a null subreddit or domain.
    """
    return reliability.cube(read_input(spark, data_dir, "posts"))


def reliability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day reliability per subreddit and day, with the previous week's value.

    Days without posts are filled in between a subreddit's first and last post, so charts have no
    gaps.
    """
    return reliability.compute_rolling_trend(read_input(spark, data_dir, "posts"))


def upvote_weighted_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upvote-weighted reliability and upvote statistics for fake and true posts.

    Returns one row per subreddit and ``is_self``, over scored posts with non-null upvotes. Negative
    upvotes get zero weight; the medians are exact and use the raw values.
    """
    return reliability.compute_upvote_weighted(read_input(spark, data_dir, "posts"))


def publish_reliability_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard table: daily reliability per subreddit, author and domain."""
    reports = publishing.report_table(spark, new_temp_path(spark, "reports"))
    publishing.publish_reports(read_input(spark, data_dir, "posts"), reports)
    return reports.read()


def source_credibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a credibility score per domain, shrinking low-volume sources towards the global mean.

    The score is the domain's share of true posts, smoothed with ten pseudo-observations at
    ``overall_true_share``.
    """
    return credibility.compute_domain_credibility(
        read_input(spark, data_dir, "posts")
    ).drop("n_posts")


def post_trust_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every post with its predicted label, source credibility and corroboration count.

    ``n_other_domains`` counts the domains, excluding the post's own, that report the same story at
    any time.
    """
    return credibility.build_trust_signals(read_input(spark, data_dir, "posts"))


def credibility_at_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time source credibility for each link post, as of its post time.

    Only scores already written by then are counted, so the result can be used for model training
    without data leakage.
    """
    return credibility.compute_point_in_time_credibility(
        read_input(spark, data_dir, "posts")
    )


def propagate_source_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate trust scores over the author-domain graph for ten iterations.

    This also rates sources with few scored posts, based on the authors who share them. Returns one
    row per author and per domain (``kind``); ``n_links`` is the node's degree.
    """
    return credibility.propagate_trust(read_input(spark, data_dir, "posts"))


def fake_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in fake posts per subreddit.

    A spike requires at least two fake posts and more than three times the hourly mean of the
    preceding 24 hours. A low ``n_authors`` suggests a coordinated campaign.
    """
    return moderation.detect_hourly_spikes(read_input(spark, data_dir, "posts"))


def top_fake_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most upvoted fake posts per subreddit and day."""
    return moderation.top_posts(read_input(spark, data_dir, "posts"))


def top_fake_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five domains by fake post count for each subreddit.

    ``running_share`` is the cumulative share of the subreddit's fake links that would be removed by
    blocking the domains up to this rank.
    """
    return moderation.top_domains(read_input(spark, data_dir, "posts"))


def fake_headline_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between headline words and posts scored as fake.

    Returns one row per word that appears in at least five scored posts. An ``odds_ratio`` above 1
    means the word is associated with fake posts.
    """
    return moderation.compute_word_odds_ratios(read_input(spark, data_dir, "posts"))


def approx_top_fake_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams in fake headlines for each week.

    A bigram must occur at least three times and make up at least 0.02% of the week's ``n_total``.
    """
    return moderation.find_frequent_phrases(read_input(spark, data_dir, "posts"))


def approx_fake_spreaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and URL counts for fake posts from stored daily sketches.

    Returns one row per subreddit and period; ``grain`` is day, week or all. Coarser grains merge the
    sketches without rescanning the posts.
    """
    summaries = sketches.summary_table(spark, new_temp_path(spark, "spreaders"))
    summaries.write(
        sketches.build_daily_spreader_summaries(read_input(spark, data_dir, "posts"))
    )
    return sketches.estimate_spreaders_by_period(summaries.read())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per news domain.

    ``p10``, ``p50`` and ``p90`` are observed scores with a relative rank error of at most 0.001.
    """
    return sketches.compute_score_quantiles(read_input(spark, data_dir, "posts"))
