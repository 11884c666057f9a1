"""Streaming monitors. Each processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from newsgauge.plans.common import load_word_model
from newsgauge.scratch import new_temp_path
from newsgauge.sources.inputs import read_input, stream_input
from newsgauge.streaming.answers import AnswerMatcher, union_event_streams
from newsgauge.streaming.bursts import AuthorBursts
from newsgauge.streaming.domains import (
    CredibilityTagger,
    DomainAlerts,
    StoryCorroboration,
)
from newsgauge.streaming.first_sightings import FirstSightings, HourlyReliability
from newsgauge.streaming.topic_health import LateMessages, PartitionProgress


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by post id, keeping the earliest message sent.

    Later duplicates are ignored even if their votes, text or time differ. Ids never expire.
    """
    job = FirstSightings(spark, new_temp_path(spark, "first-sightings"))
    job.run(stream_input(spark, data_dir, "post_messages"))
    return job.result()


def stream_hourly_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly reliability per subreddit as posts arrive and are scored.

    Each id is counted once, using its first message, in its creation hour regardless of lateness.
    """
    job = HourlyReliability(
        spark, new_temp_path(spark, "hourly"), load_word_model(spark, data_dir)
    )
    job.run(stream_input(spark, data_dir, "post_messages"))
    return job.result()


def stream_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track counts of records, duplicates, invalid messages and offset gaps per topic partition.

    ``n_records`` counts deliveries and ``n_messages`` distinct offsets, of which ``n_invalid`` fail
    validation. ``n_missing_offsets`` counts the offsets missing between the first and the last.
    """
    job = PartitionProgress(spark, new_temp_path(spark, "progress"))
    job.run(stream_input(spark, data_dir, "post_messages"))
    return job.result()


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect posts that arrive more than an hour late, which a watermark would drop.

    Lateness is measured against the latest post time at any lower offset in the same partition,
    regardless of read order.
    """
    job = LateMessages(spark, new_temp_path(spark, "late"))
    job.run(stream_input(spark, data_dir, "post_messages"))
    return job.result()


def stream_domain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect six-hour sliding windows in which most of a domain's scored posts are fake.

    Windows start every hour on the hour and require at least three scored posts.
    """
    job = DomainAlerts(spark, new_temp_path(spark, "alerts"))
    job.run(stream_input(spark, data_dir, "posts"))
    return job.result()


def stream_author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect posting bursts typical of bots and coordinated campaigns.

    A burst is a session of three or more posts by one author with no gap longer than 30 minutes.
    """
    job = AuthorBursts(spark, new_temp_path(spark, "bursts"))
    job.run(stream_input(spark, data_dir, "post_messages"))
    return job.result()


def stream_story_corroboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each story once a second news domain corroborates it.

    Returns the first two domains, their message timestamps and the total domain count.
    """
    job = StoryCorroboration(spark, new_temp_path(spark, "corroboration"))
    job.run(stream_input(spark, data_dir, "post_messages"))
    return job.result()


def stream_source_credibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming link post with its source's historical credibility.

    This is available before the post is scored. Unseen domains default to the overall true share.
    """
    history = read_input(spark, data_dir, "posts")
    job = CredibilityTagger(spark, new_temp_path(spark, "tagger"), history)
    job.run(stream_input(spark, data_dir, "post_messages"))
    return job.result()


def stream_match_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each message to the model outputs produced for its post within the next hour.

    Returns one row per message and matching output. Unmatched messages have a null ``output_id``.
    """
    records = stream_input(spark, data_dir, "post_messages")
    job = AnswerMatcher(spark, new_temp_path(spark, "answers"))
    job.run(
        union_event_streams(records, stream_input(spark, data_dir, "model_outputs"))
    )
    return job.result()
