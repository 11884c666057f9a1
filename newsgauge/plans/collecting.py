"""Queries on the landed polls, from the collector to the full daily pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsgauge import stages
from newsgauge.analytics import polls
from newsgauge.operators.listings import get_unseen_messages, filter_watched_subreddits
from newsgauge.operators.messages import parse_records
from newsgauge.schemas import MESSAGE, POST_KEY
from newsgauge.scratch import new_temp_path
from newsgauge.settings import Settings
from newsgauge.sources.inputs import input_path, read_input


def collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return what it published: one JSON message per newly seen post.

    Only the ten newest posts of each poll of a watched subreddit are considered, and each post is
    published from the first such poll. Returns one row per id, with the nine message fields.
    """
    settings = _create_temp_settings(spark, data_dir)
    stages.collect(spark, settings)
    return parse_records(settings.open_topic().read(spark)).select(*MESSAGE.names)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, ingest and score in order, with retries, and return the scored table.

    Each stage reads the previous stage's output, starting from the listings and an empty table.
    Posts without a valid timestamp are quarantined. Returns one row per post.
    """
    settings = _create_temp_settings(spark, data_dir)
    stages.run_daily(spark, settings)
    posts = settings.open_posts(spark).read()
    return posts.select(*POST_KEY, "subreddit", "author", "prob_fake", "prediction")


def unseen_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages for the listed posts of watched subreddits that are not in the post table.

    Returns one row per id, from its first poll (``poll_seq``); ``n_sightings`` counts its polls.
    """
    stored_ids = read_input(spark, data_dir, "posts").select(col("post_id").alias("id"))
    return get_unseen_messages(
        filter_watched_subreddits(read_input(spark, data_dir, "listings")), stored_ids
    )


def newest_posts_per_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of the ten newest posts in each polled subreddit."""
    return polls.get_latest_per_subreddit(read_input(spark, data_dir, "listings"))


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's history (SCD Type 2) of edits and removals since it was first seen.

    A change of title, body or author starts a new version; a change of votes does not. A version is
    valid from the poll that first listed it until the next version. The latest is open-ended.
    """
    return polls.build_edit_history(read_input(spark, data_dir, "listings"))


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage metrics per subreddit for a limit of ten posts per poll.

    ``n_missed`` counts posts that were never among a poll's ten newest. A high ``n_gap_polls`` (no
    overlap with the previous poll) suggests polling more often; a high ``n_idle_polls`` (no new
    posts) suggests polling less often.
    """
    return polls.compute_poll_coverage(read_input(spark, data_dir, "listings"))


def _create_temp_settings(spark: SparkSession, data_dir: str) -> Settings:
    temp_dir = new_temp_path(spark, "deployment")
    return Settings(
        listings=input_path(data_dir, "listings"),
        model=input_path(data_dir, "model_tokens"),
        topic=f"{temp_dir}/topic",
        posts=f"{temp_dir}/posts",
        state=f"{temp_dir}/state",
        retry_delay_seconds=1,
    )
