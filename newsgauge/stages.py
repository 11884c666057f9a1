"""Pipeline stage entry points, configured from a deployment's ``Settings``.

Each stage processes the available data and returns, or runs continuously with ``follow``.
Stages are idempotent. Scheduling is left to an external orchestrator.
"""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsgauge import schemas
from newsgauge.jobs import loading, publishing, scoring, upkeep
from newsgauge.models import calibration, naive_bayes, topics, trust
from newsgauge.settings import Settings
from newsgauge.sources.files import stream_files
from newsgauge.sources.quarantine import Quarantine
from newsgauge.sources.tables import Days, DayTable, open_post_table
from newsgauge.streaming.answers import AnswerMatcher, union_event_streams
from newsgauge.streaming.bursts import AuthorBursts
from newsgauge.streaming.collector import Collector
from newsgauge.streaming.domains import (
    CredibilityTagger,
    DomainAlerts,
    StoryCorroboration,
)
from newsgauge.streaming.first_sightings import FirstSightings, HourlyReliability
from newsgauge.streaming.ingest import Ingest, ScoringIngest
from newsgauge.streaming.job import StreamJob
from newsgauge.streaming.topic_health import LateMessages, PartitionProgress

log = logging.getLogger(__name__)

MONITORS = {
    "first-sightings": FirstSightings,
    "hourly-reliability": HourlyReliability,
    "partition-progress": PartitionProgress,
    "late-messages": LateMessages,
    "author-bursts": AuthorBursts,
    "story-corroboration": StoryCorroboration,
    "source-credibility": CredibilityTagger,
    "domain-alerts": DomainAlerts,
    "answers": AnswerMatcher,
}


def collect(spark: SparkSession, settings: Settings, follow: bool = False) -> None:
    """Publish one message for each newly seen post in the polled listings."""
    collector = Collector(
        spark,
        f"{settings.state}/collect",
        settings.open_topic(),
        settings.subreddits,
        settings.posts_per_poll or None,
    )
    collector.run(
        settings.stream_listings(spark), _get_trigger_interval(settings, follow)
    )


def ingest(spark: SparkSession, settings: Settings, follow: bool = False) -> None:
    """Store the topic's messages as pending posts."""
    state_dir = f"{settings.state}/ingest"
    post_table = settings.open_posts(spark)
    _consume(
        Ingest(spark, state_dir, post_table, settings.keep_scores), settings, follow
    )


def classify(spark: SparkSession, settings: Settings, follow: bool = False) -> None:
    """Store the topic's messages as scored posts, resuming from the ingest checkpoint."""
    model = settings.load_model(spark)
    state_dir = f"{settings.state}/ingest"
    post_table = settings.open_posts(spark)
    _consume(
        ScoringIngest(spark, state_dir, post_table, model, settings.keep_scores),
        settings,
        follow,
    )


def score(
    spark: SparkSession, settings: Settings, follow: bool = False, today: bool = False
) -> None:
    """Score pending posts for all days, or only for the current UTC day."""
    model = settings.load_model(spark)
    post_table = settings.open_posts(spark)
    scoring.run_scoring_loop(
        post_table, model, settings.interval_seconds, lambda: not follow, today
    )


def run_daily(spark: SparkSession, settings: Settings) -> None:
    """Collect, ingest and score in order. The run fails if a stage exhausts its retries."""
    _run_with_retries(collect, 2, spark, settings)
    _run_with_retries(ingest, 3, spark, settings)
    _run_with_retries(score, 3, spark, settings)


def monitor(
    spark: SparkSession,
    settings: Settings,
    name: str,
    follow: bool = False,
    feed: str | None = None,
    output: str | None = None,
) -> None:
    """Run one monitor, storing its tables under its name in the state directory.

    Two monitors require ``feed``, a Parquet landing directory: ``domain-alerts`` reads scored posts
    from it instead of the topic, and ``answers`` reads external classifier outputs alongside the topic.
    If ``output`` is set, the final result is also written to that new directory.
    """
    if bool(feed) != (name in ("domain-alerts", "answers")):
        raise ValueError(
            "The monitors domain-alerts and answers need a feed, and no other takes one."
        )
    job_kwargs = {}
    if name == "hourly-reliability":
        job_kwargs["scorer"] = settings.load_model(spark)
    elif name == "source-credibility":
        job_kwargs["history"] = settings.open_posts(spark).read()
    job = MONITORS[name](spark, f"{settings.state}/{name}", **job_kwargs)

    if name == "domain-alerts":
        stream_df = stream_files(spark, feed, schemas.POST)
    elif name == "answers":
        outputs_df = stream_files(spark, feed, schemas.MODEL_OUTPUT)
        stream_df = union_event_streams(_subscribe(spark, settings), outputs_df)
    else:
        stream_df = _subscribe(spark, settings)
    job.run(stream_df, _get_trigger_interval(settings, follow))
    if output:
        job.result().write.parquet(output)


def train(spark: SparkSession, settings: Settings, source: str, target: str) -> None:
    """Train a classifier on the stored posts and a Parquet table of fact-check verdicts."""
    naive_bayes.train(
        settings.open_posts(spark).read(), _read_verdicts(spark, source), target
    )


def calibrate(
    spark: SparkSession, settings: Settings, source: str, target: str
) -> None:
    """Calibrate stored scores against verdicts; save the model and each post's calibrated score."""
    posts_df = settings.open_posts(spark).read()
    verdicts_df = _read_verdicts(spark, source)
    calibration.calibrate(posts_df, verdicts_df, f"{target}/model").write.parquet(
        f"{target}/posts"
    )


def learn_trust(
    spark: SparkSession, settings: Settings, source: str, target: str
) -> None:
    """Train a trust model on a table of verdicts; save the model and each link's trust score."""
    posts_df = settings.open_posts(spark).read()
    verdicts_df = _read_verdicts(spark, source)
    trust.learn_trust(posts_df, verdicts_df, f"{target}/model").write.parquet(
        f"{target}/posts"
    )


def find_topics(spark: SparkSession, settings: Settings, target: str) -> None:
    """Run topic modeling on the stored posts and save each post's topic."""
    posts_df = (
        settings.open_posts(spark).read().select(*schemas.POST_KEY, "title", "text")
    )
    topics.assign_topics(posts_df).write.parquet(target)


def rescore(spark: SparkSession, settings: Settings, target: str) -> None:
    """Rescore all stored posts into a new post table and print a summary of label changes."""
    model = settings.load_model(spark)
    target_table = open_post_table(spark, target)
    label_changes_df = scoring.rescore(
        settings.open_posts(spark).read(), model, target_table
    )
    label_changes_df.groupBy("old_label", "prediction").sum("n_posts").show()


def publish(
    spark: SparkSession, settings: Settings, target: str, days: Days | None = None
) -> None:
    """Write the dashboard's daily reliability table, for all days or the given ones."""
    report_table = publishing.report_table(spark, target)
    publishing.publish_reports(settings.open_posts(spark).read(), report_table, days)


def load_archive(spark: SparkSession, settings: Settings, source: str) -> None:
    """Load a Parquet archive of typed posts as pending."""
    archive_df = spark.read.schema(schemas.ARCHIVE_POST).parquet(source)
    quarantine = Quarantine.of_archive_posts(
        spark, f"{settings.state}/archive/quarantine"
    )
    loading.load_archive(settings.open_posts(spark), archive_df, quarantine)


def apply_outputs(spark: SparkSession, settings: Settings, source: str) -> None:
    """Update post scores from a Parquet table of external classifier logits."""
    outputs_df = spark.read.schema(schemas.MODEL_OUTPUT).parquet(source)
    quarantine = Quarantine.of_model_outputs(
        spark, f"{settings.state}/outputs/quarantine"
    )
    scoring.apply_outputs(settings.open_posts(spark), outputs_df, quarantine)


def replay(spark: SparkSession, settings: Settings) -> None:
    """Replay the whole topic into the post table, preserving the scores of unchanged posts."""
    quarantine = Quarantine.of_records(spark, f"{settings.state}/ingest/quarantine")
    loading.replay_topic(
        settings.open_posts(spark), settings.open_topic().read(spark), quarantine
    )


def backfill(spark: SparkSession, settings: Settings) -> None:
    """Backfill missing post metadata (author, votes, link and kind) from the topic."""
    upkeep.backfill_metadata(
        settings.open_posts(spark), settings.open_topic().read(spark)
    )


def refresh(spark: SparkSession, settings: Settings) -> None:
    """Update posts with newer votes and edits from the polled listings."""
    upkeep.refresh_from_listings(
        settings.open_posts(spark), settings.read_listings(spark)
    )


def repair(spark: SparkSession, settings: Settings) -> None:
    """Move scores written to the wrong date partition to their matching posts."""
    upkeep.repair_misdated(settings.open_posts(spark))


def export(spark: SparkSession, settings: Settings, target: str) -> None:
    """Export the post table to date-partitioned Parquet and validate the row counts."""
    target_table = DayTable(spark, target, schemas.POST, schemas.POST_KEY)
    loading.export_posts(settings.open_posts(spark).read(), target_table)


def _run_with_retries(
    stage: Callable, retries: int, spark: SparkSession, settings: Settings
) -> None:
    for remaining in range(retries, 0, -1):
        try:
            return stage(spark, settings)
        except Exception:
            log.exception(
                "Stage %s failed; %d retries are left", stage.__name__, remaining
            )
            time.sleep(settings.retry_delay_seconds)
    return stage(spark, settings)


def _read_verdicts(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.schema(schemas.FACT_CHECK).parquet(source)


def _consume(job: StreamJob, settings: Settings, follow: bool) -> None:
    job.run(_subscribe(job.spark, settings), _get_trigger_interval(settings, follow))


def _subscribe(spark: SparkSession, settings: Settings) -> DataFrame:
    topic = settings.open_topic()
    topic.create(spark)
    return topic.stream(spark)


def _get_trigger_interval(settings: Settings, follow: bool) -> str | None:
    return f"{settings.interval_seconds} seconds" if follow else None
