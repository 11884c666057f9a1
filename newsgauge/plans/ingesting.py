"""Queries that read the message topic or load the post table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from newsgauge.analytics import table_health
from newsgauge.jobs import loading
from newsgauge.operators.messages import parse_records
from newsgauge.plans.common import copy_posts_to_table, join_change_log
from newsgauge.schemas import MESSAGE, POSITION_COLUMNS, POST, POST_KEY, SCORE_COLUMNS
from newsgauge.scratch import new_temp_path
from newsgauge.sources.inputs import read_input, stream_input
from newsgauge.sources.quarantine import Quarantine
from newsgauge.sources.tables import DayTable
from newsgauge.streaming.ingest import Ingest
from newsgauge.streaming.recovery import run_recovery_drill


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct topic record into a typed row with its partition and offset.

    Malformed records are retained: where ``is_object`` is false, all nine fields are null.
    """
    records = (
        read_input(spark, data_dir, "post_messages")
        .select(*POSITION_COLUMNS, "value")
        .distinct()
    )
    return parse_records(records).select(*POSITION_COLUMNS, "is_object", *MESSAGE.names)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route topic records to an accepted table or a quarantine, and return the quarantined rows.

    ``reason`` is ``malformed`` (not a single JSON object), ``missing_id`` or ``bad_time``, whichever
    applies first. The quarantine table keeps the raw bytes so that records can be repaired later.
    """
    base_path = new_temp_path(spark, "triage")
    quarantine = Quarantine.of_records(spark, f"{base_path}/quarantine")
    accepted_table = loading.message_table(spark, f"{base_path}/accepted")
    loading.route_records(
        read_input(spark, data_dir, "post_messages"), accepted_table, quarantine
    )
    n_bytes = octet_length("value").alias("n_bytes")
    return quarantine.read().select(*POSITION_COLUMNS, "msg_time", "reason", n_bytes)


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the messages.

    Returns one row per top-level field and type. Rows where ``as_declared`` is false indicate
    schema drift in a producer, and ``first_seen`` shows when it began.
    """
    return table_health.profile_fields(read_input(spark, data_dir, "post_messages"))


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the post table as pending posts, and return the table.

    The latest message per key is upserted, replacing the entire row, including its score. Invalid
    records are quarantined, and existing posts with no matching message are unchanged.
    """
    table = copy_posts_to_table(spark, data_dir)
    ingest = Ingest(spark, new_temp_path(spark, "ingest"), table)
    ingest.run(stream_input(spark, data_dir, "post_messages"))
    return table.read().select(*POST.names)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic through a restart and a failed write; count posts and messages per day.

    The counts match those of an uninterrupted run. ``n_messages`` counts distinct (partition,
    offset) pairs; the row with a null date counts the quarantined records.
    """
    records = read_input(spark, data_dir, "post_messages")
    return run_recovery_drill(spark, records, new_temp_path(spark, "recovery"))


def replay_topic_keeping_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic into the post table, preserving the scores of unchanged posts.

    This backfills missed batches without the cost of rescoring. ``outcome`` is inserted, kept (same
    title and text), reset (title or text changed, pending again) or untouched (no message).
    """
    table = copy_posts_to_table(spark, data_dir)
    quarantine = Quarantine.of_records(spark, new_temp_path(spark, "quarantine"))
    outcomes = loading.replay_topic(
        table, read_input(spark, data_dir, "post_messages"), quarantine
    )
    return join_change_log(table, outcomes, outcome="untouched").select(
        *POST_KEY, "title", "upvotes", *SCORE_COLUMNS, "outcome"
    )


def bulk_load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into the post table as pending posts, and return the table.

    Timestamps are truncated to seconds, and rows are deduplicated by key, keeping the highest
    ``load_seq``. Existing authors, votes and links are preserved. Rows missing an id or a timestamp
    are quarantined.
    """
    table = copy_posts_to_table(spark, data_dir)
    quarantine = Quarantine.of_archive_posts(spark, new_temp_path(spark, "quarantine"))
    loading.load_archive(
        table, read_input(spark, data_dir, "archive_posts"), quarantine
    )
    return table.read().select(*POST.names)


def export_post_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts partitioned by date and sorted by key, and summarize each written partition.

    The export fails if a partition's row count differs from the input. Consumers can validate their
    copy against the first and last id, null text count and text size.
    """
    target = DayTable(spark, new_temp_path(spark, "export"), POST, POST_KEY)
    return loading.export_posts(read_input(spark, data_dir, "posts"), target)
