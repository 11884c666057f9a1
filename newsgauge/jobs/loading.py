"""Bulk load and export jobs for the post table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    octet_length,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from newsgauge.functions.clock import utc_date
from newsgauge.functions.scores import pending_columns, pending_where
from newsgauge.operators import messages
from newsgauge.operators.ranking import get_latest_records
from newsgauge.schemas import (
    DATE,
    POSITION_COLUMNS,
    POST_KEY,
    SCORE_COLUMNS,
    SENT_MESSAGE,
    schema,
)
from newsgauge.scratch import cached, materialize
from newsgauge.sources.quarantine import Quarantine
from newsgauge.sources.tables import DayTable, PostStore, in_turn, count_rows_per_day

log = logging.getLogger(__name__)


class ExportMismatchError(RuntimeError):
    """Raised when the exported row counts per day differ from the input."""


def message_table(spark: SparkSession, path: str) -> DayTable:
    """Return a table of parsed messages, partitioned by the date they were sent."""
    return DayTable(
        spark,
        path,
        schema(SENT_MESSAGE, msg_date=DATE),
        ["msg_date", *POSITION_COLUMNS],
    )


def route_records(
    records: DataFrame, accepted_table: DayTable, quarantine: Quarantine
) -> None:
    """Write each distinct record once: parsed to ``accepted_table``, or raw to ``quarantine``."""
    with cached(messages.validate_records(records)) as validated:
        quarantine.add(messages.filter_rejected(validated))
        accepted_table.insert_new(
            messages.filter_accepted(validated).withColumn(
                "msg_date", utc_date("msg_time")
            )
        )


def load_archive(table: PostStore, archive: DataFrame, quarantine: Quarantine) -> int:
    """Upsert the most recently loaded archive record per key as pending and return the row count.

    Archives have no author, vote or link columns, so their stored values are preserved.
    """
    table.create()
    reason = when(isnull("post_id"), "missing_id").when(
        isnull("post_time"), "missing_time"
    )
    quarantine.add(archive.withColumn("reason", reason).filter("reason IS NOT NULL"))

    valid_posts = archive.filter(reason.isNull()).withColumns(
        {
            "post_time": timestamp_seconds(unix_seconds("post_time")),
            "post_date": utc_date("post_time"),
        }
    )
    result = table.upsert(
        get_latest_records(valid_posts, POST_KEY, ["load_seq"]).withColumns(
            pending_columns()
        )
    )
    log.info("Loaded %d archived posts into %d days", result.n_rows, len(result.days))
    return result.n_rows


def preserve_unchanged_scores(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Copy stored scores to ``incoming`` posts whose title and text are unchanged.

    ``outcome`` is ``inserted`` for new posts, ``kept`` if unchanged and ``reset`` if changed.
    """
    content = struct("title", "text")
    stored_scores = stored.select(
        *POST_KEY, *SCORE_COLUMNS, content.alias("stored_wording")
    )
    outcome = (
        when(isnull("stored_wording"), "inserted")
        .when(col("stored_wording") == content, "kept")
        .otherwise("reset")
    )
    return (
        incoming.drop(*SCORE_COLUMNS)
        .join(stored_scores, POST_KEY, "left")
        .withColumn("outcome", outcome)
        .withColumns(pending_where(col("outcome") != "kept"))
        .drop("stored_wording")
    )


@in_turn
def replay_topic(
    table: PostStore, records: DataFrame, quarantine: Quarantine
) -> DataFrame:
    """Upsert a full topic, preserving scores of unchanged posts; return each key's ``outcome``."""
    table.create()
    with cached(messages.validate_records(records)) as validated:
        stored = table.matching(messages.filter_accepted(validated))
        quarantine.add(messages.filter_rejected(validated))
        incoming = messages.get_latest_posts(messages.filter_accepted(validated))
        replayed = materialize(preserve_unchanged_scores(incoming, stored), "replayed")
    log.info("Replayed %d posts", table.upsert(replayed).n_rows)
    return replayed.select(*POST_KEY, "outcome")


def export_posts(posts: DataFrame, target: DayTable) -> DataFrame:
    """Overwrite ``target`` with ``posts``, verify row counts and summarize each written partition."""
    target.create()
    target.replace_days(posts, target.days())
    exported = target.read()
    expected_counts = count_rows_per_day(posts)
    actual_counts = count_rows_per_day(exported)
    if actual_counts != expected_counts:
        days = sorted(
            {day for day, _ in actual_counts.items() ^ expected_counts.items()}
        )
        raise ExportMismatchError(
            f"Row counts in {target.path} differ from the input on {days}"
        )

    sort_key = struct("post_time", "post_id")
    return exported.groupBy("post_date").agg(
        count("*").alias("n_posts"),
        F.min(sort_key)["post_id"].alias("first_post_id"),
        F.max(sort_key)["post_id"].alias("last_post_id"),
        count_if(isnull("text")).alias("n_null_text"),
        F.sum(octet_length(concat_ws("", "title", "text"))).alias("n_text_bytes"),
    )
