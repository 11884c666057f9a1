"""Detect authors who post in rapid bursts."""

import sys
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from newsgauge.functions.clock import period_number, utc_date
from newsgauge.functions.origin import known_author
from newsgauge.operators.messages import parse_valid_messages
from newsgauge.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from newsgauge.sources.layout import range_key_from_time
from newsgauge.sources.tables import DELETED_COLUMN, DayTable
from newsgauge.streaming.distinct import deduplicate_stream
from newsgauge.streaming.job import StreamJob
from newsgauge.streaming.state import pre_aggregate, apply_with_bucketed_state

_BURST_SCHEMA = schema(
    start_date=DATE,
    author=STRING,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    n_posts=LONG,
)
_BURST_CHANGE_SCHEMA = (
    f"burst_start long, burst_end long, n_posts long, {DELETED_COLUMN} boolean"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AuthorBursts(StreamJob):
    """Maintain a table of each author's bursts, separated by gaps longer than ``gap_seconds``.

    An arbitrarily late post can extend or merge bursts. Spark's session windows only support this
    by emitting every burst after every batch. This job instead keeps each author's sessions in the
    state store, so a batch writes only the bursts that changed.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        gap_seconds: int = 1800,
        min_posts: int = 3,
    ):
        super().__init__(spark, base_path)
        self.gap_seconds = gap_seconds
        self.min_posts = min_posts
        key_columns = ["start_date", "burst_start", "author"]
        self.bursts = DayTable(
            spark,
            f"{base_path}/bursts",
            _BURST_SCHEMA,
            key_columns,
            range_key_from_time("burst_start"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        authored_messages = parse_valid_messages(stream).filter(
            known_author().isNotNull()
        )
        posts = deduplicate_stream(
            authored_messages.select("author", "id", "post_time")
        ).select(
            "author",
            period_number("post_time", self.gap_seconds).alias("slot"),
            unix_seconds("post_time").alias("first"),
            unix_seconds("post_time").alias("last"),
            lit(1).cast("long").alias("n_posts"),
        )
        # Posts in the same gap-sized time bucket always share a session. Pre-aggregating them reduces
        # even the most active author to a few dozen rows per day and task.
        partial_sessions = pre_aggregate(
            posts, ["author", "slot"], first="min", last="max", n_posts="sum"
        ).drop("slot")
        merge_fn = partial(_merge_sessions, gap=self.gap_seconds)
        emit_fn = partial(_diff_bursts, min_posts=self.min_posts)
        return apply_with_bucketed_state(
            partial_sessions,
            "author",
            merge_fn,
            emit_fn,
            _BURST_CHANGE_SCHEMA,
            self.state_buckets(),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        timestamp_columns = {
            name: timestamp_seconds(name) for name in ("burst_start", "burst_end")
        }
        self.bursts.upsert(
            batch.withColumns(timestamp_columns).withColumn(
                "start_date", utc_date("burst_start")
            )
        )

    def result(self) -> DataFrame:
        return self.bursts.read().drop("start_date")


def _merge_sessions(runs: list[tuple], gap: int) -> list[tuple]:
    """Merge sorted ``(start, end, n_posts)`` sessions that are at most ``gap`` seconds apart."""
    merged = []
    for start, end, n_posts in runs:
        if merged and start - merged[-1][1] <= gap:
            previous_start, previous_end, n_previous = merged.pop()
            start = previous_start
            end = max(previous_end, end)
            n_posts = n_previous + n_posts
        merged.append((start, end, n_posts))
    return merged


def _diff_bursts(
    before: list[tuple], after: list[tuple], min_posts: int
) -> list[tuple]:
    """Return upserts for new or extended bursts, and deletes for those that merged or now start earlier."""
    starts = {start for start, _, _ in after}
    deletes = [(*session, True) for session in before if session[0] not in starts]
    upserts = [(*session, False) for session in set(after) - set(before)]
    return [change for change in deletes + upserts if change[2] >= min_posts]
