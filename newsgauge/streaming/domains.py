"""Streaming jobs that monitor news domains as their links arrive."""

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from newsgauge.analytics.credibility import (
    credibility_score,
    overall_true_share,
    compute_domain_stats,
)
from newsgauge.functions.clock import utc_date
from newsgauge.functions.origin import domain
from newsgauge.functions.scores import is_fake, is_scored
from newsgauge.functions.text import story
from newsgauge.operators.joins import skew_aware_left_join
from newsgauge.operators.messages import parse_valid_messages
from newsgauge.operators.rows import with_non_null_columns
from newsgauge.schemas import (
    ARRIVAL_ORDER,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from newsgauge.scratch import cached, materialize
from newsgauge.sources.layout import range_key_from_time
from newsgauge.sources.tables import DELETED_COLUMN, DayTable
from newsgauge.streaming.job import StreamJob
from newsgauge.streaming.state import pre_aggregate, apply_with_bucketed_state

_ALERT_SCHEMA = schema(
    alert_date=DATE, domain=STRING, window_start=TIMESTAMP, n_scored=LONG, n_fake=LONG
)
_TAGGED_LINK_SCHEMA = schema(
    msg_date=DATE,
    msg_time=TIMESTAMP,
    msg_partition=LONG,
    msg_offset=LONG,
    domain=STRING,
    n_scored=LONG,
    credibility=DOUBLE,
)
_CORROBORATED_STORY_SCHEMA = schema(
    first_date=DATE,
    story=STRING,
    first_domain=STRING,
    first_seen=TIMESTAMP,
    second_domain=STRING,
    corroborated_at=TIMESTAMP,
    n_domains=LONG,
)
_STORY_CHANGE_SCHEMA = f"""first_seen long, first_domain string, corroborated_at long, second_domain string,
    n_domains long, {DELETED_COLUMN} boolean"""

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DomainAlerts(StreamJob):
    """Maintain a table of the sliding windows in which most of a domain's scored posts are fake.

    The input is a stream of posts. An alert is retracted if later posts invalidate it. Late posts
    are never dropped.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        window_hours: int = 6,
        min_scored: int = 3,
    ):
        super().__init__(spark, base_path)
        self.window_hours = window_hours
        self.min_scored = min_scored
        range_key = range_key_from_time("window_start")
        self.alerts = DayTable(
            spark,
            f"{base_path}/alerts",
            _ALERT_SCHEMA,
            _ALERT_SCHEMA.names[:3],
            range_key,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        links = with_non_null_columns(stream.filter(is_scored()), domain=domain())
        window = F.window("post_time", f"{self.window_hours} hours", "1 hour")
        return links.groupBy("domain", window).agg(
            count("*").alias("n_scored"), count_if(is_fake()).alias("n_fake")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        n_scored = col("n_scored")
        is_alert = (n_scored >= self.min_scored) & (2 * col("n_fake") > n_scored)
        window_start = col("window.start")
        # Counts only increase, so a window with too few fake posts has never triggered an alert.
        candidate_windows = batch.filter(2 * col("n_fake") > self.min_scored)
        self.alerts.upsert(
            candidate_windows.withColumns(
                {
                    "alert_date": utc_date(window_start),
                    "window_start": window_start,
                    DELETED_COLUMN: ~is_alert,
                }
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("alert_date")


class CredibilityTagger(StreamJob):
    """Tag each incoming link with its domain's credibility, from a startup snapshot of ``history``."""

    def __init__(self, spark: SparkSession, base_path: str, history: DataFrame):
        super().__init__(spark, base_path)
        self.records = materialize(
            compute_domain_stats(history).drop("n_posts"), "track-records"
        )
        self.overall_share = self.records.agg(overall_true_share()).first()[0]
        key_columns = ["msg_date", *ARRIVAL_ORDER]
        self.tagged = DayTable(
            spark,
            f"{base_path}/tagged",
            _TAGGED_LINK_SCHEMA,
            key_columns,
            range_key_from_time("msg_time"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        links = with_non_null_columns(parse_valid_messages(stream), domain=domain())
        return links.select(
            utc_date("msg_time").alias("msg_date"), *ARRIVAL_ORDER, "domain"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        credibility = credibility_score(lit(self.overall_share).cast("double"))
        with cached(batch.distinct()) as links:
            links_with_stats = skew_aware_left_join(
                links, self.records, ["domain"]
            ).fillna(0, ["n_scored", "n_true"])
            self.tagged.insert_new(
                links_with_stats.withColumn("credibility", credibility)
            )

    def result(self) -> DataFrame:
        return self.tagged.read().drop("msg_date", "msg_time")


class StoryCorroboration(StreamJob):
    """Maintain a table of the stories reported by at least two domains.

    The state store holds the first arrival time per story and domain. ``stories`` is range-partitioned
    by first-seen time, so the stories in a batch mostly fall into the same key ranges.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        key_columns = ["first_date", "first_seen", "story"]
        range_key = range_key_from_time("first_seen")
        self.stories = DayTable(
            spark,
            f"{base_path}/stories",
            _CORROBORATED_STORY_SCHEMA,
            key_columns,
            range_key,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        links = with_non_null_columns(
            parse_valid_messages(stream), story=story(), domain=domain()
        )
        arrivals = links.select(
            "story", unix_micros("msg_time").alias("reached_at"), "domain"
        )
        first_arrivals = pre_aggregate(arrivals, ["story", "domain"], reached_at="min")
        n_buckets = self.state_buckets()
        return apply_with_bucketed_state(
            first_arrivals,
            "story",
            _get_first_arrival_per_domain,
            _emit_story_changes,
            _STORY_CHANGE_SCHEMA,
            n_buckets,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        timestamp_columns = {
            name: timestamp_micros(name) for name in ("first_seen", "corroborated_at")
        }
        self.stories.upsert(
            batch.withColumns(timestamp_columns).withColumn(
                "first_date", utc_date("first_seen")
            )
        )

    def result(self) -> DataFrame:
        return self.stories.read().drop("first_date")


def _get_first_arrival_per_domain(arrivals: list[tuple]) -> list[tuple]:
    """Return the earliest arrival per domain from a story's sorted ``(time, domain)`` pairs."""
    first_arrivals = {}
    for arrival_time, domain_name in arrivals:
        first_arrivals.setdefault(domain_name, arrival_time)
    return [
        (arrival_time, domain_name)
        for domain_name, arrival_time in first_arrivals.items()
    ]


def _emit_story_changes(before: list[tuple], after: list[tuple]) -> Iterator[tuple]:
    """Yield an upsert for a corroborated story, and a delete for its old row if ``first_seen`` changed."""
    if len(before) >= 2 and before[0][0] != after[0][0]:
        yield *before[0], *before[1], len(before), True
    if len(after) >= 2:
        yield *after[0], *after[1], len(after), False
