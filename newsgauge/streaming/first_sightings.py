"""Streaming jobs that deduplicate posts by id, keeping the message that was sent first.

Messages can arrive out of order, so results are corrected when an earlier one arrives. Each job
stores its first messages in a table keyed by id, and a batch reads only the key ranges of its ids.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, struct
from pyspark.sql.types import StructType

from newsgauge import schemas
from newsgauge.functions.clock import utc_date, utc_hour
from newsgauge.functions.scores import is_fake, valid_score
from newsgauge.models.scorer import Scorer
from newsgauge.operators.joins import broadcast_if_small
from newsgauge.operators.messages import parse_valid_messages
from newsgauge.operators.ranking import get_earliest_records
from newsgauge.schemas import ARRIVAL_ORDER, DATE, LONG, STRING, TIMESTAMP, schema
from newsgauge.scratch import cached
from newsgauge.sources.layout import range_key_from_id, range_key_from_time
from newsgauge.sources.tables import DELETED_COLUMN, DayTable, KeyedTable
from newsgauge.streaming.job import StreamJob

_BYTES_PER_HOUR = 24

_FIRST_MESSAGE_HOUR_SCHEMA = schema(
    id=STRING,
    msg_time=TIMESTAMP,
    msg_partition=LONG,
    msg_offset=LONG,
    hour_start=TIMESTAMP,
)
_COUNTED_POST_SCHEMA = schema(
    post_date=DATE,
    hour_start=TIMESTAMP,
    id=STRING,
    subreddit=STRING,
    prob_fake=schemas.FLOAT,
)
_HOURLY_STATS_SCHEMA = schema(
    post_date=DATE,
    subreddit=STRING,
    hour_start=TIMESTAMP,
    n_posts=LONG,
    n_fake=LONG,
    avg_prob_fake=schemas.DOUBLE,
)


class _FirstMessageJob(StreamJob):
    """Store the ``table_schema`` columns of each id's first message in the ``sightings`` table."""

    def __init__(self, spark: SparkSession, base_path: str, table_schema: StructType):
        super().__init__(spark, base_path)
        self.sightings = KeyedTable(
            spark,
            f"{base_path}/sightings",
            table_schema,
            ["id"],
            range_key_from_id("id"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_valid_messages(stream).withColumn(
            "hour_start", utc_hour("post_time")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(get_earliest_records(batch, ["id"], ARRIVAL_ORDER)) as candidates:
            stored = self.sightings.matching(candidates).select(
                "id", struct("*").alias("replaced")
            )
            stored_arrival = struct(*[f"replaced.{name}" for name in ARRIVAL_ORDER])
            is_first = isnull("replaced.id") | (struct(*ARRIVAL_ORDER) < stored_arrival)
            self.write_firsts(candidates.join(stored, "id", "left").filter(is_first))

    @abstractmethod
    def write_firsts(self, first_messages: DataFrame) -> None:
        """Write the messages that are now the earliest for their id; ``replaced`` is the previous one."""


class FirstSightings(_FirstMessageJob):
    """Deduplicate posts by id, including those resent by a restarted collector."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path, schemas.SENT_MESSAGE)

    def write_firsts(self, first_messages: DataFrame) -> None:
        self.sightings.upsert(first_messages)

    def result(self) -> DataFrame:
        return self.sightings.read()


class HourlyReliability(_FirstMessageJob):
    """Score incoming posts and maintain a table of hourly statistics per subreddit.

    Only the hours affected by a batch are re-aggregated, from one narrow row per post.
    """

    def __init__(self, spark: SparkSession, base_path: str, scorer: Scorer):
        super().__init__(spark, base_path, _FIRST_MESSAGE_HOUR_SCHEMA)
        self.scorer = scorer
        key_columns = _COUNTED_POST_SCHEMA.names[:3]
        range_key = range_key_from_time("hour_start")
        self.counted = DayTable(
            spark, f"{base_path}/counted", _COUNTED_POST_SCHEMA, key_columns, range_key
        )
        self.hours = DayTable(
            spark,
            f"{base_path}/hours",
            _HOURLY_STATS_SCHEMA,
            _HOURLY_STATS_SCHEMA.names[:3],
        )

    def write_firsts(self, first_messages: DataFrame) -> None:
        # A corrected post may have been counted in a different hour, so delete that stale row.
        previous_hour = col("replaced.hour_start")
        deletes = first_messages.filter(previous_hour != col("hour_start")).select(
            utc_date(previous_hour).alias("post_date"),
            previous_hour,
            "id",
            lit(True).alias(DELETED_COLUMN),
        )
        affected_hours = deletes.select("post_date", "hour_start").union(
            first_messages.select("post_date", "hour_start")
        )
        with cached(first_messages):
            scored = self.scorer.probabilities(
                first_messages, [*self.counted.key, "subreddit"]
            )
            if days := self.counted.upsert(
                scored.unionByName(deletes, allowMissingColumns=True)
            ).days:
                self._sum_again(affected_hours.distinct(), days)
                # Write this last, so that a batch that fails earlier redoes the same work on retry.
                self.sightings.upsert(first_messages)

    def result(self) -> DataFrame:
        return self.hours.read().drop("post_date")

    def _sum_again(self, affected_hours: DataFrame, days: list[str]) -> None:
        hours = broadcast_if_small(
            affected_hours.select("hour_start"), len(days) * 24 * _BYTES_PER_HOUR
        )
        hourly_stats = (
            self.counted.around(affected_hours)
            .join(hours, "hour_start", "left_semi")
            .groupBy(*self.hours.key)
            .agg(
                count("*").alias("n_posts"),
                count_if(is_fake()).alias("n_fake"),
                avg(valid_score()).alias("avg_prob_fake"),
            )
        )
        unchanged = self.hours.read(days).join(hours, "hour_start", "left_anti")
        self.hours.replace_days(hourly_stats.unionByName(unchanged), days)
