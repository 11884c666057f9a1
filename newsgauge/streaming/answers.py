"""Join the message stream with an external classifier's output stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    timestamp_seconds,
)

from newsgauge.functions.clock import HOUR, micros_between, period_number, utc_date
from newsgauge.operators.joins import (
    broadcast_if_small,
    join_in_tiles,
    estimate_row_bytes,
)
from newsgauge.operators.messages import parse_valid_messages
from newsgauge.schemas import DATE, LONG, POSITION_COLUMNS, STRING, TIMESTAMP, schema
from newsgauge.scratch import cached
from newsgauge.sources.layout import range_key_from_number, range_key_from_time
from newsgauge.sources.tables import DELETED_COLUMN, DayTable
from newsgauge.streaming.job import StreamJob

# Messages are keyed by (partition, offset) and model outputs by (0, output id).
_EVENT_SCHEMA = schema(
    day=DATE,
    hour=LONG,
    kind=STRING,
    partition=LONG,
    number=LONG,
    post_id=STRING,
    time=TIMESTAMP,
)
# Key columns cannot be null, so ``answer`` is the output id as a string, or empty if unmatched.
_MATCH_SCHEMA = schema(
    day=DATE,
    time=TIMESTAMP,
    answer=STRING,
    msg_partition=LONG,
    msg_offset=LONG,
    output_id=LONG,
    post_id=STRING,
    wait_millis=LONG,
)


def union_event_streams(records: DataFrame, outputs: DataFrame) -> DataFrame:
    """Union valid messages and model outputs into the event stream for ``AnswerMatcher``."""
    message_events = parse_valid_messages(records).select(
        lit("message"), *POSITION_COLUMNS, "post_id", "msg_time"
    )
    output_events = outputs.filter("post_id IS NOT NULL").select(
        lit("output"), lit(0), "output_id", "post_id", "scored_at"
    )
    events = message_events.union(output_events).toDF(*_EVENT_SCHEMA.names[2:])
    return events.withColumns(
        {"day": utc_date("time"), "hour": period_number("time", HOUR)}
    )


class AnswerMatcher(StreamJob):
    """Maintain a left join of messages to the model outputs produced within the following hour.

    A stream-stream outer join would drop late rows and delay the most recent unmatched ones.
    Instead, both streams are stored by hour, and each batch recomputes the join for its own posts
    in the affected hours.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        hour_range_key = range_key_from_number("hour")
        time_range_key = range_key_from_time("time")
        self.events = DayTable(
            spark,
            f"{base_path}/events",
            _EVENT_SCHEMA,
            _EVENT_SCHEMA.names[:5],
            hour_range_key,
        )
        self.answers = DayTable(
            spark,
            f"{base_path}/answers",
            _MATCH_SCHEMA,
            _MATCH_SCHEMA.names[:5],
            time_range_key,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.events.insert_new(batch)
            with cached(self._events_near(batch)) as candidate_events:
                messages = candidate_events.filter("kind = 'message' AND is_affected")
                with cached(
                    _join_messages_to_outputs(
                        messages, candidate_events.filter("kind = 'output'")
                    )
                ) as matches:
                    self.answers.upsert(_build_match_changes(messages, matches))

    def result(self) -> DataFrame:
        return self.answers.read().drop("day", "time", "answer")

    def _events_near(self, batch: DataFrame) -> DataFrame:
        """Return the stored events for the batch's posts in the same and adjacent hourly buckets."""
        post_hours = (
            batch.select("post_id", "hour", explode(lit([-1, 0, 1])).alias("shift"))
            .groupBy("post_id", (col("hour") + col("shift")).alias("hour"))
            .agg((F.min("shift") <= 0).alias("is_affected"))
            .withColumn("day", utc_date(timestamp_seconds(col("hour") * HOUR)))
        )
        n_bytes = 3 * (
            batch.agg(F.sum(estimate_row_bytes(batch.schema))).first()[0] or 0
        )
        lookup_keys = broadcast_if_small(post_hours, n_bytes)
        return self.events.around(post_hours).join(
            lookup_keys, ["post_id", "hour", "day"]
        )


def _join_messages_to_outputs(messages: DataFrame, outputs: DataFrame) -> DataFrame:
    """Join messages to outputs on post id and hour, using a tiled join to handle hot keys."""
    candidate_outputs = outputs.select(
        "post_id",
        explode(array("hour", col("hour") - 1)).alias("hour"),
        col("number").alias("output_id"),
        col("time").alias("scored_at"),
    )
    latency_micros = micros_between("time", "scored_at")
    return (
        join_in_tiles(messages, candidate_outputs, ["post_id", "hour"])
        .filter(latency_micros.between(0, HOUR * 1_000_000))
        .select(
            *messages.columns,
            "output_id",
            floor(latency_micros / 1000).alias("wait_millis"),
        )
    )


def _build_match_changes(messages: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all matches plus a placeholder row per message, marked as deleted once it has a match."""
    placeholders = (
        messages.unionByName(matches, allowMissingColumns=True)
        .groupBy(*messages.columns)
        .agg((count("output_id") > 0).alias(DELETED_COLUMN))
    )
    return (
        matches.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("answer", concat_ws("", "output_id"))
        .withColumnsRenamed({"partition": "msg_partition", "number": "msg_offset"})
    )
