"""Streaming jobs that monitor topic health: per-partition progress and late messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    count,
    greatest,
    isnotnull,
    lit,
    pmod,
    shiftright,
    unix_seconds,
    when,
)

from newsgauge.functions.clock import HOUR
from newsgauge.operators.messages import validate_records, parse_valid_messages
from newsgauge.operators.running import (
    RunningAggregate,
    bucket_integer,
    add_running_aggregates,
)
from newsgauge.schemas import LONG, POSITION_COLUMNS, STRING, TIMESTAMP, schema
from newsgauge.scratch import cached
from newsgauge.sources.batch_log import BatchLog
from newsgauge.sources.layout import range_key_from_number
from newsgauge.sources.tables import KeyedTable
from newsgauge.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Each Spark bitmap holds 2 ** 15 offsets.
_BITMAP_BITS = 15

_COUNTS_SCHEMA = schema(
    msg_partition=LONG,
    n_records=LONG,
    n_messages=LONG,
    n_invalid=LONG,
    first_offset=LONG,
    last_offset=LONG,
)
_OFFSET_BLOCK_SCHEMA = schema(_COUNTS_SCHEMA, block=LONG, last_msg_time=TIMESTAMP)
_PROGRESS_SCHEMA = schema(
    _COUNTS_SCHEMA, n_missing_offsets=LONG, last_msg_time=TIMESTAMP
)
_TIMED_MESSAGE_SCHEMA = schema(
    msg_partition=LONG,
    msg_offset=LONG,
    id=STRING,
    post_time=TIMESTAMP,
    newest_before=TIMESTAMP,
)
_LATE_MESSAGE_SCHEMA = schema(_TIMED_MESSAGE_SCHEMA, seconds_late=LONG)


class PartitionProgress(StreamJob):
    """Track records, duplicates, invalid messages and offset gaps per partition in ``progress``.

    The state store holds two bits per offset, in blocks. ``batches`` logs each batch's record count.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        block_range_key = range_key_from_number("block")
        partition_range_key = range_key_from_number("msg_partition")
        self.blocks = KeyedTable(
            spark,
            f"{base_path}/blocks",
            _OFFSET_BLOCK_SCHEMA,
            ["block", "msg_partition"],
            block_range_key,
        )
        self.progress = KeyedTable(
            spark,
            f"{base_path}/progress",
            _PROGRESS_SCHEMA,
            POSITION_COLUMNS[:1],
            partition_range_key,
        )
        self.batches = BatchLog(
            spark, f"{base_path}/counts", schema(n_records=LONG, n_so_far=LONG)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        bit_position = pmod("msg_offset", 1 << _BITMAP_BITS)
        invalid_bit_position = when(isnotnull("reason"), bit_position)
        return (
            validate_records(stream)
            .groupBy(
                "msg_partition", shiftright("msg_offset", _BITMAP_BITS).alias("block")
            )
            .agg(
                count("*").alias("n_records"),
                bitmap_count(bitmap_construct_agg(bit_position)).alias("n_messages"),
                bitmap_count(bitmap_construct_agg(invalid_bit_position)).alias(
                    "n_invalid"
                ),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                F.max("msg_time").alias("last_msg_time"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Repartition because Spark fails to cache a batch that retains its aggregation's sort order.
        if self.blocks.upsert(batch.repartition("block", "msg_partition")).n_rows:
            self.progress.write(_aggregate_partition_totals(self.blocks.read()))
        current_total = self.progress.read().agg(F.sum("n_records")).first()[0] or 0
        previous_total = (
            self.batches.read_batch(batch_id - 1).agg(F.sum("n_so_far")).first()[0] or 0
        )
        self.batches.write_values(
            batch_id,
            [{"n_records": current_total - previous_total, "n_so_far": current_total}],
        )
        if current_total > previous_total:
            log.info(
                "Topic batch %d held %d records",
                batch_id,
                current_total - previous_total,
            )

    def result(self) -> DataFrame:
        return self.progress.read()


class LateMessages(StreamJob):
    """Maintain a table of the posts that arrive more than ``allowed_seconds`` late in event time.

    ``messages`` stores every valid message with the latest post time preceding it in its partition.
    Each batch recomputes from its lowest offset onward. That covers only the last key range when
    offsets arrive in order, as from Kafka, and earlier ranges when files land out of order.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, allowed_seconds: int = HOUR
    ):
        super().__init__(spark, base_path)
        self.allowed_seconds = allowed_seconds
        layout = {
            "partition": "msg_partition",
            "place": range_key_from_number("msg_offset"),
        }
        self.messages = KeyedTable(
            spark,
            f"{base_path}/messages",
            _TIMED_MESSAGE_SCHEMA,
            POSITION_COLUMNS,
            **layout,
        )
        self.late = KeyedTable(
            spark, f"{base_path}/late", _LATE_MESSAGE_SCHEMA, POSITION_COLUMNS, **layout
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_valid_messages(stream).select(*POSITION_COLUMNS, "id", "post_time")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        lag_seconds = unix_seconds("newest_before") - unix_seconds("post_time")
        with cached(batch), cached(self._changes(batch)) as changes:
            # New messages can only increase the lateness of others, so rows never need to be deleted.
            self.late.upsert(
                changes.withColumn("seconds_late", lag_seconds).filter(
                    lag_seconds > self.allowed_seconds
                )
            )
            self.messages.upsert(changes)

    def result(self) -> DataFrame:
        return self.late.read()

    def _changes(self, batch: DataFrame) -> DataFrame:
        """Return the new messages and the stored messages whose ``newest_before`` has changed."""
        stored = self.messages.around(batch, onward=True).withColumn(
            "is_stored", lit(True)
        )
        merged = (
            stored.unionByName(batch, allowMissingColumns=True)
            .groupBy(*batch.columns)
            .agg(
                F.max("newest_before").alias("known"),
                F.max("is_stored").alias("is_stored"),
            )
        )
        # The first stored row already carries the running maximum of all earlier key ranges.
        running_max = RunningAggregate(F.max, greatest("post_time", "known"), "before")
        return (
            add_running_aggregates(
                merged,
                POSITION_COLUMNS[:1],
                POSITION_COLUMNS[1:],
                bucket_integer("msg_offset"),
                newest_before=running_max,
            )
            .withColumn("newest_before", greatest("newest_before", "known"))
            .filter("is_stored IS NULL OR NOT newest_before <=> known")
        )


def _aggregate_partition_totals(blocks: DataFrame) -> DataFrame:
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    return blocks.groupBy("msg_partition").agg(
        *[F.sum(name).alias(name) for name in ("n_records", "n_messages", "n_invalid")],
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - F.sum("n_messages") + 1).alias(
            "n_missing_offsets"
        ),
        F.max("last_msg_time").alias("last_msg_time"),
    )
