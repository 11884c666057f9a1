"""Verify that ingest recovers from a stop and a failed write on a given storage backend."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.clock import utc_week
from newsgauge.schemas import DATE, LONG, schema
from newsgauge.sources.batch_log import BatchLog
from newsgauge.sources.tables import DayTable, PostStore, open_post_table
from newsgauge.sources.topics import FolderTopic
from newsgauge.streaming.ingest import Ingest

_AUDIT_RECORD_SCHEMA = schema(
    week_sent=DATE, msg_offset=LONG, msg_partition=LONG, post_date=DATE
)
_OUTAGE_MESSAGE = "Storage made unavailable by the recovery drill"


class RecoveryDrillError(RuntimeError):
    """Raised when the injected write failure never occurs, leaving recovery untested."""


class AuditedIngest(Ingest):
    """An ingest job that also stores one audit record per valid message, even if it is redelivered."""

    def __init__(self, spark: SparkSession, base_path: str, table: PostStore):
        super().__init__(spark, base_path, table)
        self.receipts = DayTable(
            spark,
            f"{base_path}/receipts",
            _AUDIT_RECORD_SCHEMA,
            _AUDIT_RECORD_SCHEMA.names[:3],
        )

    def consume(self, valid_messages: DataFrame, batch_id: int) -> None:
        super().consume(valid_messages, batch_id)
        self.receipts.insert_new(
            valid_messages.withColumn("week_sent", utc_week("msg_time"))
        )

    def balance(self) -> DataFrame:
        """Count stored posts and consumed messages per post date; quarantined records have a null date."""
        return (
            self.table.read()
            .selectExpr("post_date", "1 AS n_posts", "0 AS n_messages")
            .union(self.receipts.read().selectExpr("post_date", "0", "1"))
            .union(self.quarantine.read().selectExpr("NULL", "0", "1"))
            .groupBy("post_date")
            .agg(
                F.sum("n_posts").alias("n_posts"),
                F.sum("n_messages").alias("n_messages"),
            )
        )


class _UnavailableLog(BatchLog):
    def write(self, batch_id: int, df: DataFrame) -> None:
        raise OSError(_OUTAGE_MESSAGE)


def run_recovery_drill(
    spark: SparkSession, records: DataFrame, base_path: str
) -> DataFrame:
    """Ingest a copy of ``records`` under ``base_path`` in three runs and return reconciliation counts.

    The first run is stopped with half of the input unread, the second stores its posts and then
    fails to log its counts, and the third replays that batch and finishes.
    """
    topic = FolderTopic.in_batches(records, f"{base_path}/topic", 2)
    table = open_post_table(spark, f"{base_path}/posts")
    stream = topic.stream(spark)
    ingest = AuditedIngest(spark, base_path, table)

    first_run = ingest.start(stream, every="1 day")
    while first_run.lastProgress is None and not first_run.awaitTermination(0.05):
        continue
    first_run.stop()

    failing_ingest = AuditedIngest(spark, base_path, table)
    failing_ingest.counts = _UnavailableLog(spark, ingest.counts.path, schema())
    try:
        failing_ingest.run(stream)
    except StreamingQueryException as error:
        if _OUTAGE_MESSAGE not in str(error):
            raise
    else:
        # With fewer than two records, there is no second batch to fail.
        if records.count() > 1:
            raise RecoveryDrillError("No write failed, so nothing was recovered from.")
    ingest.run(stream)
    return ingest.balance()
