"""Base class for streaming jobs, handling checkpoints, triggers and the query lifecycle."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsgauge.sources import files

# More buckets mean more Python calls for large batches; fewer make small batches load more state.
BUCKETS_PER_PARTITION = 256

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class StreamJob(ABC):
    """A streaming query that stores its progress, state and tables under one shared ``base_path``.

    A job restarted with the same path resumes from its checkpoint. An error in ``write_batch``
    fails the batch, which is then replayed, so every write must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = base_path
        self.checkpoint = f"{base_path}/checkpoint"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of ``transform``."""

    def state_buckets(self) -> int:
        """Return the number of hash buckets to use with ``apply_with_bucketed_state``.

        Like Spark's state partition count, it is derived from the session config on the first run
        and then persisted in the checkpoint.
        """
        if stored_values := files.list_partition_values(
            self.spark, self.checkpoint, "buckets"
        ):
            return int(stored_values[0])
        n_buckets = BUCKETS_PER_PARTITION * int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        files.make_folder(self.spark, f"{self.checkpoint}/buckets={n_buckets}")
        return n_buckets

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"20 seconds"``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._write_adaptively)
            .start()
        )

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Start the query and await termination. A failed batch raises; an interrupt stops the query."""
        query = self.start(stream, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _write_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        """Call ``write_batch`` with the main session's adaptive query execution (AQE) setting.

        Spark disables AQE in a stateful stream's cloned session, but the writes are ordinary batch
        queries that rely on it to split skewed partitions.
        """
        conf = batch.sparkSession.conf
        original_aqe_setting = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, self.spark.conf.get(_AQE_ENABLED_KEY))
        try:
            self.write_batch(batch, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, original_aqe_setting)
