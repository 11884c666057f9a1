"""Deduplicate a stream, even when it is heavily skewed toward one row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsgauge.sources.batch_log import BatchLog
from newsgauge.streaming.job import StreamJob
from newsgauge.streaming.state import pre_aggregate


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first batch. Duplicates are combined before the shuffle."""
    return pre_aggregate(stream, stream.columns).dropDuplicates()


class DistinctRowLog(StreamJob):
    """Log each distinct row of a stream once, no matter how late its duplicates arrive."""

    def __init__(self, spark: SparkSession, base_path: str, row: StructType):
        super().__init__(spark, base_path)
        self.rows = BatchLog(spark, f"{base_path}/rows", row)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.rows.write(batch_id, batch)

    def result(self) -> DataFrame:
        return self.rows.read().drop("batch_id")
