"""The message topic between the collector and its consumers, backed by Kafka or a directory of files.

Both backends return ``schemas.RECORD`` rows and accept a DataFrame with one binary ``value`` column.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from newsgauge.schemas import RECORD
from newsgauge.sources import files

KAFKA_FORMAT = "kafka"

# monotonically_increasing_id() stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, for example ``kafka.security.protocol``.
    """

    servers: str
    name: str
    records_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        """No-op: topic creation is left to the brokers."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self._records(spark, spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest offset, or resume from the query's checkpoint."""
        reader = spark.readStream
        if self.records_per_batch is not None:
            reader = reader.option("maxOffsetsPerTrigger", self.records_per_batch)
        return self._records(spark, reader)

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Publish unkeyed messages at least once; a repeated ``delivery_id`` is not deduplicated."""
        messages_df.write.save(
            format=KAFKA_FORMAT, mode="append", topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _records(self, spark: SparkSession, reader) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Without this, each Kafka partition is read by a single task regardless of its volume.
            "minPartitions": spark.sparkContext.defaultParallelism,
            **self._connection(),
        }
        return reader.load(format=KAFKA_FORMAT, **options).select(
            col("partition").cast("long").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_time"),
            "value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files: either a topic dump or a standalone single-publisher topic."""

    path: str
    files_per_batch: int | None = None

    @classmethod
    def in_batches(
        cls, records_df: DataFrame, path: str, n_batches: int
    ) -> "FolderTopic":
        """Create a topic that streams a copy of ``records_df`` in about ``n_batches`` micro-batches."""
        records_per_file = math.ceil(records_df.count() / n_batches)
        records_df.write.option("maxRecordsPerFile", records_per_file).parquet(path)
        n_files, _ = files.get_folder_size(records_df.sparkSession, path)
        return cls(path, files_per_batch=max(1, math.ceil((n_files - 1) / n_batches)))

    def create(self, spark: SparkSession) -> None:
        """Create the directory if it is missing, so consumers can start before the publisher."""
        if not files.exists(spark, self.path):
            files.make_folder(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(RECORD)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return files.stream_files(
            spark, self.path, RECORD, files_per_batch=self.files_per_batch
        )

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Write the messages to the next numbered subdirectory, unless ``delivery_id`` is already committed."""
        spark = messages_df.sparkSession
        names = files.list_names(spark, self.path)
        attempts = [name for name in names if name.endswith(f"-{delivery_id}")]
        sequence_number = int(attempts[0].partition("-")[0]) if attempts else len(names)
        output_dir = f"{self.path}/{sequence_number:08d}-{delivery_id}"
        if files.is_write_complete(spark, output_dir):
            return
        row_index = monotonically_increasing_id() % _ROWS_PER_TASK
        messages_df.select(
            spark_partition_id().cast("long").alias("msg_partition"),
            (row_index + sequence_number * _ROWS_PER_TASK).alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            "value",
        ).write.mode("overwrite").parquet(output_dir)
