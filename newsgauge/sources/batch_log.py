"""An append-only streaming log with one directory per micro-batch.

Writes are idempotent: a replayed batch overwrites its own directory, so restarts create no
duplicates. Store the log alongside the stream's checkpoint, since they share batch IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

from newsgauge.functions.lookup import collection_literal
from newsgauge.operators.rows import create_empty_df
from newsgauge.schemas import LONG, schema
from newsgauge.sources import files


class BatchLog:
    """A log of entries matching ``entry_schema``, each stored with its ``batch_id``."""

    def __init__(self, spark: SparkSession, path: str, entry_schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema(entry_schema, batch_id=LONG)

    def write(self, batch_id: int, df: DataFrame) -> None:
        entries_df = df.withColumn("batch_id", lit(batch_id)).to(self.schema)
        entries_df.write.mode("overwrite").parquet(self._batch_folder(batch_id))

    def write_values(self, batch_id: int, entries: list[dict]) -> None:
        """Write a small driver-side list of JSON-serializable entries."""
        entries_array = collection_literal(
            entries, ArrayType(self.schema).simpleString()
        )
        self.write(
            batch_id, self.spark.range(1, numPartitions=1).select(inline(entries_array))
        )

    def read(self) -> DataFrame:
        return self._read(f"{self.path}/batches")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read(self._batch_folder(batch_id))

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.path}/batches/{batch_id}"

    def _read(self, path: str) -> DataFrame:
        if not files.exists(self.spark, path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )
