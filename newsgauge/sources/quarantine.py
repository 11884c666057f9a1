"""Quarantine tables that store rejected input rows along with the rejection ``reason``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds
from pyspark.sql.types import StructType

from newsgauge import schemas
from newsgauge.functions.clock import utc_week
from newsgauge.sources.tables import DayTable


class Quarantine:
    """A table of rejected rows, partitioned by event-time week and deduplicated by key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: StructType,
        key: Sequence[str],
        time: Column,
    ):
        table_schema = schemas.schema(source, reason=schemas.STRING, week=schemas.DATE)
        self._table = DayTable(spark, path, table_schema, ["week", *key])
        self._time = time

    @classmethod
    def of_records(cls, spark: SparkSession, path: str) -> "Quarantine":
        """Return a quarantine table for topic records, including their raw bytes."""
        return cls(
            spark, path, schemas.RECORD, schemas.POSITION_COLUMNS, col("msg_time")
        )

    @classmethod
    def of_model_outputs(cls, spark: SparkSession, path: str) -> "Quarantine":
        return cls(spark, path, schemas.MODEL_OUTPUT, ["output_id"], col("scored_at"))

    @classmethod
    def of_archive_posts(cls, spark: SparkSession, path: str) -> "Quarantine":
        """Return a quarantine table for archive posts. Null timestamps map to the first week of 1970."""
        event_time = coalesce("post_time", timestamp_seconds(lit(0)))
        return cls(spark, path, schemas.ARCHIVE_POST, ["load_seq"], event_time)

    def add(self, rejected_df: DataFrame) -> None:
        self._table.insert_new(rejected_df.withColumn("week", utc_week(self._time)))

    def read(self) -> DataFrame:
        return self._table.read().drop("week")
