"""Archive a stream to Parquet files without transforming it."""

from pyspark.sql import DataFrame


def archive_stream(stream: DataFrame, base_path: str) -> DataFrame:
    """Append new rows to the archive under ``base_path`` exactly once and return the full archive."""
    path = f"{base_path}/rows"
    writer = stream.writeStream.option("checkpointLocation", f"{base_path}/checkpoint")
    writer.trigger(availableNow=True).start(path, format="parquet").awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)
