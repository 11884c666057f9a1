"""Readers for input tables, each stored as a file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from newsgauge import schemas
from newsgauge.sources.files import stream_files

TABLES = {
    "listings": schemas.LISTING,
    "post_messages": schemas.RECORD,
    "posts": schemas.POST,
    "model_outputs": schemas.MODEL_OUTPUT,
    "archive_posts": schemas.ARCHIVE_POST,
    "fact_checks": schemas.FACT_CHECK,
    "model_tokens": schemas.MODEL_TOKEN,
    "model_units": schemas.MODEL_UNIT,
    "model_files": schemas.MODEL_FILE,
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its columns in schema order, even if it is partitioned."""
    schema = TABLES[table_name]
    return (
        spark.read.schema(schema)
        .parquet(input_path(data_dir, table_name))
        .selectExpr(*schema.names)
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream, starting from the beginning."""
    return stream_files(spark, input_path(data_dir, table_name), TABLES[table_name])
