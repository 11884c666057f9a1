"""Setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from newsgauge.models.word import WordModel
from newsgauge.operators.rows import create_empty_df
from newsgauge.schemas import POST_KEY
from newsgauge.scratch import new_temp_path
from newsgauge.sources.inputs import input_path, read_input
from newsgauge.sources.tables import DayTable, open_post_table


def create_temp_post_table(spark: SparkSession) -> DayTable:
    return open_post_table(spark, new_temp_path(spark, "posts"))


def copy_posts_to_table(spark: SparkSession, data_dir: str) -> DayTable:
    """Copy the input posts to a temporary date-partitioned table that a job can modify."""
    table = create_temp_post_table(spark)
    posts = read_input(spark, data_dir, "posts")
    table.write(
        create_empty_df(spark, table.schema).unionByName(
            posts, allowMissingColumns=True
        )
    )
    return table


def load_word_model(spark: SparkSession, data_dir: str) -> WordModel:
    return WordModel.load(spark, input_path(data_dir, "model_tokens"))


def join_change_log(
    table: DayTable, change_log: DataFrame, **defaults: str | bool
) -> DataFrame:
    """Left join the table to a job's change log, filling in ``defaults`` for unchanged rows."""
    return table.read().join(change_log, POST_KEY, "left").fillna(defaults)
