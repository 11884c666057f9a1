"""Top-k selection and deduplication within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to 1,000 Spark applies the limit in every task before the shuffle (a partial
    ``WindowGroupLimit``), so even a very large group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def get_earliest_records(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first record of each group when sorted by ``order_by``."""
    return top_k_per_group(df, group_by, order_by, 1).drop("place")


def get_latest_records(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last record of each group when sorted by ``order_by``."""
    return get_earliest_records(df, group_by, [desc(name) for name in order_by])
