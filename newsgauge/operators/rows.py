"""Row-level DataFrame helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import StructType


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    After ``withColumn``, Spark inlines the expression into every filter that references the column.
    Generator output is never inlined, while filters on other columns can still be pushed down.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))


def with_non_null_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add the columns using ``with_columns_once`` and drop rows where any of them is null."""
    df = with_columns_once(df, **columns)
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def enable_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Let the query branches that read ``df`` reuse the shuffles that produce it.

    Spark reuses a shuffle only if the plans below it are identical, but predicate pushdown and
    column pruning make them differ per branch. A generator over whole rows blocks both.
    """
    return df.selectExpr("inline(array(struct(*)))")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
