"""Test that row-numbering operators return the same results when all their tasks are rerun."""

import pytest
from pyspark.sql.functions import col

from newsgauge.llm.packing import pack
from newsgauge.llm.sharding import assign_shards


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: pack(df, 32, pool_pieces=100),
        lambda df: assign_shards(df, 5, col("length")),
    ],
    ids=["packing", "sharding"],
)
def test_result_is_stable_after_losing_shuffle_output_and_input_files(
    spark, tmp_path, operator
):
    path = str(tmp_path / "rows")
    spark.range(500).selectExpr(
        "id % 50 AS doc_id", "id % 31 + 1 AS length"
    ).write.parquet(path)
    result_df = operator(spark.read.parquet(path).repartition(4))
    initial_rows = sorted(result_df.collect())

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.range(0).write.mode("overwrite").parquet(path)
    assert sorted(result_df.collect()) == initial_rows and len(initial_rows) == 500
