import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, lit, when

from newsgauge.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    prose,
)


def assert_balanced_and_gapless(rows, n_shards):
    mean_shard_size = sum(row.size for row in rows) / n_shards
    max_row_size = max(row.size for row in rows)
    for shard, shard_rows in groupby(rows, lambda row: row.shard):
        shard_rows = list(shard_rows)
        sizes = [row.size for row in shard_rows]
        assert (
            0 <= shard < n_shards and abs(sum(sizes) - mean_shard_size) <= max_row_size
        )
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert [row.byte_offset for row in shard_rows] == [0, *accumulate(sizes)][:-1]


def test_cumulative_sums_span_partitions_and_hot_key_is_split(spark):
    doc_id = when(col("id") % 3 > 0, col("id")).otherwise(5).alias("doc_id")
    skewed_df = (
        spark.range(150_000).select(doc_id).withColumn("size", col("doc_id") % 11 + 1)
    )
    sharded_df = assign_shards(skewed_df, 8, col("size"))
    sorted_rows = sharded_df.orderBy("shard", "slot").collect()
    assert_balanced_and_gapless(sorted_rows, 8)
    assert [row.doc_id for row in sorted_rows] == sorted(
        i if i % 3 else 5 for i in range(150_000)
    )
    assert "Python" not in get_executed_plan(sharded_df)


@pytest.mark.parametrize("n_shards", [1, 3, 50])
def test_handles_edge_case_rows_and_column_name_collisions(spark, n_shards):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 20_000)]),
        (None, "no id"),
        (3, "one"),
        (3, "one"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {
            "size": stored_size("text"),
            "SLOT": lit("x"),
            "row": lit("own"),
            "part": lit("own"),
        }
    )
    sharded_rows = (
        assign_shards(docs_df, n_shards, col("size")).orderBy("shard", "slot").collect()
    )
    assert_balanced_and_gapless(sharded_rows, n_shards)
    assert len(sharded_rows) == len(rows) and sharded_rows[0].doc_id is None
    assert all(
        row.size == len((row.text or "").encode()) + 1 and row.part == "own"
        for row in sharded_rows
    )


def test_handles_int64_overflow_null_sizes_and_empty_input(spark):
    docs_df = spark.range(4).toDF("doc_id")
    sharded_rows = assign_shards(docs_df, 1000, lit(10**17)).orderBy("doc_id").collect()
    assert [row.shard for row in sharded_rows] == [125, 375, 625, 875]
    assert {row.shard for row in assign_shards(docs_df, 2, lit(None)).collect()} == {0}
    assert assign_shards(docs_df.limit(0), 2, lit(1)).collect() == []


def test_written_shards_contain_assigned_documents(spark, tmp_path):
    doc_ids = random.Random(1).sample(range(-(2**62), 2**62, 2**40 + 1), 200)
    docs_df = make_documents_df(
        spark, [(doc_id, prose(doc_id, doc_id % 50)) for doc_id in doc_ids]
    )
    write_shards(docs_df, str(tmp_path / "shards"), 7)
    columns = ["doc_id", "text", "shard"]
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).select(columns).collect()
    )
    assigned_rows = (
        assign_shards(docs_df, 7, stored_size("text")).select(columns).collect()
    )
    assert sorted(written_rows) == sorted(assigned_rows)
