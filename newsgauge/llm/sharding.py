"""Split rows into contiguous shards of roughly equal size, using prefix sums over a distributed sort.

Each sorted partition is summed independently. Only those totals are moved to a single partition,
where their prefix sum gives each partition's starting offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from newsgauge.functions.lookup import collection_literal, count_at_most
from newsgauge.llm.columns import null_to_empty, columns_except
from newsgauge.operators.joins import broadcast_if_small
from newsgauge.operators.running import bucket_integer
from newsgauge.scratch import materialize, temporary

_BYTES_PER_TOTAL = 48


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text plus one for its separator. Null is treated as empty."""
    return octet_length(null_to_empty(text)).cast("long") + 1


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's ``shard``, and its zero-based ``slot`` and ``byte_offset`` within that shard.

    Rows are sorted by ``order_by``, and their cumulative size is split into ``n_shards`` equal ranges.
    A row is assigned to the range containing its midpoint, so no shard deviates from the mean size by
    more than the largest row. Shards are empty only if there are too few rows or a row exceeds a range.

    Null keys sort first. Tied and duplicate rows are all retained, get consecutive positions and may be
    split across shards. A null or negative size counts as 0. Existing columns with the three output
    names are replaced. All columns are shuffled twice, so drop text columns first; ``write_shards``
    shuffles them only once.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    sorted_df = _with_global_order(df, size, order_by)
    partition_totals = sorted_df.groupBy("part").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    cumulative_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    partition_offsets = materialize(
        partition_totals.select(
            "part",
            col("size").alias("part_bytes"),
            (F.sum("size").over(cumulative_window) - col("size")).alias("bytes_before"),
            (F.sum("n_rows").over(cumulative_window) - col("n_rows")).alias(
                "rows_before"
            ),
        ),
        "shard-starts",
    )
    n_partitions, total_bytes = partition_offsets.agg(
        count("*"), F.sum("part_bytes")
    ).first()

    partition_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded_df = (
        sorted_df.join(
            broadcast_if_small(partition_offsets, n_partitions * _BYTES_PER_TOTAL),
            "part",
        )
        .withColumn(
            "byte_no",
            col("bytes_before") + F.sum("size").over(partition_window) - col("size"),
        )
        .withColumn("row_no", col("rows_before") + row_number().over(partition_window))
        .withColumn("shard", _shard_for_midpoint(n_shards, total_bytes or 1))
    )
    shard_offsets = sharded_df.groupBy("shard").agg(
        F.min("row_no").alias("first_row"), F.min("byte_no").alias("first_byte")
    )
    return sharded_df.join(
        broadcast_if_small(shard_offsets, n_shards * _BYTES_PER_TOTAL), "shard"
    ).select(
        "row.*",
        "shard",
        (col("row_no") - col("first_row")).alias("slot"),
        (col("byte_no") - col("first_byte")).alias("byte_offset"),
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write documents to a new Parquet directory, partitioned by ``shard`` and sorted by ``doc_id``.

    Shard boundaries are computed from ids and sizes alone. Rows with the same id are written together,
    to the last shard that starts at or before that id. Rows with a null id go to shard 0.
    """
    sizes_df = docs.select("doc_id", stored_size("text").alias("size"))
    shard_min_ids = (
        assign_shards(sizes_df, n_shards, col("size"))
        .groupBy("shard")
        .agg(F.min("doc_id"))
    )
    boundaries = sorted(
        (first_id, shard) for shard, first_id in shard_min_ids.dropna().collect()
    )
    first_ids = collection_literal(
        [first_id for first_id, _ in boundaries], "array<long>"
    )
    range_index = count_at_most(col("doc_id"), first_ids, len(boundaries))
    shard = collection_literal([0, *[shard for _, shard in boundaries]], "array<int>")[
        range_index
    ]
    (
        docs.withColumn("shard", shard)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("shard", "doc_id")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _with_global_order(
    df: DataFrame, size: Column, order_by: Sequence[str]
) -> DataFrame:
    """Sort the rows, adding an increasing ``place`` and one ``part`` per 65,536 rows of a partition.

    The sort samples its input to choose range boundaries. The input is materialized so that sampling
    does not recompute it, and the output is materialized so that the boundaries stay fixed.
    """
    keyed_df = df.select(
        struct(*columns_except(df, ["shard", "slot", "byte_offset"])).alias("row"),
        struct(*order_by).alias("key"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        monotonically_increasing_id().alias("arrival"),
    )
    with temporary(keyed_df, "shard-rows") as keyed_df:
        sorted_df = keyed_df.orderBy("key", "size", xxhash64("row"), "arrival").select(
            "row", "size", monotonically_increasing_id().alias("place")
        )
        return materialize(sorted_df, "shard-line").withColumn(
            "part", bucket_integer("place")
        )


def _shard_for_midpoint(n_shards: int, total_bytes: int) -> Column:
    # Use a decimal because the byte offset times the shard count can overflow 64 bits.
    doubled_midpoint = (2 * col("byte_no") + col("size")).cast("decimal(20, 0)")
    shard_index = call_function(
        "div", doubled_midpoint * n_shards, lit(2 * total_bytes)
    )
    return least(shard_index, lit(n_shards - 1)).cast("int")
