"""Skew-aware joins that distribute hot keys across many tasks.

Hot keys are capped at ``MAX_HOT_KEYS`` keys and ``MAX_BROADCAST_BYTES``, which bounds the
broadcast size. The remaining, smaller keys go through a regular join.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType, StructType

MAX_HOT_KEYS = 4096
HOT_KEY_ROWS = 10_000
TILE_ROWS = 1000
MAX_BROADCAST_BYTES = 64 << 20


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the broadcast size in bytes of a row with a flat schema."""
    variable_width_cols = [
        f.name for f in schema if isinstance(f.dataType, StringType | BinaryType)
    ]
    lengths = [f"coalesce(octet_length({name}), 0)" for name in variable_width_cols]
    return expr(" + ".join([f"{8 * (len(schema) + 2)}L", *lengths]))


def fits_broadcast(n_bytes: int) -> bool:
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint only if the measured size is within the broadcast limit."""
    return broadcast(df) if fits_broadcast(n_bytes) else df


def find_hot_keys(
    key_sizes: DataFrame, on: Sequence[str], size: Column, at_least: int
) -> DataFrame:
    """Return the largest keys with ``size >= at_least``. The selection is deterministic."""
    top_keys = (
        key_sizes.filter(size >= at_least).orderBy(size.desc(), *on).limit(MAX_HOT_KEYS)
    )
    if all(isinstance(field.dataType, NumericType) for field in key_sizes.schema):
        return top_keys
    n_bytes = octet_length(to_json(struct("*"))) + 8 * len(key_sizes.columns)
    # These few rows are already in one partition. partitionBy avoids the unpartitioned window warning.
    cumulative_bytes = F.sum(n_bytes).over(
        Window.partitionBy(size >= at_least).orderBy(size.desc(), *on)
    )
    return (
        top_keys.withColumn("_fits", cumulative_bytes <= MAX_BROADCAST_BYTES)
        .filter("_fits")
        .drop("_fits")
    )


def skew_aware_left_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    size: str | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join ``df``, whose rows are distinct, to a ``lookup`` that has one row per key.

    Rows with hot keys get their values from a broadcast join. These rows and those with null keys
    are then salted so that they do not skew the shuffle join. If the lookup already has a row
    count per key, pass that column's name as ``size`` to avoid recounting.
    """
    on = list(on)
    value_cols = [name for name in lookup.columns if name not in on]
    if size:
        hot_lookup = find_hot_keys(lookup, on, col(size), hot_rows)
    else:
        hot_keys = find_hot_keys(
            df.groupBy(*on).count(), on, col("count"), hot_rows
        ).select(*on)
        hot_lookup = hot_keys.join(
            lookup.join(broadcast(hot_keys), on, "left_semi"), on, "left"
        )
    hot_lookup = hot_lookup.select(*on, struct(*value_cols).alias("_hot"))
    full_lookup = lookup.select(
        *on, xxhash64(*on).alias("_lane"), struct(*value_cols).alias("_cold")
    )

    is_hot_or_null = reduce(
        or_, [col(name).isNull() for name in on], col("_hot").isNotNull()
    )
    salt = when(is_hot_or_null, xxhash64(*df.columns)).otherwise(xxhash64(*on))
    values = coalesce("_hot", "_cold")
    return (
        df.join(broadcast(hot_lookup), on, "left")
        .withColumn("_lane", salt)
        .join(full_lookup, [*on, "_lane"], "left")
        .select(*df.columns, *[values[name].alias(name) for name in value_cols])
    )


def suffix_columns(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    """Append ``_<suffix>`` to the name of every column except the ``join_keys``."""
    suffixed_cols = [
        col(name).alias(f"{name}_{suffix}")
        for name in df.columns
        if name not in join_keys
    ]
    return df.select(*join_keys, *suffixed_cols)


def join_in_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames of distinct rows whose keys may be skewed on both sides.

    The cross product of a hot key is split into tiles of about ``tile_rows`` rows per side,
    which are joined independently. Every matching pair falls in exactly one tile.
    """
    on = list(on)
    tagged_keys = left.select(*on, lit(True).alias("_is_left")).unionByName(
        right.select(*on, lit(False).alias("_is_left"))
    )
    tile_counts = tagged_keys.groupBy(*on).agg(
        ceil(count_if("_is_left") / tile_rows).alias("_height"),
        ceil(count_if(~col("_is_left")) / tile_rows).alias("_width"),
    )
    height = greatest("_height", lit(1))
    width = greatest("_width", lit(1))
    hot_keys = broadcast(find_hot_keys(tile_counts, on, height * width, at_least=2))

    def assign_tiles(
        df: DataFrame,
        salt_col: str,
        n_salts: Column,
        replica_col: str,
        n_replicas: Column,
    ) -> DataFrame:
        return df.join(hot_keys, on, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), n_salts).alias(salt_col),
            explode(sequence(lit(0), n_replicas - 1)).alias(replica_col),
        )

    # Force a sort-merge join: inputs are often exploded, so Spark may underestimate and broadcast them.
    return (
        assign_tiles(left, "_row", height, "_column", width)
        .hint("merge")
        .join(
            assign_tiles(right, "_column", width, "_row", height),
            [*on, "_row", "_column"],
        )
        .drop("_row", "_column")
    )
