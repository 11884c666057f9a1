"""Find members that share two or more groups, without a full self-join of very large groups.

Groups are ordered by size, and each member's largest group is excluded from the self-join. Two
members that share two groups still match on the smaller one, so no such pair is missed. Of its
excluded groups, a pair can share only the smaller one, which takes a single lookup per pair to
check. A group that is the largest for all of its members produces no candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from newsgauge.operators.joins import (
    suffix_columns,
    skew_aware_left_join,
    join_in_tiles,
)
from newsgauge.scratch import materialize


def with_largest_group(df: DataFrame, member_col: str, group_col: str) -> DataFrame:
    """Filter distinct rows to those that can contribute to a pair, and add per-member statistics.

    ``largest`` is the member's largest group as ``(size, name)``; ``n_rows`` counts all its rows.
    """
    df = materialize(df, "memberships")
    group_sizes = (
        df.groupBy(group_col).agg(count("*").alias("size")).filter("size >= 2")
    )
    with_sizes = skew_aware_left_join(df, group_sizes, [group_col], "size")
    shared_group = when(
        col("size").isNotNull(), struct("size", col(group_col).alias("name"))
    )
    member_stats = with_sizes.groupBy(member_col).agg(
        count("*").alias("n_rows"),
        count(shared_group).alias("n_shared"),
        F.max(shared_group).alias("largest"),
    )
    enriched = skew_aware_left_join(
        with_sizes.filter("size IS NOT NULL"), member_stats, [member_col], "n_rows"
    )
    return materialize(
        enriched.filter("n_shared >= 2").drop("size", "n_shared"), "memberships"
    )


def is_in_largest_group(group_col: str) -> Column:
    """Check whether a row from ``with_largest_group`` belongs to its member's largest group."""
    return col(group_col) == col("largest.name")


def unchecked_group() -> Column:
    """Return the only group the self-join can miss: the smaller of ``largest_a`` and ``largest_b``."""
    return least("largest_a", "largest_b")["name"]


def find_pairs_sharing_groups(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Return the pairs of members that share at least two groups, smaller member first.

    ``memberships`` holds distinct ``(member, group)`` rows. The result has both members and their
    ``n_groups``, suffixed with ``_a`` and ``_b``, plus ``n_shared``.
    """
    enriched = with_largest_group(memberships, member_col, group_col)
    pruned = enriched.filter(~is_in_largest_group(group_col))
    member_a = f"{member_col}_a"
    member_b = f"{member_col}_b"
    member_to_check = when(
        col("largest_a") < col("largest_b"), col(member_b)
    ).otherwise(col(member_a))
    candidates = (
        join_in_tiles(
            suffix_columns(pruned, "a", group_col),
            suffix_columns(pruned, "b", group_col),
            [group_col],
        )
        .filter(col(member_a) < col(member_b))
        .groupBy(
            member_a,
            member_b,
            col("n_rows_a").alias("n_groups_a"),
            col("n_rows_b").alias("n_groups_b"),
            member_to_check.alias(member_col),
            unchecked_group().alias("unsettled"),
        )
        .agg(count("*").alias("n_met"))
    )
    membership_lookup = enriched.select(
        member_col, col(group_col).alias("unsettled"), lit(1).alias("n_extra")
    )
    n_shared = col("n_met") + coalesce("n_extra", lit(0))
    return (
        candidates.join(membership_lookup, [member_col, "unsettled"], "left")
        .select(
            member_a, member_b, n_shared.alias("n_shared"), "n_groups_a", "n_groups_b"
        )
        .filter("n_shared >= 2")
    )
