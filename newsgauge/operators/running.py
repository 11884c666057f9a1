"""Running aggregates and exact quantiles over groups too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from newsgauge.operators.rows import enable_shuffle_reuse
from newsgauge.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
_FRAME_END = {"before": -1, "through": 0, "whole": _END}


@dataclass(frozen=True)
class RunningAggregate:
    """A sum, minimum or maximum of ``value`` over a window frame within a row's group.

    ``span`` sets the frame: the rows ``before`` the current one, those up to and including it
    (``through``), or the ``whole`` group.
    """

    combine: Callable[[Column | str], Column]
    value: Column
    span: Literal["before", "through", "whole"] = "through"


def add_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, equivalent to a window over ``group_by`` sorted by ``order_by``.

    A plain window sends a whole group to one task. Here ``block``, which must be non-decreasing
    in ``order_by``, splits each group into blocks. Each block is processed independently, preceded
    by one prefix row that holds the contribution of the other blocks. Pass ``None`` for groups
    known to be small.
    """
    df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if block is None:
        return df.withColumns(
            _build_window_columns(
                Window.partitionBy(*group_by).orderBy(*order_by), aggregates
            )
        )

    df = enable_shuffle_reuse(df.withColumn("_block", block))
    prefixes = _compute_block_prefixes(df, group_by, aggregates).withColumn(
        "_is_row", lit(False)
    )
    block_window = Window.partitionBy(*group_by, "_block").orderBy("_is_row", *order_by)
    return (
        df.withColumn("_is_row", lit(True))
        .unionByName(prefixes, allowMissingColumns=True)
        .withColumns(_build_window_columns(block_window, aggregates, carried=True))
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def add_range_buckets(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``range_no``, a ``block`` id covering at most 65,536 rows, for any unique sort key.

    The rows are numbered after a distributed sort. Its range partitioning relies on sampling, so
    the result is materialized to keep the ids stable.
    """
    range_no = bucket_integer(monotonically_increasing_id())
    return materialize(df.orderBy(*order_by).withColumn("range_no", range_no), "ranges")


def bucket_integer(value: Column | str) -> Column:
    """Return a ``block`` id for an integer that is unique within its group: 65,536 values per block."""
    return shiftright(value, 16)


def build_cumulative_histogram(
    df: DataFrame, group_by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct integer value, as input to ``median`` and ``percentile``.

    ``n_values`` is the value's count, ``n_through`` the cumulative count and ``n_total`` the group
    total. Nulls get a row but are not counted. ``extra_aggs`` are additional aggregates per row.
    """
    histogram = df.groupBy(*group_by, value_col).agg(
        count(value_col).alias("n_values"), *extra_aggs
    )
    return add_running_aggregates(
        histogram,
        group_by,
        [value_col],
        bucket_integer(value_col),
        n_through=RunningAggregate(F.sum, col("n_values")),
        n_total=RunningAggregate(F.sum, col("n_values"), "whole"),
    )


def percentile(value: Column, percent: int) -> Column:
    """Aggregate a cumulative histogram to the nearest-rank percentile given by ``percent``."""
    return F.min(when(100 * col("n_through") >= percent * col("n_total"), value))


def median(value: Column) -> Column:
    """Aggregate a cumulative histogram to its median, averaging the middle two for an even count."""
    upper_median = F.min(when(2 * col("n_through") > col("n_total"), value))
    return (percentile(value, 50).cast("double") + upper_median) / 2


def _compute_block_prefixes(
    df: DataFrame, group_by: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each block, aggregate the preceding blocks, or all blocks if the span is ``whole``."""
    block_totals = df.groupBy(*group_by, "_block").agg(
        *[agg.combine(name).alias(name) for name, agg in aggregates.items()]
    )
    window = Window.partitionBy(*group_by).orderBy("_block")
    prefix_cols = {}
    for name, agg in aggregates.items():
        frame = window.rowsBetween(_START, _END if agg.span == "whole" else -1)
        prefix_cols[name] = agg.combine(name).over(frame)
    return block_totals.withColumns(prefix_cols).dropna("all", subset=list(aggregates))


def _build_window_columns(
    window, aggregates: dict[str, RunningAggregate], carried: bool = False
) -> dict[str, Column]:
    columns = {}
    for name, agg in aggregates.items():
        if carried and agg.span == "whole":
            columns[name] = first(name).over(window.rowsBetween(_START, 0))
        else:
            frame = window.rowsBetween(_START, _FRAME_END[agg.span])
            columns[name] = agg.combine(name).over(frame)
    return columns
