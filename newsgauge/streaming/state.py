"""Arbitrary stateful processing for results that built-in streaming aggregations cannot express."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, DataType
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsgauge.schemas import schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pre_aggregate(
    stream: DataFrame, group_columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate by ``group_columns`` within each Arrow batch, so that a hot key shuffles few rows.

    ``aggregates`` maps every other column to "min", "max" or "sum". Spark's stateful operators do no
    map-side aggregation, and a streaming query does not allow a regular aggregation before them.
    """
    arrow_columns = [
        f"{name}_{aggregates[name]}" if name in aggregates else name
        for name in stream.columns
    ]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(list(group_columns), use_threads=False)
            aggregated = groups.aggregate(list(aggregates.items())).select(
                arrow_columns
            )
            yield from aggregated.rename_columns(batch.schema.names).to_batches()

    return stream.mapInArrow(
        aggregate_batches,
        schema(**{field.name: field.dataType for field in stream.schema}),
    )


def apply_with_bucketed_state(
    stream: DataFrame,
    key_column: str,
    merge_fn: Callable[[list[tuple]], list[tuple]],
    emit_fn: Callable[[list[tuple], list[tuple]], Iterable[tuple]],
    change_schema: str,
    n_buckets: int,
) -> DataFrame:
    """Maintain a merged list of rows per key and emit the changes made by each batch.

    ``key_column`` must be a string column; rows are tuples of the other columns. ``merge_fn`` receives
    a key's stored and new rows in sorted order. If the list changes, ``emit_fn`` receives the old and
    new lists and returns output rows, which are then prefixed with the key. State never expires.
    Requires the ``update`` output mode.

    Spark builds several pandas objects for every state entry that a batch touches, which costs far
    more than processing a single key. Keys are therefore hashed into ``n_buckets`` shared entries.
    The bucket count must not change for the lifetime of the checkpoint.
    """
    column_names = [
        key_column,
        *[name for name in stream.columns if name != key_column],
    ]
    state_fields = {
        name: ArrayType(stream.schema[name].dataType) for name in column_names
    }
    output_schema = DataType.fromDDL(f"{key_column} string, {change_schema}")

    def update_bucket(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = _group_rows_by_key(state.get) if state.exists else {}
        after = dict(before)
        for pdf in pdfs:
            for key, rows in _group_rows_by_key(
                [pdf[name].tolist() for name in column_names]
            ).items():
                after[key] = merge_fn(sorted([*after.get(key, []), *rows]))
        if changed_keys := [key for key in after if after[key] != before.get(key, [])]:
            state.update(_groups_to_columns(after))
        changes = [
            (key, *change)
            for key in changed_keys
            for change in emit_fn(before.get(key, []), after[key])
        ]
        if changes:
            yield pd.DataFrame(changes, columns=output_schema.names)

    # Cast to string because Spark reserves more memory when sorting by a numeric key.
    bucket = pmod(xxhash64(key_column), lit(n_buckets)).cast("string")
    buckets = stream.withColumn("_bucket", bucket).groupBy("_bucket")
    return buckets.applyInPandasWithState(
        update_bucket,
        output_schema,
        schema(**state_fields),
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _group_rows_by_key(columns: Sequence[list]) -> dict[str, list[tuple]]:
    """Group columnar data by its first column, with the remaining columns as row tuples."""
    groups = {}
    for row in zip(*columns):
        groups.setdefault(row[0], []).append(row[1:])
    return groups


def _groups_to_columns(groups: dict[str, list[tuple]]) -> tuple[list, ...]:
    rows = [(key, *row) for key, group_rows in groups.items() for row in group_rows]
    return tuple(map(list, zip(*rows)))
