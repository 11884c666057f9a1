"""Keyed Parquet tables whose write cost scales with the affected partitions, not the table size.

A merge rewrites only the directories containing its keys, using Spark's dynamic partition overwrite,
and appends to large directories that only receive inserts. A range partition that exceeds
``MAX_SLICE_BYTES`` is split. Existing files stay in place until the job commits, so a lost executor
only causes a retry. Plain Parquet has no transactions, so a lock serializes writers.

Changes are broadcast so that existing rows can be rewritten without a shuffle. Changes too large to
broadcast are committed one group of directories at a time; a rerun completes a partial failure.
"""

import math
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, date, datetime
from functools import wraps
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    first,
    floor,
    greatest,
    lit,
    rand,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from newsgauge.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    estimate_row_bytes,
)
from newsgauge.operators.rows import create_empty_df
from newsgauge.schemas import POST_KEY, STORED_POST
from newsgauge.scratch import cached, temporary
from newsgauge.sources import files
from newsgauge.sources.layout import (
    FIRST_RANGE_PARTITION,
    RANGE_PARTITION_COLUMN,
    Layout,
    range_key_from_time,
)
from newsgauge.sources.turns import WriteLock

# Delete flag: a change with true in this column deletes the row with the same key.
DELETED_COLUMN = "is_deleted"
# Optional flag for whether a change's key already exists in the table, which avoids a second lookup.
# Only valid if the write lock has been held since the original lookup.
KEY_EXISTS_COLUMN = "key_is_stored"

# Only append to a directory whose average file size is at least this large.
MIN_BYTES_PER_FILE = 1 << 20
MAX_SLICE_BYTES = 32 << 20

_SAMPLES_PER_RANGE_PARTITION = 64
_FOLDER_COLUMN = "_folder"
_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"

Days = Iterable[date | str]


class WriteResult(NamedTuple):
    """The number of changes in a write and the days they cover."""

    n_rows: int
    days: list[str]


class PostStore(Protocol):
    """Storage-independent interface to the post table.

    A read-modify-write job must hold the write lock, ``turn``, across both the read and the write.
    """

    turn: AbstractContextManager
    can_delete: bool

    def create(self) -> None:
        """Create the table if it does not exist."""

    def read(
        self, days: Days | None = None, changed_since: datetime | None = None
    ) -> DataFrame:
        """Read the table or the given days; rows not written since ``changed_since`` may be skipped."""

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``keys_df``."""

    def upsert(self, changes: DataFrame) -> WriteResult:
        """Update the given columns by key and insert rows with new keys."""

    def update(self, changes: DataFrame) -> WriteResult:
        """Update the given columns of existing rows."""


def in_turn(change: Callable) -> Callable:
    """Decorate a function to run under the write lock of the table passed as its first argument."""

    @wraps(change)
    def wrapper(table, *args, **options):
        with table.turn:
            return change(table, *args, **options)

    return wrapper


def count_rows_per_day(df: DataFrame, day: str = "post_date") -> dict[str | None, int]:
    """Return the row count for each day. Safe to collect, as there is only one row per day."""
    return dict(
        df.groupBy(day).count().select(col(day).cast("string"), "count").collect()
    )


def build_date_filter(day: Column, days: Days) -> Column:
    """Build a date filter that supports predicate pushdown and partition pruning."""
    return day.isin([expr(f"DATE '{value}'") for value in days if value is not None])


class _SizeEstimate(NamedTuple):
    """A row count with the estimated broadcast size of the full rows and of their keys alone.

    ``n_stored`` counts the rows where ``KEY_EXISTS_COLUMN`` is true.
    """

    n_rows: int
    n_bytes: int
    key_bytes: int
    n_stored: int


class _Footprint(NamedTuple):
    """Size estimates for the partitions that rows map to, keyed by ``(partition value, range start)``."""

    layout: Layout
    slices: dict[tuple[str, str], _SizeEstimate]

    @property
    def sizes(self) -> dict[str, _SizeEstimate]:
        return {self.layout.folder(*part): size for part, size in self.slices.items()}

    @property
    def folders(self) -> set[str]:
        return set(self.sizes)

    @property
    def total(self) -> _SizeEstimate:
        return _SizeEstimate(
            *map(sum, zip(_SizeEstimate(0, 0, 0, 0), *self.slices.values()))
        )

    def within(self, dirs: set[str]) -> "_Footprint":
        partitions = [part for part in self.slices if self.layout.folder(*part) in dirs]
        return _Footprint(self.layout, {part: self.slices[part] for part in partitions})


class KeyedTable:
    """A table unique on ``key``, partitioned by the ``partition`` column, ranges of ``place`` or both.

    Both must be derived from the key; see ``layout``. ``codec`` is the compression codec to use
    unless the session configures one.
    """

    can_delete = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        place: Column | None = None,
        partition: str | None = None,
        codec: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.place = place
        self.partition = partition
        self.codec = codec
        self.turn = WriteLock(spark, f"{path}/_writers")
        # Sorting for a join is fastest when the first column has high cardinality.
        self._join_key = sorted(key, key=lambda name: name == partition)
        self._last_layout = self._layout([])

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        files.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._read([""] if self._data_names("") else [])

    def around(self, keys_df: DataFrame, onward: bool = False) -> DataFrame:
        """Read the range partitions for ``keys_df``; ``onward`` adds later ranges in the same partitions."""
        footprint = self._footprint(keys_df)
        layout, dirs = footprint.layout, footprint.folders
        for value, min_start in dict(
            sorted(footprint.slices, reverse=True) if onward else []
        ).items():
            dirs |= {
                layout.folder(value, start)
                for start in layout.starts.get(value, [])
                if start > min_start
            }
        return self._read(dirs & layout.folders)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``keys_df``, which is evaluated up to three times.

        Only the relevant range partitions are scanned, with no shuffle if the keys can be broadcast.
        """
        if not self._data_names(""):
            return self._read([])
        keys_df = keys_df.select(*self.key)
        footprint = self._footprint(keys_df)
        candidates_df = self._read(footprint.folders & footprint.layout.folders)
        lookup_df = broadcast_if_small(keys_df, footprint.total.key_bytes)
        return candidates_df.join(lookup_df, self._join_key, "left_semi")

    @in_turn
    def write(self, df: DataFrame, like: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        If the table is empty, ``df`` is first scanned to plan the range partitions. If it is expensive
        to compute, pass ``like``: a DataFrame with the same keys and about the same size.
        """
        layout = self._layout()
        if not layout.folders:
            self._fill(df, self._cut_ahead(df if like is None else like, layout))
            return
        written_partitions = self._overwrite(df, layout)
        affected_layout = self._layout({value for value, _ in written_partitions})
        self._blank(
            affected_layout.folders
            - {layout.folder(*part) for part in written_partitions}
        )
        self._divide(affected_layout.folders, affected_layout)

    def upsert(self, changes: DataFrame) -> WriteResult:
        """Update the columns in ``changes`` by key. New keys are inserted with null in other columns."""
        return self._merge(changes, add_new=True)

    def update(self, changes: DataFrame) -> WriteResult:
        """Update the columns in ``changes`` by key. Unmatched keys are ignored."""
        return self._merge(changes, add_new=False)

    @in_turn
    def insert_new(self, df: DataFrame) -> None:
        """Append the rows with new keys; rows that share a key must be exact duplicates.

        The operation is idempotent. ``df`` is evaluated several times.
        """
        inserts_df = df.select(*self.schema.names).distinct()
        if not self._data_names(""):
            self._fill(inserts_df, self._layout())
            return
        keys_df = df.select(*self.key)
        footprint = self._footprint(keys_df)
        existing_df = self._read(footprint.folders & footprint.layout.folders)
        inserts_df = _exclude_existing_keys(
            inserts_df, existing_df, self._join_key, footprint.total.key_bytes
        )
        self._save(self._laid_out(inserts_df, footprint.layout), "append")
        self._divide(footprint.folders, footprint.layout)

    @in_turn
    def _merge(self, changes: DataFrame, add_new: bool) -> WriteResult:
        """Merge ``changes``, which must be unique by key. Empty input writes nothing."""
        allowed_columns = (*self.schema.names, DELETED_COLUMN, KEY_EXISTS_COLUMN)
        columns = [name for name in changes.columns if name in allowed_columns]
        with cached(changes.select(*columns)) as changes:
            footprint = self._footprint(changes)
            existing_dirs = footprint.folders & footprint.layout.folders
            # A delete may be paired with an insert to move a row, so do not split such changes into groups.
            if (
                fits_broadcast(footprint.total.n_bytes)
                or not existing_dirs
                or DELETED_COLUMN in columns
            ):
                self._apply(
                    changes,
                    footprint,
                    add_new,
                    reads_table=KEY_EXISTS_COLUMN in columns,
                )
            else:
                self._apply_in_groups(changes, footprint, add_new)
        self._divide(footprint.folders if add_new else existing_dirs, footprint.layout)
        return WriteResult(
            footprint.total.n_rows, sorted({value for value, _ in footprint.slices})
        )

    def _apply_in_groups(
        self, changes: DataFrame, footprint: _Footprint, add_new: bool
    ) -> None:
        """Apply changes by group, staging them first as they may depend on files that a group overwrites."""
        layout = footprint.layout
        sorted_df = changes.withColumn(
            _FOLDER_COLUMN, layout.folder_of_row()
        ).sortWithinPartitions(_FOLDER_COLUMN)
        with temporary(sorted_df, "changes") as staged_df:
            changes.unpersist()

            def filter_changes(dirs: set[str]) -> DataFrame:
                return staged_df.filter(col(_FOLDER_COLUMN).isin(*dirs)).drop(
                    _FOLDER_COLUMN
                )

            if add_new and (new_dirs := footprint.folders - layout.folders):
                footprint = _Footprint(
                    self._cut_ahead(filter_changes(new_dirs), layout), footprint.slices
                )
            for dirs in self._groups(footprint, add_new and self._are_whole(changes)):
                self._apply(filter_changes(dirs), footprint.within(dirs), add_new)

    def _groups(self, footprint: _Footprint, keys_only: bool) -> list[set[str]]:
        """Group directories so each group's changes can be broadcast, with the rest in a final group.

        A directory smaller than its changes goes in the final group, as its rows are cheaper to shuffle.
        """
        dir_sizes = files.get_folder_sizes(self.spark, self.path, footprint.folders)
        groups = [set()]
        shuffle_dirs = set()
        group_bytes = 0
        for directory, size in sorted(footprint.sizes.items()):
            n_bytes = size.key_bytes if keys_only else size.n_bytes
            if n_bytes > dir_sizes[directory][1] or not fits_broadcast(n_bytes):
                shuffle_dirs.add(directory)
            elif fits_broadcast(group_bytes + n_bytes):
                groups[-1].add(directory)
                group_bytes += n_bytes
            else:
                groups.append({directory})
                group_bytes = n_bytes
        return [group for group in (*groups, shuffle_dirs) if group]

    def _apply(
        self,
        changes: DataFrame,
        footprint: _Footprint,
        add_new: bool,
        reads_table: bool = False,
    ) -> None:
        """Append to large directories that only receive inserts, and rewrite the others.

        A write invalidates every cache derived from the table. If the changes depend on the table
        (``reads_table``), the inserts are therefore staged first and appended after the rewrite.
        """
        layout = footprint.layout
        existing_dirs = footprint.folders & layout.folders
        large_dirs = self._large(existing_dirs) if add_new else set()
        append_dirs = self._only_growing(large_dirs, changes, footprint)
        changes = changes.drop(KEY_EXISTS_COLUMN)
        if not append_dirs:
            if footprint.folders:
                self._rewrite(changes, footprint, existing_dirs, large_dirs, add_new)
            return

        is_append = layout.folder_of_row().isin(*append_dirs)
        append_df = _drop_deleted_rows(changes).filter(is_append)
        rewrite_df = changes.filter(~is_append)
        if footprint.folders == append_dirs:
            self._append(append_df, layout)
        elif reads_table:
            with temporary(append_df, "added") as staged_df:
                self._rewrite(
                    rewrite_df,
                    footprint,
                    existing_dirs - append_dirs,
                    large_dirs - append_dirs,
                    add_new,
                )
                self._append(staged_df, layout)
        else:
            self._append(append_df, layout)
            self._rewrite(
                rewrite_df,
                footprint,
                existing_dirs - append_dirs,
                large_dirs - append_dirs,
                add_new,
            )

    def _append(self, df: DataFrame, layout: Layout) -> None:
        self._save(self._laid_out(df, layout), "append")

    def _rewrite(
        self,
        changes: DataFrame,
        footprint: _Footprint,
        stored: set[str],
        large_dirs: set[str],
        add_new: bool,
    ) -> None:
        layout, size = footprint.layout, footprint.total
        is_full_row_upsert = add_new and self._are_whole(changes)
        n_bytes = size.key_bytes if is_full_row_upsert else size.n_bytes

        def get_retained_rows(dirs: set[str]) -> DataFrame:
            merge_fn = _get_unchanged_rows if is_full_row_upsert else _apply_updates
            return merge_fn(self._read(dirs), changes, self._join_key, n_bytes)

        # When the changes are broadcast, existing rows can be rewritten without a shuffle.
        no_shuffle_dirs = set()
        if fits_broadcast(n_bytes) and DELETED_COLUMN not in changes.columns:
            no_shuffle_dirs = large_dirs if add_new else stored
        shuffle_df = get_retained_rows(stored - no_shuffle_dirs)
        if is_full_row_upsert:
            shuffle_df = shuffle_df.unionByName(changes, allowMissingColumns=True)
        elif add_new:
            inserts_df = _exclude_existing_keys(
                changes, self._read(stored), self._join_key, size.key_bytes
            )
            shuffle_df = shuffle_df.unionByName(inserts_df, allowMissingColumns=True)

        if DELETED_COLUMN in changes.columns and stored:
            self._replace(_drop_deleted_rows(shuffle_df), stored, layout)
        else:
            no_shuffle_df = (
                get_retained_rows(no_shuffle_dirs) if no_shuffle_dirs else None
            )
            self._save(
                self._laid_out(_drop_deleted_rows(shuffle_df), layout, no_shuffle_df),
                "overwrite",
            )

    def _are_whole(self, changes: DataFrame) -> bool:
        return set(self.schema.names) <= set(changes.columns)

    def _footprint(self, df: DataFrame) -> _Footprint:
        """Estimate the size of ``df`` per range partition, listing only the partitions it affects.

        Finding those takes a first pass, which uses the cached layout and is repeated if that is stale.
        """
        key_schema = StructType(
            [field for field in df.schema if field.name in self.key]
        )
        n_stored = (
            count_if(KEY_EXISTS_COLUMN) if KEY_EXISTS_COLUMN in df.columns else lit(0)
        )
        aggs = (
            count("*"),
            F.sum(estimate_row_bytes(df.schema)),
            F.sum(estimate_row_bytes(key_schema)),
            n_stored,
        )

        def estimate_partition_sizes(
            layout: Layout,
        ) -> dict[tuple[str, str], _SizeEstimate]:
            grouped = df.groupBy(
                layout.value_of_row(),
                layout.start_of_row().alias(RANGE_PARTITION_COLUMN),
            )
            return {
                (row[0], row[1]): _SizeEstimate(*row[2:])
                for row in grouped.agg(*aggs).collect()
            }

        cached_layout = self._last_layout
        sizes = estimate_partition_sizes(cached_layout)
        partition_values = {value for value, _ in sizes}
        layout = self._last_layout = self._layout(partition_values)
        is_cache_valid = all(
            layout.cuts(value) == cached_layout.cuts(value)
            for value in partition_values
        )
        return _Footprint(
            layout, sizes if is_cache_valid else estimate_partition_sizes(layout)
        )

    def _large(self, dirs: set[str]) -> set[str]:
        """Return the directories eligible for appends. Small or fragmented ones are compacted instead."""
        sizes = files.get_folder_sizes(self.spark, self.path, dirs)
        return {
            name
            for name, (n_files, size) in sizes.items()
            if size >= n_files * MIN_BYTES_PER_FILE
        }

    def _only_growing(
        self, dirs: set[str], changes: DataFrame, footprint: _Footprint
    ) -> set[str]:
        """Return the directories that contain none of the changed keys."""
        if not dirs:
            return set()
        if KEY_EXISTS_COLUMN in changes.columns:
            return dirs - {
                directory
                for directory, size in footprint.sizes.items()
                if size.n_stored
            }
        keys_df = broadcast_if_small(
            changes.select(*self.key), footprint.total.key_bytes
        )
        matched_df = self._read(dirs).join(keys_df, self._join_key, "left_semi")
        matched_dirs_df = matched_df.select(footprint.layout.folder_of_row()).distinct()
        return dirs - {row[0] for row in matched_dirs_df.collect()}

    def _fill(self, df: DataFrame, layout: Layout) -> None:
        self._save(self._laid_out(df, layout), "overwrite")
        self._divide_all()

    def _cut_ahead(self, df: DataFrame, layout: Layout) -> Layout:
        """Pre-split new partitions that ``df`` may push over the size limit, to avoid writing them twice.

        Sampling is weighted by row size. Each range targets about half the limit before compression.
        """
        if self.place is None:
            return layout
        target_bytes = MAX_SLICE_BYTES / 2
        bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE_PARTITION
        window = Window.partitionBy("folder")
        weight = greatest("n_bytes", lit(bytes_per_sample))
        total = F.sum(weight).over(window)
        offset = F.sum(weight).over(
            window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        )
        range_index = when(
            total > MAX_SLICE_BYTES, floor(offset / total * floor(total / target_bytes))
        )
        n_bytes = estimate_row_bytes(df.schema)
        split_points = (
            df.select(
                layout.folder_of_row(), layout.value_of_row(), self.place, n_bytes
            )
            .toDF("folder", "value", "place", "n_bytes")
            .filter(rand(0) * bytes_per_sample < col("n_bytes"))
            .withColumns({"piece": range_index, "least": F.min("place").over(window)})
            .filter("piece > 0 AND place > least")
            .groupBy("folder", "value", "piece")
            .agg(F.min("place").alias("place"))
            .collect()
        )
        return layout.cut_at(
            (row.value, row.place) for row in split_points if row.value is not None
        )

    def _divide_all(self) -> None:
        if (
            self.place is not None
            and files.get_folder_size(self.spark, self.path)[1] > MAX_SLICE_BYTES
        ):
            layout = self._layout()
            self._divide(layout.folders, layout)

    def _divide(self, dirs: set[str], layout: Layout) -> None:
        """Split oversized range partitions to about half the size limit, using sampled split points."""
        if self.place is None:
            return
        sizes = files.get_folder_sizes(self.spark, self.path, dirs)
        oversized = {
            name: size for name, (_, size) in sizes.items() if size > MAX_SLICE_BYTES
        }
        if not oversized:
            return
        df = self._read(oversized)
        n_rows = max(df.count(), 1)
        n_ranges = 2 * sum(oversized.values()) / MAX_SLICE_BYTES
        stride = min(_SAMPLES_PER_RANGE_PARTITION, math.ceil(n_rows / n_ranges))
        window = Window.partitionBy("folder").orderBy("place")
        split_points = (
            df.select(layout.folder_of_row(), layout.value_of_row(), self.place)
            .toDF("folder", "value", "place")
            .sample(min(1.0, stride * n_ranges / n_rows), seed=0)
            .withColumns(
                {"n": row_number().over(window), "least": first("place").over(window)}
            )
            .filter((col("n") % stride == 0) & (col("place") > col("least")))
            .collect()
        )
        if split_points:
            new_layout = layout.cut_at((row.value, row.place) for row in split_points)
            self._save(
                self._laid_out(
                    self._read({row.folder for row in split_points}), new_layout
                ),
                "overwrite",
            )

    def _replace(self, df: DataFrame, dirs: set[str], layout: Layout) -> None:
        """Overwrite the directories that ``df`` maps to, and truncate any ``dirs`` that receive no rows."""
        self._blank(
            dirs - {layout.folder(*part) for part in self._overwrite(df, layout)}
        )

    def _overwrite(self, df: DataFrame, layout: Layout) -> list[list[str]]:
        """Overwrite the directories that receive rows; return their partition values and range starts."""
        observation = Observation()
        partition_id = concat_ws("/", layout.value_of_row(), layout.start_of_row())
        output_df = self._laid_out(df, layout)
        self._save(
            output_df.observe(observation, collect_set(partition_id).alias("parts")),
            "overwrite",
        )
        return [name.rsplit("/", 1) for name in observation.get["parts"]]

    def _blank(self, dirs: set[str]) -> None:
        for directory in dirs:
            self.turn.confirm()
            empty_df = create_empty_df(self.spark, self.schema).drop(
                *self._layout([]).columns()
            )
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{directory}")

    def _read(self, dirs: Collection[str], **options: str) -> DataFrame:
        if not dirs:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.path}/{directory}" for directory in sorted(dirs)]
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **options
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def _laid_out(
        self, df: DataFrame, layout: Layout, no_shuffle_df: DataFrame | None = None
    ) -> DataFrame:
        """Rebalance and sort to write a few key-ordered files per directory, splitting skewed partitions.

        Additional rows in ``no_shuffle_df`` skip the rebalance and are written by the tasks that read them.
        """
        partition_cols = layout.columns()
        df = (
            df.to(self.schema)
            .withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
        )
        if no_shuffle_df is not None:
            df = df.unionByName(
                no_shuffle_df.to(self.schema).withColumns(partition_cols)
            )
        return df.sortWithinPartitions(
            *partition_cols, *[name for name in self.key if name not in partition_cols]
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        self.turn.confirm()
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        codec = self.spark.conf.get(_CODEC_CONFIG_KEY, self.codec)
        writer.partitionBy(*self._layout([]).columns()).parquet(
            self.path, compression=codec
        )

    def _layout(self, partition_values: Iterable[object] | None = None) -> Layout:
        """Return the stored layout for the given partition values, or for all partitions by default."""
        requested = (
            None if partition_values is None else set(map(str, partition_values))
        )
        existing = [] if requested == set() else self._values()
        range_starts = {
            value: self._starts(value)
            for value in existing
            if requested is None or value in requested
        }
        return Layout(self.partition, self.place, range_starts)

    def _values(self) -> list[str]:
        if not self.partition:
            return [""]
        values = files.list_partition_values(self.spark, self.path, self.partition)
        # Using a different layout than the table was written with would create duplicate keys.
        for name in self._data_names(f"{self.partition}={values[0]}") if values else []:
            if name.startswith(f"{RANGE_PARTITION_COLUMN}=") == (self.place is None):
                raise ValueError(
                    f"{self.path} is sliced in another way; write it to a new table"
                )
        return values

    def _starts(self, value: str) -> list[str]:
        if self.place is None:
            return [FIRST_RANGE_PARTITION]
        parent = (
            f"{self.path}/{self.partition}={value}" if self.partition else self.path
        )
        return files.list_partition_values(self.spark, parent, RANGE_PARTITION_COLUMN)

    def _data_names(self, directory: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{directory}")
        return [name for name in names if not name.startswith(("_", "."))]


class DayTable(KeyedTable):
    """A keyed table partitioned by its first key column, which must be a date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        place: Column | None = None,
        codec: str | None = None,
    ):
        super().__init__(spark, path, schema, key, place, partition=key[0], codec=codec)

    def days(self) -> list[str]:
        return files.list_partition_values(self.spark, self.path, self.partition)

    def read(
        self, days: Days | None = None, changed_since: datetime | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given days without listing or scanning other days' files.

        With ``changed_since``, only files modified after that time are scanned.
        """
        options = {}
        if changed_since:
            timestamp = f"{changed_since.astimezone(UTC):%Y-%m-%dT%H:%M:%S}"
            options = {"modifiedAfter": timestamp, "timeZone": "UTC"}
        if days is None:
            return self._read([""] if self.days() else [], **options)
        existing_days = set(map(str, days)) & set(self.days())
        return self._read(
            [f"{self.partition}={day}" for day in existing_days], **options
        )

    @in_turn
    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Overwrite partitions like ``write``, and also delete all other existing rows for ``days``."""
        if existing_dirs := self._layout(days).folders:
            self._replace(df, existing_dirs, self._layout())
            self._divide_all()
        else:
            self.write(df)


def open_post_table(spark: SparkSession, path: str) -> DayTable:
    """Open the post table at ``path``, partitioned by day with large days split by ``post_time`` range."""
    return DayTable(
        spark,
        path,
        STORED_POST,
        POST_KEY,
        range_key_from_time("post_time"),
        codec="zstd",
    )


def _get_unchanged_rows(
    stored: DataFrame, changes: DataFrame, key: list[str], n_bytes: int
) -> DataFrame:
    """Return the ``stored`` rows with no match in ``changes``. ``n_bytes`` is the size of the changed keys."""
    return stored.join(
        broadcast_if_small(changes.select(*key), n_bytes), key, "left_anti"
    )


def _apply_updates(
    stored: DataFrame, changes: DataFrame, key: list[str], n_bytes: int
) -> DataFrame:
    """Return the ``stored`` rows with ``changes`` applied. ``n_bytes`` is the size of ``changes``."""
    update_columns = [name for name in changes.columns if name not in key]
    updates_df = broadcast_if_small(
        changes.select(*key, struct(*update_columns).alias("new")), n_bytes
    )
    return (
        stored.withColumn(DELETED_COLUMN, lit(False))
        .join(updates_df, key, "left")
        .withColumns(
            {
                name: expr(f"if(new IS NULL, {name}, new.{name})")
                for name in update_columns
            }
        )
        .drop("new")
    )


def _exclude_existing_keys(
    df: DataFrame, stored: DataFrame, key: list[str], n_bytes: int
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``stored``.

    An anti-join cannot broadcast its left side, so ``stored`` is first filtered to the matching keys.
    """
    matched_df = stored.join(
        broadcast_if_small(df.select(*key), n_bytes), key, "left_semi"
    )
    return df.join(matched_df, key, "left_anti")


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter(f"{DELETED_COLUMN} IS NOT TRUE")
        if DELETED_COLUMN in df.columns
        else df
    )
