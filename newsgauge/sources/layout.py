"""Directory layout of a keyed table: ``<partition>=<value>/slice=<lower_bound>``.

Both levels are optional. Each partition is split into range partitions (slices) on a *range key*,
a string derived from the row's key. A range partition is named after its inclusive lower bound and
extends up to the next lower bound.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    lpad,
    pmod,
    struct,
    substring,
    unix_seconds,
)

from newsgauge.functions.clock import DAY
from newsgauge.functions.lookup import bind, collection_literal, count_at_most

RANGE_PARTITION_COLUMN = "slice"
FIRST_RANGE_PARTITION = "0"


def range_key_from_time(time_col: str) -> Column:
    """Return the seconds since midnight UTC as a zero-padded range key."""
    return lpad(pmod(unix_seconds(time_col), lit(DAY)), 5, "0")


def range_key_from_number(number_col: str) -> Column:
    return lpad(greatest(number_col, lit(0)), 19, "0")


def range_key_from_id(id_col: str) -> Column:
    """Return an order-preserving range key, so recent time-ordered IDs cluster in the last ranges."""
    return F.hex(substring(col(id_col).cast("binary"), 1, 32))


@dataclass(frozen=True)
class Layout:
    """A table's partition column, range key expression (``place``) and range boundaries.

    ``starts`` maps each stored partition value to the sorted lower bounds of its range partitions.
    Without a partition column, the only partition value is the empty string.
    """

    partition: str | None
    place: Column | None
    starts: Mapping[str, list[str]]

    @property
    def is_divided(self) -> bool:
        return any(
            bound != FIRST_RANGE_PARTITION
            for bounds in self.starts.values()
            for bound in bounds
        )

    @property
    def folders(self) -> set[str]:
        return {
            self.folder(value, bound)
            for value, bounds in self.starts.items()
            for bound in bounds
        }

    def folder(self, value: str, lower_bound: str = FIRST_RANGE_PARTITION) -> str:
        levels = [f"{self.partition}={value}"] if self.partition else []
        return "/".join(
            levels
            if self.place is None
            else [*levels, f"{RANGE_PARTITION_COLUMN}={lower_bound}"]
        )

    def cuts(self, value: str) -> set[str]:
        """Return a partition's split points, which fully determine each row's range partition."""
        return set(self.starts.get(value, [])) - {FIRST_RANGE_PARTITION}

    def value_of_row(self) -> Column:
        return col(self.partition).cast("string") if self.partition else lit("")

    def start_of_row(self) -> Column:
        if not self.is_divided:
            return lit(FIRST_RANGE_PARTITION)
        max_ranges = max(map(len, self.starts.values()))

        def find_lower_bound(row: Column) -> Column:
            return get(row.starts, count_at_most(row.place, row.starts, max_ranges) - 1)

        bounds = collection_literal(self.starts, "map<string, array<string>>")[
            self.value_of_row()
        ]
        lower_bound = bind(
            struct(bounds.alias("starts"), self.place.alias("place")), find_lower_bound
        )
        return coalesce(lower_bound, lit(FIRST_RANGE_PARTITION))

    def columns(self) -> dict[str, Column]:
        """Return the partition column expressions by name, outermost first."""
        outer_columns = {self.partition: col(self.partition)} if self.partition else {}
        return (
            outer_columns
            if self.place is None
            else {**outer_columns, RANGE_PARTITION_COLUMN: self.start_of_row()}
        )

    def folder_of_row(self) -> Column:
        levels = [
            concat_ws("=", lit(name), value) for name, value in self.columns().items()
        ]
        return concat_ws("/", *levels)

    def cut_at(self, split_points: Iterable[tuple[str, str]]) -> "Layout":
        """Return a copy with a range partition added for each (partition value, lower bound) pair."""
        bounds_by_partition = {
            value: set(bounds) for value, bounds in self.starts.items()
        }
        for value, bound in split_points:
            bounds_by_partition.setdefault(value, set()).add(bound)
        return replace(
            self,
            starts={
                value: sorted(bounds) for value, bounds in bounds_by_partition.items()
            },
        )
