"""Expressions for evaluating a value once and for lookups in literals embedded in the query plan."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, get, lit, transform, when


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it.

    An expression referenced directly inside a lambda is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def collection_literal(values: Sequence | Mapping, sql_type: str) -> Column:
    """Build a single array or map literal. ``F.lit(list)`` would build an expression per element."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), sql_type)


def count_at_most(value: Column, sorted_array: Column, max_length: int) -> Column:
    """Count elements <= ``value`` in an ascending array by binary search; return 0 for null."""
    strides = [1 << power for power in reversed(range(max_length.bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(collection_literal(strides, "array<int>"), lit(0), advance)
