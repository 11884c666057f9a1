"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    get,
    inline,
    lit,
    regexp_replace,
    sequence,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from newsgauge.operators.joins import broadcast_if_small, find_hot_keys

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES_PER_BROADCAST_ID = 24
_HOT_ROWS = 256


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def index_range(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array. Unguarded, ``sequence`` counts down from 0 to -1."""
    empty_array = array().cast("array<int>")
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(empty_array)


def ngram_hashes(items: Column, n: int) -> Column:
    """Return a 64-bit hash of each n-gram in ``items``."""
    starts = index_range(F.size(items) - (n - 1))
    return transform(
        starts, lambda start: xxhash64(*[get(items, start + k) for k in range(n)])
    )


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the columns of ``df`` except ``names``, matched case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [col(f"`{name}`") for name in escaped_names]


def add_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    Using a generator prevents Spark from re-evaluating the expression in a downstream filter.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), inline(array(struct_col)))


def filter_by_id(
    df: DataFrame, ids_df: DataFrame, keep: bool = True, column: str = "doc_id"
) -> DataFrame:
    """Semi-join ``df`` with ``ids_df`` on an integer id, or anti-join if ``keep=False``.

    Triggers a count of ``ids_df``. ``df`` is shuffled only if there are too many ids to broadcast.
    """
    ids = ids_df.select(column)
    ids = broadcast_if_small(ids, ids.count() * _BYTES_PER_BROADCAST_ID)
    joined = df.join(ids, column, "left_semi" if keep else "left_anti")
    return joined.select(*columns_except(df, []))


def skew_aware_inner_join(
    df: DataFrame, summary: DataFrame, on: Sequence[str], size: str
) -> DataFrame:
    """Inner join with a one-row-per-key ``summary``, using a bounded broadcast for the hottest keys."""
    hot_keys = broadcast(find_hot_keys(summary, on, col(size), _HOT_ROWS))
    cold_joined = df.join(hot_keys, on, "left_anti").join(summary, on)
    return cold_joined.unionByName(df.join(hot_keys, on))
