"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, 2003), as SQL expressions.

Computes a rolling hash for each word k-gram, then selects the minimum hash and its position from each
sliding window of ``window`` hashes (rightmost on ties). Texts that share ``k + window - 1`` consecutive
words are guaranteed to share a selected hash. About ``2 / (window + 1)`` of all hashes are selected.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from newsgauge.functions.lookup import bind
from newsgauge.llm.columns import add_fields, index_range, extract_words

# F.aggregate copies its array accumulator at every step, so compute the rolling hash in short runs.
_RUN_LENGTH = 16


@dataclass(frozen=True)
class Winnowing:
    k: int = 5
    window: int = 8

    def __post_init__(self) -> None:
        if not (1 <= self.k < 64 and self.window >= 1):
            raise ValueError("k must be from 1 to 63, and window at least 1.")

    def fingerprint(self, text: Column | str) -> Column:
        """Return an array of ``(hash, position)`` structs sorted by zero-based word position.

        Null or blank text yields an empty array. Any other text yields at least one entry: fewer than
        ``k`` words form one k-gram, and fewer than ``window`` k-grams form one window. Case-sensitive.
        """
        word_hashes = transform(extract_words(text), lambda word: xxhash64(word))
        return bind(bind(word_hashes, self.rolling_hashes), self.select)

    def rolling_hashes(self, hashes: Column) -> Column:
        """Compute the cyclic polynomial hash of every ``k`` consecutive word hashes.

        Each update rotates the previous hash, then XORs it with the outgoing and incoming words.
        """
        n_grams = greatest(size(hashes) - self.k + 1, least(size(hashes), lit(1)))

        def compute_initial_hash(start: Column) -> Column:
            words = [
                coalesce(get(hashes, start + offset), lit(0))
                for offset in range(self.k)
            ]
            rotated = [
                _rotate_left(word, self.k - 1 - offset)
                for offset, word in enumerate(words)
            ]
            return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

        def append_next_hash(acc: Column, out_idx: Column) -> Column:
            partial = _rotate_left(element_at(acc, -1), 1).bitwiseXOR(
                _rotate_left(hashes[out_idx], self.k)
            )
            return array_append(acc, partial.bitwiseXOR(hashes[out_idx + self.k]))

        def compute_run_hashes(start: Column) -> Column:
            offsets = index_range(least(n_grams - start, lit(_RUN_LENGTH)) - 1)
            out_indices = transform(offsets, lambda offset: start + offset)
            return aggregate(
                out_indices, array(compute_initial_hash(start)), append_next_hash
            )

        return flatten(transform(index_range(n_grams, _RUN_LENGTH), compute_run_hashes))

    def select(self, hashes: Column) -> Column:
        """Select the rightmost minimum hash in each sliding window, deduplicated by position.

        Each pass merges the minima from the previous pass, at most doubling the window width.
        """

        def rightmost_argmin(left: Column, right: Column) -> Column:
            return when(get(hashes, right) <= hashes[left], right).otherwise(left)

        def widen_windows(min_positions: Column, offset: int) -> Column:
            def merge(indices: Column) -> Column:
                count = greatest(size(indices) - offset, lit(1))
                right_start = greatest(least(size(indices), lit(offset + 1)), lit(1))
                return zip_with(
                    F.slice(indices, 1, count),
                    F.slice(indices, right_start, count),
                    rightmost_argmin,
                )

            return bind(min_positions, merge)

        min_positions, width = index_range(size(hashes)), 1
        while width < self.window:
            step = min(width, self.window - width)
            min_positions, width = widen_windows(min_positions, step), width + step
        return transform(
            array_distinct(min_positions),
            lambda pos: struct(hashes[pos].alias("hash"), pos.alias("position")),
        )


def add_fingerprints(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed over the full ``text`` without a shuffle.

    Preserves the row count. Identical texts get identical fingerprints; null text gets an empty one.
    """
    return add_fields(docs, struct(winnowing.fingerprint("text").alias("fingerprint")))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    n_common = size(array_intersect(left.hash, right.hash))
    return coalesce(
        try_divide(n_common, size(array_union(left.hash, right.hash))), lit(1.0)
    )


def matches(left: Column, right: Column) -> Column:
    """Return ``(position, other_position)`` for each entry of ``left`` whose hash is in ``right``.

    If a hash occurs more than once in ``right``, the first occurrence is used.
    """

    def find_matches(right_hashes: Column) -> Column:
        def pair_positions(entry: Column) -> Column:
            other = get(right, array_position(right_hashes, entry.hash).cast("int") - 1)
            return struct(
                entry.position.alias("position"), other.position.alias("other_position")
            )

        return F.filter(
            transform(left, pair_positions),
            lambda pair: pair.other_position.isNotNull(),
        )

    return bind(right.hash, find_matches)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``HASH@position`` entries (hex hash, decimal position)."""
    entries = transform(
        fingerprint, lambda entry: concat_ws("@", F.hex(entry.hash), entry.position)
    )
    return array_join(entries, " ")


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
