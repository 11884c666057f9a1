"""Exact Jaccard similarity joins between texts, treated as sets of space-separated words.

Words are sorted in one global order, rarest first. If two sets must share ``k`` words, their first
two shared words lie among the first ``size - k + 2`` of each (prefix filtering, Chaudhuri et al.
2006; longer prefixes, Wang et al. 2012). Texts are therefore joined on *pairs* of rare words, which
stay selective when the corpus outgrows its vocabulary, and no match is missed. Every candidate is
then verified against the full word sets.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_count,
    ceil,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from newsgauge.operators.joins import suffix_columns, join_in_tiles
from newsgauge.operators.ranking import get_earliest_records
from newsgauge.operators.rows import with_columns_once
from newsgauge.scratch import materialize

# Word frequencies are counted per hash bucket, so the frequency table has a fixed size.
_FREQUENCY_BUCKETS = 1 << 15

# Longer texts are joined on single words, because the number of word pairs grows quadratically.
_MAX_PAIRED_WORDS = 64


def find_similar_pairs(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(text_a, text_b, similarity)`` for distinct ``text`` values that meet ``threshold``."""
    word_sets = _encode_word_sets(texts)
    # The smaller set of a pair must share a larger fraction of its words, so it needs fewer keys.
    smaller = _generate_join_keys(word_sets, threshold, 2 * threshold / (1 + threshold))
    larger = _generate_join_keys(word_sets, threshold, threshold)
    is_ordered = (col("size_a") < col("size_b")) | (
        (col("size_a") == col("size_b")) & (col("text_a") < col("text_b"))
    )
    pairs = _find_matches(smaller, larger, threshold, is_ordered).distinct()
    return pairs.select(
        least("text_a", "text_b").alias("text_a"),
        greatest("text_a", "text_b").alias("text_b"),
        "similarity",
    )


def find_nearest_targets(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """For each non-target ``text_a``, return the most similar ``text_b`` with ``is_target`` set.

    Ties go to the target that sorts first. Texts with no target that meets ``threshold`` are omitted.
    """
    word_sets = _encode_word_sets(texts)
    probes = _generate_join_keys(
        word_sets.filter("NOT is_target"), threshold, threshold
    )
    targets = _generate_join_keys(word_sets.filter("is_target"), threshold, threshold)
    # A match is keyed on its first two shared words, after which only the more frequent words matter.
    # Targets with the same key, suffix and size are interchangeable, so keep the one that sorts first.
    # A headline that recurs with one word changed then produces a few rows instead of all pairs.
    distinct_targets = get_earliest_records(targets, ["key", "rest", "size"], ["text"])
    matches = _find_matches(probes, distinct_targets, threshold, lit(True))
    return get_earliest_records(matches, ["text_a"], [desc("similarity"), "text_b"])


def _encode_word_sets(texts: DataFrame) -> DataFrame:
    """Add ``codes``, one integer per word sorted rarest first, and ``bits``, their 64-bit bitmap."""
    frequency_table = lit(_build_frequency_table(texts))

    def encode_word(word: Column) -> Column:
        word_hash = xxhash64(word)
        bucket = pmod(word_hash, lit(_FREQUENCY_BUCKETS)).cast("int")
        log_frequency = F.ascii(
            substring(frequency_table, bucket + 1, 1).cast("string")
        ).cast("long")
        return shiftleft(log_frequency, 56).bitwiseOR(shiftrightunsigned(word_hash, 8))

    bitmap_expr = "aggregate(codes, 0L, (bits, code) -> bits ^ shiftleft(1L, CAST(code % 64 AS INT)))"
    words = array_distinct(split("text", " "))
    encoded = with_columns_once(texts, codes=sort_array(transform(words, encode_word)))
    return materialize(encoded.withColumn("bits", expr(bitmap_expr)), "word-sets")


def _build_frequency_table(texts: DataFrame) -> bytes:
    """Build a table of log-scaled word frequencies, with one byte per hash bucket."""
    counts = (
        texts.select(explode(split("text", " ")).alias("word"))
        .groupBy(pmod(xxhash64("word"), lit(_FREQUENCY_BUCKETS)))
        .count()
    )
    table = bytearray(_FREQUENCY_BUCKETS)
    for bucket, count in counts.collect():
        table[bucket] = min(127, int(3 * math.log2(count)))
    return bytes(table)


def _generate_join_keys(
    word_sets: DataFrame, threshold: Fraction, min_overlap_ratio: Fraction
) -> DataFrame:
    """Return one row per text and join ``key``, for matches on at least ``min_overlap_ratio`` of its words.

    A single word is encoded as that word paired with itself. ``rest`` is a hash of the suffix: the
    text's words that follow the key in frequency order.
    """
    size = col("size")
    min_overlap = ceil(
        size * min_overlap_ratio.numerator / min_overlap_ratio.denominator
    ).cast("int")
    needs_single_word_keys = (min_overlap == 1) | (
        size > math.floor(threshold * _MAX_PAIRED_WORDS)
    )
    first_idx = col("first")
    second_idx = col("second")
    prefix_end = least(size - min_overlap + 1, size - 1)
    max_second_idx = when(size <= _MAX_PAIRED_WORDS, prefix_end).otherwise(first_idx)
    return (
        word_sets.withColumn("size", F.size("codes"))
        .withColumn("first", explode(sequence(lit(0), prefix_end)))
        .withColumn("second", explode(sequence(first_idx, max_second_idx)))
        .filter((first_idx < second_idx) | needs_single_word_keys)
        .select(
            xxhash64(get("codes", first_idx), get("codes", second_idx)).alias("key"),
            xxhash64(F.slice("codes", second_idx + 2, size)).alias("rest"),
            "text",
            "size",
            "bits",
        )
    )


def _find_matches(
    left: DataFrame, right: DataFrame, threshold: Fraction, pair_filter: Column
) -> DataFrame:
    numerator = threshold.numerator
    denominator = threshold.denominator
    size_a, size_b = col("size_a"), col("size_b")
    length_filter = denominator * least(size_a, size_b) >= numerator * greatest(
        size_a, size_b
    )
    # A word in only one of the sets flips at most one bit (bitmap filter, Sandes et al. 2020).
    hamming_distance = bit_count(col("bits_a").bitwiseXOR(col("bits_b")))
    bitmap_filter = (denominator + numerator) * hamming_distance <= (
        denominator - numerator
    ) * (size_a + size_b)
    side_a = suffix_columns(left.drop("rest"), "a", "key")
    side_b = suffix_columns(right.drop("rest"), "b", "key")
    candidates = join_in_tiles(side_a, side_b, ["key"]).filter(
        length_filter & bitmap_filter & pair_filter
    )

    intersection = array_intersect(split("text_a", " "), split("text_b", " "))
    union_size = size_a + size_b - col("n_both")
    return (
        with_columns_once(candidates, n_both=F.size(intersection))
        .filter(denominator * col("n_both") >= numerator * union_size)
        .select("text_a", "text_b", (col("n_both") / union_size).alias("similarity"))
    )
