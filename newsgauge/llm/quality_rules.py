"""Keep the documents that pass fixed rules and whose wording resembles a trusted sample's.

Words and word pairs are hashed into buckets, which gives one multinomial for the trusted texts and
one for the raw corpus. A document's score is its mean log-likelihood ratio under the two, as in
Xie et al., "Data Selection for Language Models via Importance Resampling" (2023), but with a fixed
threshold in place of resampling. All work on texts is SQL, and no text is shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_zip,
    concat,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from newsgauge.functions.lookup import bind, collection_literal
from newsgauge.llm.columns import (
    WORD_PATTERN,
    add_fields,
    ngram_hashes,
    index_range,
    null_to_empty,
    extract_words,
)

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """What a kept document must meet.

    A score of 0 means that a text is as likely under either distribution. Good texts lie about there
    when the corpus is mostly good, so ``min_score`` is below it: n-grams must on average be at least
    85 percent as likely in trusted text as in the corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = math.log(0.85)


@dataclass(frozen=True)
class NgramRatios:
    """Per hash bucket, the log of its share of trusted n-grams over its share of raw ones."""

    log_ratios: Sequence[float]

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        n_buckets: int = 1 << 16,
        smoothing: float = 6.0,
    ) -> "NgramRatios":
        """Count every n-gram in the ``text`` of both tables. Only two counts per bucket are gathered.

        Raw counts are scaled to the trusted total before ``smoothing`` is added to both, so that a
        bucket without evidence has the ratio 1. If either table has no words, all buckets do. Less
        smoothing makes a small corpus reject good texts merely for not being among the trusted ones.
        """
        texts = trusted.select("text", lit(True).alias("is_trusted")).unionByName(
            raw.select("text", lit(False).alias("is_trusted"))
        )
        counts = (
            texts.select(
                "is_trusted",
                explode(ngram_buckets(extract_words("text"), n_buckets)).alias("at"),
            )
            .groupBy("at")
            .agg(
                count_if("is_trusted").alias("trusted"),
                expr("count_if(NOT is_trusted) AS raw"),
            )
            .collect()
        )
        n_trusted = sum(row.trusted for row in counts)
        n_raw = sum(row.raw for row in counts)
        log_ratios = [0.0] * n_buckets
        for row in counts if n_raw else ():
            expected = row.raw * n_trusted / n_raw
            log_ratios[row.at] = round(
                math.log((row.trusted + smoothing) / (expected + smoothing)), 4
            )
        return cls(log_ratios)

    def score(self, words: Column) -> Column:
        """The mean log ratio of the words and word pairs; 0 without words."""
        table = collection_literal(self.log_ratios, "array<double>")
        return bind(
            ngram_buckets(words, len(self.log_ratios)),
            lambda buckets: aggregate(
                buckets, lit(0.0), lambda total, at: total + table[at]
            )
            / greatest(size(buckets), lit(1)),
        )


def ngram_buckets(words: Column, n_buckets: int) -> Column:
    """The hash bucket of every word, then of every two neighbouring words. Case matters."""

    def bucket(*gram: Column) -> Column:
        return pmod(F.hash(*gram), n_buckets)

    return bind(
        words,
        lambda items: concat(
            transform(items, lambda word: bucket(word)),
            transform(
                index_range(size(items) - 1),
                lambda at: bucket(items[at], items[at + 1]),
            ),
        ),
    )


def evaluate_quality_rules(
    docs: DataFrame,
    ratios: NgramRatios,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the measures of each whole ``text``, and the verdict ``kept``.

    - ``n_words``, ``word_chars``: words, and the code points in them.
    - ``n_symbols``: characters that are typical of markup and spam.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words within five-word windows that the text has twice or more.
    - ``base_failed``: the text has too few words, or too many of them are repeats.
    - ``score``: the mean log-likelihood ratio. ``kept``: not failed, and the score reaches the limit.

    Every row gives one row, and equal texts get equal verdicts. A null text is empty: all counts and
    the score are 0, and it fails. Columns with these names are replaced.
    """
    return add_fields(docs, _evaluate_text(null_to_empty("text"), ratios, limits))


def filter_by_quality_rules(
    docs: DataFrame,
    ratios: NgramRatios,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The rows, unchanged, that ``judge_documents`` keeps."""
    return docs.filter(_evaluate_text(null_to_empty("text"), ratios, limits).kept)


def _evaluate_text(
    text: Column, ratios: NgramRatios, limits: QualityThresholds
) -> Column:
    def measure(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            regexp_count(text, lit(SYMBOL)).cast("long").alias("n_symbols"),
            _count_repeated_lines(text).cast("long").alias("n_dup_lines"),
            bind(ngram_hashes(words, REPEAT_WINDOW), _count_repeated_words).alias(
                "n_repeat_words"
            ),
            ratios.score(words).alias("score"),
        )

    def decide(measures: Column) -> Column:
        failed = (measures.n_words < limits.min_words) | (
            100 * measures.n_repeat_words > limits.max_repeat_percent * measures.n_words
        )
        kept = ~failed & (measures.score >= limits.min_score)
        return measures.withField("base_failed", failed).withField("kept", kept)

    return bind(bind(extract_words(text), measure), decide)


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(lines, lambda kept: size(kept) - size(array_distinct(kept)))


def _count_repeated_words(windows: Column) -> Column:
    """How many words the repeated ones of these window hashes cover. Sorting pairs them up."""

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = get(ranked, at - 1)
            after = get(ranked, at + 1)
            return (before.hash == entry.hash) | (after.hash == entry.hash)

        return sort_array(F.filter(ranked, has_twin).start)

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    numbered = arrays_zip(windows, index_range(size(windows)))
    ranked = sort_array(numbered.cast("array<struct<hash: long, start: int>>"))
    all_differ = size(array_distinct(windows)) == size(windows)
    return (
        when(all_differ, 0)
        .otherwise(bind(bind(ranked, repeated_starts), covered))
        .cast("long")
    )
