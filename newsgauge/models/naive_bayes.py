"""Train naive Bayes word models on fact-check verdicts.

Naive Bayes only needs token counts, so training is a single aggregation regardless of the number
of posts. The result is a ``WordModel`` that can be used by any scoring job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    ln,
    lower,
    rint,
    struct,
    try_divide,
    when,
)

from newsgauge.functions.clock import utc_week
from newsgauge.functions.scores import sigmoid
from newsgauge.functions.text import full_text, input_tokens, words
from newsgauge.models.scorer import Vocabulary, read_parameters
from newsgauge.models.verdicts import with_verdict
from newsgauge.models.word import WordModel
from newsgauge.operators.joins import skew_aware_left_join
from newsgauge.schemas import DOUBLE, POST_KEY, STRING, schema
from newsgauge.scratch import cached, materialize

_WEIGHTS_SCHEMA = schema(token=STRING, weight=DOUBLE)

# Sentinel token counted once per post during training. Its saved weight is the model's bias.
_BIAS_TOKEN = ""

# Quantize weights to multiples of this step so that sums are exact and order-independent.
_WEIGHT_STEP = 2.0**-24


def train(
    posts: DataFrame, fact_checks: DataFrame, path: str, pseudocount: float = 30.0
) -> None:
    """Train a classifier on the full title and text of labelled ``posts`` and save it to ``path``.

    Words are lowercased and deduplicated within each post. Each word's counts are smoothed with
    ``pseudocount`` class-neutral observations so that rare words do not dominate a score.
    """
    occurrences = with_verdict(posts, fact_checks).select(
        "ruled_fake",
        explode(array_append(_distinct_words(), _BIAS_TOKEN)).alias("token"),
    )
    is_word = col("token") != _BIAS_TOKEN
    with cached(occurrences.groupBy("token").agg(*_class_counts())) as counts:
        # Add one to each total to keep the weights finite when a class has no posts.
        n_fake_words, n_true_words, n_fake_posts, n_true_posts = counts.agg(
            *[
                1 + coalesce(F.sum(when(condition, col(name))), lit(0))
                for condition in (is_word, ~is_word)
                for name in ("n_fake", "n_true")
            ]
        ).first()
        prior = pseudocount / (n_fake_words + n_true_words)
        odds = (col("n_fake") / n_fake_words + prior) / (
            col("n_true") / n_true_words + prior
        )
        bias = posts.sparkSession.range(1).select(
            lit(_BIAS_TOKEN), lit(n_fake_posts / n_true_posts)
        )
        all_odds = (
            counts.filter(is_word).select("token", odds.alias("odds")).union(bias)
        )
        weight = rint(ln("odds") / _WEIGHT_STEP) * _WEIGHT_STEP
        all_odds.select("token", weight.alias("weight")).write.parquet(path)


def load_trained(spark: SparkSession, path: str) -> WordModel:
    """Load a classifier saved by ``train``."""
    vocabulary = Vocabulary(read_parameters(spark, path, _WEIGHTS_SCHEMA), path, 1)
    bias = vocabulary.entries.filter(col("token") == _BIAS_TOKEN).first().weight
    return WordModel(vocabulary, _distinct_words, bias)


def cross_validate(
    posts: DataFrame,
    fact_checks: DataFrame,
    smoothing_values: Sequence[int] = (1, 3, 10),
) -> DataFrame:
    """Compute leave-one-week-out Brier scores for multinomial naive Bayes.

    A fold's training counts are the totals minus the held-out week, so tokens are counted once for
    all folds and smoothing values. Window functions run over weekly aggregates, never over posts.
    """
    labelled = materialize(
        with_verdict(posts, fact_checks).select(
            *POST_KEY,
            "ruled_fake",
            utc_week("post_time").alias("week_start"),
            input_tokens().alias("tokens"),
        ),
        "labelled",
    )
    occurrences = labelled.withColumn("token", explode_outer("tokens")).drop("tokens")
    counts = materialize(_held_out_counts(occurrences), "token-counts")

    in_vocabulary = col("train_fake") + col("train_true") > 0
    train_counts = counts.filter(in_vocabulary).select(
        "token", "week_start", "size", "train_fake", "train_true"
    )
    log_ratios = [
        ln((col("train_fake") + s) / (col("train_true") + s)) for s in smoothing_values
    ]
    held_out = (
        skew_aware_left_join(occurrences, train_counts, ["token", "week_start"], "size")
        .groupBy(*POST_KEY, "week_start", "ruled_fake")
        .agg(
            count("size").alias("n_known"),
            array(*[coalesce(F.sum(ratio), lit(0.0)) for ratio in log_ratios]).alias(
                "evidence"
            ),
        )
    )

    def brier_score(index: int, smoothing: int) -> Column:
        total_pseudocount = smoothing * col("vocabulary")
        scale = try_divide(
            col("true_tokens") + total_pseudocount,
            col("fake_tokens") + total_pseudocount,
        )
        log_normalizer = col("n_known") * coalesce(ln(scale), lit(0.0))
        log_odds = col("prior") + col("evidence")[index] + log_normalizer
        error = sigmoid(log_odds) - col("ruled_fake").cast("int")
        return struct(
            lit(smoothing).alias("smoothing"), avg(error * error).alias("brier")
        )

    # Safe to broadcast: there is only one fold per calendar week.
    return (
        held_out.join(broadcast(_compute_fold_sizes(labelled, counts)), "week_start")
        .groupBy("week_start", "n_train", "n_test")
        .agg(
            array(
                *[brier_score(index, s) for index, s in enumerate(smoothing_values)]
            ).alias("results")
        )
        .select("*", inline("results"))
        .select("smoothing", "week_start", "n_train", "n_test", "brier")
    )


def select_best_smoothing(cv_results: DataFrame) -> int | None:
    """Return the smoothing value with the lowest mean Brier score in a ``cross_validate`` result."""
    mean_scores = cv_results.groupBy("smoothing").agg(avg("brier").alias("brier"))
    best = mean_scores.orderBy("brier", "smoothing").first()
    return best.smoothing if best else None


def _distinct_words() -> Column:
    return array_distinct(words(lower(full_text())))


def _class_counts() -> list[Column]:
    is_fake = col("ruled_fake")
    return [count_if(is_fake).alias("n_fake"), count_if(~is_fake).alias("n_true")]


def _held_out_counts(occurrences: DataFrame) -> DataFrame:
    """Return class counts per observed (token, week), both for that week and for all other weeks."""
    token_window = Window.partitionBy("token")
    return (
        occurrences.filter("token IS NOT NULL")
        .groupBy("token", "week_start")
        .agg(*_class_counts(), count("*").alias("size"))
        .withColumns(
            {
                "train_fake": F.sum("n_fake").over(token_window) - col("n_fake"),
                "train_true": F.sum("n_true").over(token_window) - col("n_true"),
                "is_first_week": col("week_start")
                == F.min("week_start").over(token_window),
            }
        )
    )


def _compute_fold_sizes(labelled: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute training set sizes for each weekly fold whose training set contains both classes."""
    token_counts = counts.groupBy("week_start").agg(
        F.sum("n_fake").alias("fake_tokens"),
        F.sum("n_true").alias("true_tokens"),
        count_if("is_first_week").alias("new_tokens"),
        count_if(col("train_fake") + col("train_true") == 0).alias("own_tokens"),
    )
    post_counts = labelled.groupBy("week_start").agg(*_class_counts())
    weekly_counts = post_counts.join(token_counts, "week_start", "left").fillna(0)
    totals = struct(*[F.sum(name).alias(name) for name in weekly_counts.columns[1:]])
    with_totals = weekly_counts.agg(
        totals.alias("all"), collect_list(struct("*")).alias("weeks")
    ).select("all", inline("weeks"))

    def train_count(name: str) -> Column:
        return col("all")[name] - col(name)

    return with_totals.filter(
        (train_count("n_fake") > 0) & (train_count("n_true") > 0)
    ).select(
        "week_start",
        (train_count("n_fake") + train_count("n_true")).alias("n_train"),
        (col("n_fake") + col("n_true")).alias("n_test"),
        ln(train_count("n_fake") / train_count("n_true")).alias("prior"),
        train_count("fake_tokens").alias("fake_tokens"),
        train_count("true_tokens").alias("true_tokens"),
        (col("all.new_tokens") - col("own_tokens")).alias("vocabulary"),
    )
