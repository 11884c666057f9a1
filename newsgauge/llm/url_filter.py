"""Allow or block URLs by rule, falling back to logistic regression on character n-grams.

Features, gradients and predictions are all SQL expressions. Classification is one pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    concat,
    exp,
    get,
    inline,
    lit,
    pmod,
    regexp_extract,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from newsgauge.functions.lookup import bind, collection_literal
from newsgauge.llm.columns import add_fields, ascii_lower, index_range, null_to_empty
from newsgauge.scratch import cached

NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def hashed_ngram_features(host: Column, path: Column, n_buckets: int) -> Column:
    """Build a sparse vector of ``(bucket, value)``, with one entry per character n-gram of host and path.

    Host and path are each scaled to roughly unit norm, so a long path cannot dominate the host features.
    """

    def featurize(namespace: str, url_part: Column) -> Column:
        # String indexing is O(n), so split the string into an array of characters first.
        characters = split(concat(lit("^"), url_part, lit("$")), "")
        return bind(
            bind(characters, lambda chars: hash_ngrams(namespace, chars)),
            to_sparse_vector,
        )

    def hash_ngrams(namespace: str, characters: Column) -> Column:
        return concat(
            *[hash_ngrams_of_size(namespace, characters, size) for size in NGRAM_SIZES]
        )

    def hash_ngrams_of_size(namespace: str, characters: Column, size: int) -> Column:
        def hash_to_bucket(start: Column) -> Column:
            ngram = [characters[start + offset] for offset in range(size)]
            return pmod(xxhash64(lit(namespace), *ngram), n_buckets).cast("int")

        return transform(index_range(F.size(characters) - size + 1), hash_to_bucket)

    def to_sparse_vector(buckets: Column) -> Column:
        value = 1 / sqrt(F.size(buckets))
        return transform(
            buckets, lambda bucket: struct(bucket.alias("bucket"), value.alias("value"))
        )

    return concat(featurize("host", host), featurize("path", ascii_lower(path)))


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket and a bias."""

    weights: Sequence[float]
    bias: float = 0.0

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        n_buckets: int = 1 << 14,
        max_examples: int = 100_000,
        l2: float = 1e-3,
        max_steps: int = 40,
        tolerance: float = 1e-3,
        false_block_cost: float = 1.0,
    ) -> "UrlModel":
        """Fit the model by gradient descent on a DataFrame of ``url`` and boolean ``blocked``.

        At most ``max_examples`` distinct rows are used, sampled by hash. Rows with a null in either
        column are ignored. With no training examples, every URL gets a probability of 0.5.

        ``false_block_cost`` is the class weight of allowed URLs relative to blocked ones. At 1, balanced
        classes give an unseen URL a probability of about 0.5; above 1, the model favours allowing it.
        """
        if false_block_cost <= 0:
            raise ValueError("false_block_cost must be positive.")
        train_df = (
            labelled_df.select("url", col("blocked").cast("int").alias("label"))
            .dropna()
            .distinct()
            .orderBy(xxhash64("url"), "url", "label")
            .limit(max_examples)
            .select(
                "label",
                hashed_ngram_features(
                    extract_host("url"), extract_path("url"), n_buckets
                ).alias("grams"),
            )
            .withColumn(
                "cost", when(col("label") == 0, float(false_block_cost)).otherwise(1.0)
            )
        )
        params, step_size = [0.0] * (n_buckets + 1), 1.0
        with cached(train_df):
            n_examples = train_df.count()
            grad = _gradient(train_df, n_examples, params, l2)
            min_sq_norm, best_params = _dot(grad, grad), params
            for _ in range(max_steps):
                if min_sq_norm <= tolerance**2:
                    break
                params = [
                    weight - step_size * derivative
                    for weight, derivative in zip(params, grad)
                ]
                prev_grad, grad = grad, _gradient(train_df, n_examples, params, l2)
                min_sq_norm, best_params = min(
                    (min_sq_norm, best_params), (_dot(grad, grad), params)
                )
                # Use the Barzilai-Borwein step size, which needs no line search.
                grad_diff = [old - new for old, new in zip(prev_grad, grad)]
                step_size *= _dot(prev_grad, grad_diff) / _dot(grad_diff, grad_diff)
        return cls(best_params[:-1], best_params[-1])

    def block_probability(self, host: Column, path: Column) -> Column:
        return self.probability_of(hashed_ngram_features(host, path, len(self.weights)))

    def probability_of(self, features: Column) -> Column:
        weights = collection_literal(self.weights, "array<double>")
        margin = aggregate(
            features,
            lit(self.bias),
            lambda acc, feature: acc + weights[feature.bucket] * feature.value,
        )
        return 1 / (1 + exp(-margin))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for the ``url`` column.

    The matching rule with the longest host plus path takes precedence, and block rules win ties. If no
    rule matches, ``rule`` is null and the verdict is "block" when the probability exceeds ``threshold``.

    All rows are preserved, including duplicates. A null URL or one without ``://`` has an empty host
    and path, so it is scored by the model's bias alone. URLs are not truncated. Existing columns with
    these names are replaced.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rules_array = collection_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def classify(url: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            in_domain = concat(lit("."), url.host).endswith(concat(lit("."), rule.host))
            return in_domain & url.path.startswith(rule.path)

        rule = get(F.filter(rules_array, matches_url), 0)
        return bind(
            model.block_probability(url.host, url.path),
            lambda probability: struct(
                url.host.alias("host"),
                url.path.alias("path"),
                concat(rule.host, rule.path).alias("rule"),
                coalesce(
                    rule.verdict,
                    when(probability > threshold, "block").otherwise("allow"),
                ).alias("verdict"),
                probability.alias("block_probability"),
            ),
        )

    parsed_url = struct(
        extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    return add_fields(pages, bind(parsed_url, classify))


def _gradient(
    train_df: DataFrame, n_examples: int, params: list[float], l2: float
) -> list[float]:
    """Compute the gradient of the mean weighted log loss plus L2 penalty. ``params[-1]`` is the bias."""
    probability = UrlModel(params[:-1], params[-1]).probability_of(col("grams"))
    error = col("cost") * (probability - col("label"))
    bias_feature = struct(lit(len(params) - 1).alias("bucket"), lit(1.0).alias("value"))
    bucket_sums = (
        add_fields(train_df, struct(error.alias("error")))
        .select("error", inline(array_append("grams", bias_feature)))
        .groupBy("bucket")
        .agg(F.sum(col("error") * col("value")))
    )
    grad = [l2 * weight for weight in params]
    for bucket, total in bucket_sums.collect():
        grad[bucket] += total / n_examples
    return grad


def _dot(left: Sequence[float], right: Sequence[float]) -> float:
    return sum(a * b for a, b in zip(left, right))
