"""Discover news topics from post titles and bodies.

Most posts are a single headline, too short to span topics, so the model is a mixture of unigrams
with one topic per post, fitted by expectation maximisation (Nigam et al. 2000). In each iteration,
tasks accumulate expected word counts per topic, and Spark sums them across partitions. Words are
hashed into ``N_FEATURES`` buckets, which keeps the model size fixed.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode,
    get,
    lit,
    lower,
    max_by,
    pmod,
    sort_array,
    struct,
    transform,
)

from newsgauge.functions.text import full_text, words
from newsgauge.operators.rows import with_columns_once
from newsgauge.scratch import materialize

N_FEATURES = 1 << 16
_WORDS_PER_NAME = 8
_SMOOTHING = 0.1

# Cap a post's effective length at this many words in the E-step and twice as many in the M-step.
# This keeps early assignments soft and prevents long bodies from outweighing headlines.
_EFFECTIVE_WORDS = 4
# Document frequency (after deduplication) at which a rare word's weight is halved.
_RARE_WORDING_THRESHOLD = 8

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assign_topics(
    posts: DataFrame,
    n_topics: int = 16,
    max_iterations: int = 30,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Replace ``title`` and ``text`` with each post's ``topic`` and that topic's ``top_words``.

    Both are null only for posts with no words. Posts are deduplicated by feature set for training.
    Fitting stops when the topics' mean total variation distance between iterations is below ``tolerance``.
    """
    tokenized = posts.withColumn("words", array_distinct(words(lower(full_text()))))
    features = sort_array(array_distinct(transform("words", _feature_index)))
    documents = materialize(
        tokenized.drop("title", "text").withColumn("features", features), "documents"
    )
    distinct_docs = materialize(documents.select("features").distinct(), "wordings")

    weights = _feature_weights(distinct_docs, n_topics)
    initial_counts = np.exp(
        np.random.default_rng(seed).normal(size=(n_topics, N_FEATURES))
    )
    mixture = _Mixture.from_credits(initial_counts * weights, weights)
    for _ in range(max_iterations):
        previous = mixture
        mixture = _Mixture.from_credits(
            _sum_responsibilities(distinct_docs, mixture), weights
        )
        if np.abs(mixture.shares - previous.shares).sum() / (2 * n_topics) < tolerance:
            break

    topic_name = get(lit(_build_topic_names(documents, mixture.shares)), "topic")
    assigned = with_columns_once(
        documents, topic=arrow_udf(mixture.likeliest, "int")("features")
    )
    return assigned.withColumn("top_words", topic_name).drop("words", "features")


@dataclass(frozen=True)
class _Mixture:
    """Mixture model parameters: per-topic feature distributions and per-feature weights."""

    shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_credits(
        cls, expected_counts: np.ndarray, weights: np.ndarray
    ) -> "_Mixture":
        smoothed = expected_counts + _SMOOTHING * weights + np.finfo(np.float32).tiny
        return cls(
            (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32), weights
        )

    def likeliest(self, docs: pa.Array) -> pa.Array:
        is_empty = docs.value_lengths().to_numpy() == 0
        return pa.array(
            self._memberships(docs).argmax(axis=0), pa.int32(), mask=is_empty
        )

    def task_credits(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(self.shares.shape)
        for batch in batches:
            docs = batch["features"]
            doc_indices, feature_ids = _flatten_features(docs)
            scaled_resp = self._memberships(docs) * self._damping(
                docs, 2 * _EFFECTIVE_WORDS
            )
            expected_counts += np.stack(
                [
                    np.bincount(feature_ids, row[doc_indices], N_FEATURES)
                    for row in scaled_resp
                ]
            )
        active_features = np.flatnonzero(expected_counts.any(axis=0))
        counts_by_topic = {
            f"topic_{i}": row[active_features]
            for i, row in enumerate(expected_counts * self.weights)
        }
        yield pa.record_batch({"feature": active_features, **counts_by_topic})

    def _memberships(self, docs: pa.ListArray) -> np.ndarray:
        """Return a batch's responsibilities (topic probabilities), with shape (topics, posts)."""
        doc_indices, feature_ids = _flatten_features(docs)
        weighted_log_probs = (
            np.log(topic[feature_ids]) * self.weights[feature_ids]
            for topic in self.shares
        )
        log_likelihood = np.stack(
            [np.bincount(doc_indices, row, len(docs)) for row in weighted_log_probs]
        )
        odds = np.exp(
            (log_likelihood - log_likelihood.max(axis=0))
            * self._damping(docs, _EFFECTIVE_WORDS)
        )
        return odds / odds.sum(axis=0)

    def _damping(self, docs: pa.ListArray, max_words: int) -> np.ndarray:
        """Return the scale factor that caps each post's weighted word count at ``max_words``."""
        doc_indices, feature_ids = _flatten_features(docs)
        return max_words / np.maximum(
            np.bincount(doc_indices, self.weights[feature_ids], len(docs)), max_words
        )


def _feature_index(word: Column) -> Column:
    return pmod(F.hash(word), N_FEATURES)


def _feature_weights(distinct_docs: DataFrame, n_topics: int) -> np.ndarray:
    """Compute feature weights that penalize rare words and words too frequent to belong to one topic."""
    doc_freq = (
        distinct_docs.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    counts = np.bincount(doc_freq["feature"], doc_freq["count"], N_FEATURES)
    topic_size = max(distinct_docs.count(), 1) / n_topics
    return (
        counts / (counts + _RARE_WORDING_THRESHOLD) / (1 + (counts / topic_size) ** 2)
    )


def _sum_responsibilities(distinct_docs: DataFrame, mixture: _Mixture) -> np.ndarray:
    """Compute weighted expected counts per topic and feature in one pass over the documents."""
    topic_cols = [f"topic_{i}" for i in range(len(mixture.shares))]
    schema = ", ".join(["feature long", *[f"{name} double" for name in topic_cols]])
    sums = (
        distinct_docs.mapInArrow(mixture.task_credits, schema)
        .groupBy("feature")
        .sum(*topic_cols)
        .toArrow()
    )
    expected_counts = np.zeros(mixture.shares.shape)
    expected_counts[:, sums["feature"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    return expected_counts


def _build_topic_names(documents: DataFrame, feature_probs: np.ndarray) -> list[str]:
    """Name each topic after the features whose probability most exceeds the mean across topics.

    Each hashed feature is represented by its most frequent word.
    """
    top_features = np.argsort(feature_probs.mean(axis=0) - feature_probs)[
        :, :_WORDS_PER_NAME
    ]
    word_by_feature = dict(
        documents.select(explode("words").alias("word"))
        .withColumn("feature", _feature_index(col("word")))
        .filter(col("feature").isin(top_features.ravel().tolist()))
        .groupBy("feature", "word")
        .count()
        .groupBy("feature")
        .agg(max_by("word", struct("count", "word")))
        .collect()
    )
    return [
        " ".join(word_by_feature[i] for i in feature_ids if i in word_by_feature)
        for feature_ids in top_features
    ]


def _flatten_features(docs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a batch of feature lists into parallel arrays of row indices and feature ids."""
    return pc.list_parent_indices(docs).to_numpy(), docs.flatten().to_numpy().astype(
        np.intp
    )
