"""Common classifier interface and shared scoring utilities."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length
from pyspark.sql.types import StructType

from newsgauge.functions.scores import is_scored, label
from newsgauge.operators.joins import skew_aware_left_join, fits_broadcast
from newsgauge.schemas import POST_KEY
from newsgauge.sources.files import exists


class ModelNotFoundError(FileNotFoundError):
    """Raised when a model is missing or empty. Jobs load models first to fail before writing output."""


class Scorer(Protocol):
    def probabilities(self, posts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Score each row's ``title`` and ``text``, returning ``key_cols`` and a float ``prob_fake``.

        ``key_cols`` must uniquely identify each row of ``posts``.
        """


def classify(
    posts: DataFrame, scorer: Scorer, key_cols: Sequence[str] = tuple(POST_KEY)
) -> DataFrame:
    """Return ``prob_fake`` and ``prediction`` for each post, dropping posts with a NaN score."""
    scores = scorer.probabilities(posts, key_cols)
    return scores.filter(is_scored()).withColumn("prediction", label())


def read_parameters(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not exists(spark, path):
        raise ModelNotFoundError(f"There is no model at {path}")
    return spark.read.schema(schema).parquet(path)


class Vocabulary:
    """A model's lookup table with one row per ``token``. Its size is estimated once, at load time."""

    def __init__(self, entries: DataFrame, path: str, values_per_token: int):
        entry_bytes = octet_length("token") + 8 * (values_per_token + 4)
        self.entries = entries
        self.n_bytes = entries.agg(F.sum(entry_bytes)).first()[0]
        if self.n_bytes is None:
            raise ModelNotFoundError(f"The model at {path} has no tokens")

    def joined_to(self, occurrences: DataFrame) -> DataFrame:
        """Left join ``occurrences`` to the vocabulary on ``token``.

        If it is too large to broadcast in full, broadcast the most frequent tokens and shuffle the rest.
        """
        if fits_broadcast(self.n_bytes):
            return occurrences.join(broadcast(self.entries), "token", "left")
        return skew_aware_left_join(occurrences, self.entries, ["token"])
