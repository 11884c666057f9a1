"""Neural classifier with mean-pooled token embeddings and one hidden tanh layer.

Embeddings are summed map-side. The hidden layer is a single array expression over the mean
embedding, regardless of the number of units, so scoring runs entirely in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    count,
    explode_outer,
    expr,
    greatest,
    lit,
    tanh,
    transform,
    zip_with,
)

from newsgauge.functions.lookup import bind, collection_literal
from newsgauge.functions.scores import sigmoid
from newsgauge.functions.text import input_tokens
from newsgauge.models.scorer import ModelNotFoundError, Vocabulary, read_parameters
from newsgauge.operators.rows import with_columns_once
from newsgauge.schemas import MODEL_TOKEN, MODEL_UNIT


@dataclass(frozen=True)
class NetworkModel:
    """A ``Scorer`` defined by token embeddings and hidden ``units``."""

    vocabulary: Vocabulary
    units: Sequence[dict]

    @classmethod
    def load(
        cls, spark: SparkSession, tokens_path: str, units_path: str
    ) -> "NetworkModel":
        """Load the model from tables with the ``MODEL_TOKEN`` and ``MODEL_UNIT`` schemas."""
        units = sorted(read_parameters(spark, units_path, MODEL_UNIT).collect())
        if not units:
            raise ModelNotFoundError(f"The model at {units_path} has no units")
        embeddings = read_parameters(spark, tokens_path, MODEL_TOKEN).select(
            "token", "embedding"
        )
        vocabulary = Vocabulary(embeddings, tokens_path, len(units[0].in_weights))
        return cls(vocabulary, [unit.asDict() for unit in units])

    def probabilities(self, posts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        occurrences = posts.select(
            *key_cols, explode_outer(input_tokens()).alias("token")
        )
        dims = range(len(self.units[0]["in_weights"]))
        sums_sql = ", ".join(f"coalesce(sum(embedding[{dim}]), 0D)" for dim in dims)
        mean_embedding = transform(
            "sums", lambda total: total / greatest("n_known", lit(1))
        )
        pooled = (
            self.vocabulary.joined_to(occurrences)
            .groupBy(*key_cols)
            .agg(
                expr(f"array({sums_sql}) AS sums"), count("embedding").alias("n_known")
            )
        )
        scored = with_columns_once(
            pooled,
            prob_fake=sigmoid(bind(mean_embedding, self._log_odds)).cast("float"),
        )
        return scored.select(*key_cols, "prob_fake")

    def _log_odds(self, mean_embedding: Column) -> Column:
        def add_unit_output(total: Column, unit: Column) -> Column:
            products = zip_with(
                unit.in_weights, mean_embedding, lambda weight, x: weight * x
            )
            activation = tanh(aggregate(products, unit.bias, lambda acc, x: acc + x))
            return total + (unit.out_fake - unit.out_true) * activation

        units = collection_literal(self.units, f"array<{MODEL_UNIT.simpleString()}>")
        return aggregate(units, lit(0.0), add_unit_output)
