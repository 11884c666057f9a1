"""Linear bag-of-words model: each token adds its weight to a post's log odds of being fake.

Tokens are joined with the vocabulary and their weights are summed map-side, so only one
narrow row per post is shuffled.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode_outer,
    floor,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from newsgauge.functions.scores import FAKE_THRESHOLD, sigmoid
from newsgauge.functions.text import INPUT_TOKENS, full_text, input_tokens, words
from newsgauge.models.scorer import Vocabulary, read_parameters
from newsgauge.operators.ranking import top_k_per_group
from newsgauge.operators.rows import with_columns_once
from newsgauge.schemas import MODEL_TOKEN, POST_KEY

# Special token ids: start of sequence, end of sequence and out-of-vocabulary.
START_ID = 0
END_ID = 2
UNKNOWN_ID = 3

# Vocabularies up to this size can be inlined in the query plan as a bucketed hash table.
MAX_INLINE_BYTES = 4 << 20
_INLINE_BUCKETS = 8192


@dataclass(frozen=True)
class WordModel:
    """A ``Scorer`` defined by a ``(token, weight)`` table, a tokenizer and a bias."""

    vocabulary: Vocabulary
    tokens: Callable[[], Column] = input_tokens
    bias: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordModel":
        """Load the model from a table with the ``MODEL_TOKEN`` schema."""
        weight = col("weight_fake") - col("weight_true")
        entries = read_parameters(spark, path, MODEL_TOKEN)
        return cls(
            Vocabulary(
                entries.select("token", "token_id", weight.alias("weight")), path, 2
            )
        )

    def probabilities(self, posts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return self.exact_probabilities(posts, key_cols).selectExpr(
            *key_cols, "float(prob) AS prob_fake"
        )

    def exact_probabilities(
        self, posts: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``key_cols`` and the double-precision probability ``prob``."""
        return (
            self.occurrences(posts, key_cols)
            .groupBy(*key_cols)
            .agg(self.probability().alias("prob"))
        )

    def probability(self) -> Column:
        """Aggregate ``occurrences`` into a probability, ignoring out-of-vocabulary tokens."""
        return sigmoid(coalesce(F.sum("weight"), lit(0.0)) + self.bias)

    def occurrences(self, posts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Explode posts to one row per token with its weight; empty posts get one row with both null."""
        tokens = posts.select(*key_cols, explode_outer(self.tokens()).alias("token"))
        return self.vocabulary.joined_to(tokens)


def tokenize(
    posts: DataFrame, model: WordModel, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Encode each post as classifier input ids, with token counts and a truncation flag.

    Small vocabularies are inlined to avoid a shuffle; larger ones are joined.
    """
    tokenized = with_columns_once(posts, tokens=words(full_text())).select(
        *POST_KEY,
        size("tokens").alias("n_tokens"),
        F.slice("tokens", 1, INPUT_TOKENS).alias("kept"),
    )
    lookup_ids = (
        _lookup_ids_inline
        if model.vocabulary.n_bytes <= max_inline_bytes
        else _lookup_ids_by_join
    )
    token_ids = transform("ids", lambda token_id: coalesce(token_id, lit(UNKNOWN_ID)))
    return lookup_ids(tokenized, model.vocabulary).select(
        *POST_KEY,
        concat(lit([START_ID]), token_ids, lit([END_ID])).alias("input_ids"),
        "n_tokens",
        size(F.filter("ids", isnull)).alias("n_unknown"),
        (col("n_tokens") > INPUT_TOKENS).alias("truncated"),
    )


def score_in_chunks(posts: DataFrame, model: WordModel) -> DataFrame:
    """Score the full text of posts that exceed the input limit, in chunks of ``INPUT_TOKENS`` tokens.

    ``missed_fake`` flags posts where a later chunk exceeds the fake threshold but the first does not.
    """
    # Tokens are separated by at least one character, so shorter texts can skip tokenization.
    candidates = posts.filter(octet_length(full_text()) > 2 * INPUT_TOKENS)
    long_posts = with_columns_once(candidates, tokens=words(full_text())).filter(
        size("tokens") > INPUT_TOKENS
    )
    occurrences = long_posts.select(
        *POST_KEY, posexplode("tokens").alias("position", "token")
    )
    chunk_scores = (
        model.vocabulary.joined_to(occurrences)
        .groupBy(*POST_KEY, floor(col("position") / INPUT_TOKENS).alias("piece"))
        .agg(model.probability().alias("prob"), count("*").alias("n_tokens"))
    )
    is_missed_fake = (col("max_prob") > FAKE_THRESHOLD) & (
        col("first_prob") <= FAKE_THRESHOLD
    )
    return (
        chunk_scores.groupBy(*POST_KEY)
        .agg(
            count("*").cast("int").alias("n_pieces"),
            min_by("prob", "piece").alias("first_prob"),
            F.max("prob").alias("max_prob"),
            (F.sum(col("prob") * col("n_tokens")) / F.sum("n_tokens")).alias(
                "mean_prob"
            ),
        )
        .withColumn("missed_fake", is_missed_fake)
    )


def explain_fakes(posts: DataFrame, model: WordModel, top_k: int = 3) -> DataFrame:
    """Return the tokens with the largest positive contributions for each post classified as fake."""
    positive_tokens = collect_list(when(col("weight") > 0, struct("token", "weight")))
    contributions = (
        model.occurrences(posts, POST_KEY)
        .groupBy(*POST_KEY)
        .agg(model.probability().alias("prob"), positive_tokens.alias("raising"))
        .filter(col("prob") > FAKE_THRESHOLD)
        .select(*POST_KEY, inline("raising"))
        .groupBy(*POST_KEY, "token", "weight")
        .agg(count("*").cast("int").alias("n_occurrences"))
        .withColumn("contribution", col("n_occurrences") * col("weight"))
    )
    top_tokens = top_k_per_group(
        contributions, POST_KEY, [desc("contribution"), "token"], top_k
    )
    return top_tokens.select(
        *POST_KEY, "place", "token", "n_occurrences", "contribution"
    )


def _lookup_ids_inline(split: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def hash_bucket(token: Column) -> Column:
        return pmod(F.hash(token), lit(_INLINE_BUCKETS))

    buckets = [{} for _ in range(_INLINE_BUCKETS)]
    entries = vocabulary.entries.select(hash_bucket(col("token")), "token", "token_id")
    for bucket, token, token_id in entries.collect():
        buckets[bucket][token] = token_id
    lookup_table = from_json(lit(json.dumps(buckets)), "array<map<string, bigint>>")
    ids = transform(
        "kept",
        lambda token: try_element_at(get(lookup_table, hash_bucket(token)), token),
    )
    return with_columns_once(split, ids=ids)


def _lookup_ids_by_join(split: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    tokens = posexplode_outer("kept").alias("position", "token")
    entry = when(isnotnull("token"), struct("position", "token_id"))
    return (
        vocabulary.joined_to(split.select(*POST_KEY, "n_tokens", tokens))
        .groupBy(*POST_KEY, "n_tokens")
        .agg(sort_array(collect_list(entry))["token_id"].alias("ids"))
    )
