"""Score document quality with an additive model over a few interpretable features.

The features are language- and topic-agnostic. The model is trained on a bounded sample of labelled
documents, and scoring takes a single pass without a shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64

from newsgauge.llm.additive import AdditiveModel, Boosting
from newsgauge.llm.columns import add_fields

MIN_QUALITY_SCORE = 0.7

_PUNCTUATION = b".,;:'\"-()?"
_SYMBOLS = bytes(
    byte for byte in string.punctuation.encode() if byte not in _PUNCTUATION
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')
# One indicator row per byte class: uppercase letters, digits, punctuation, symbols.
_BYTE_CLASSES = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in (
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            _PUNCTUATION,
            _SYMBOLS,
        )
    ],
    np.int64,
)


class Measures(NamedTuple):
    """Feature vector for one text. All features are 0 for empty text."""

    log_words: float
    mean_word_bytes: float
    log_words_per_line: float
    capital_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    distinct_word_share: float
    top_word_share: float
    repeated_pair_share: float
    repeated_line_share: float
    sentence_line_share: float

    @classmethod
    def of(cls, text: bytes) -> "Measures":
        words = text.split()
        lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]
        n_words = max(len(words), 1)
        n_lines = max(len(lines), 1)
        word_counts = Counter(words)
        byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        return cls(
            math.log1p(len(words)),
            sum(map(len, words)) / n_words,
            math.log1p(len(words) / n_lines),
            *(_BYTE_CLASSES @ byte_counts / max(len(text), 1)),
            len(word_counts) / n_words,
            max(word_counts.values(), default=0) / n_words,
            (n_words - 1 - len(set(zip(words, words[1:])))) / n_words,
            (len(lines) - len(set(lines))) / n_lines,
            sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
        )


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        config: Boosting = Boosting(),
    ) -> "QualityClassifier":
        """Train on documents whose ``quality`` in ``labels`` is 0 or 1, joined on ``doc_id``.

        Labels and documents are each capped at ``max_examples``, sampled by id hash. Features are
        collected to the driver; texts are not. Null and other label values are ignored. With no
        training examples, every text scores 0.5.
        """
        sampled_labels = (
            labels.filter(col("quality").isin(0, 1))
            .select("doc_id", "quality")
            .orderBy(xxhash64("doc_id"), "quality")
            .limit(max_examples)
        )
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", "quality", _extract_features("text").alias("measures"))
            .orderBy(xxhash64("doc_id"), "quality", "measures")
            .limit(max_examples)
            .toArrow()
            .combine_chunks()
        )
        features = np.reshape(
            examples["measures"].to_pylist(), (-1, len(Measures._fields))
        )
        return cls(AdditiveModel.fit(features, examples["quality"].to_numpy(), config))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the row's full ``text`` is high quality.

        Returns one row per input row. The score depends only on the text, so identical texts get the
        same score. Null is treated as empty text, which falls into the lowest bin of every feature.
        """
        return add_fields(docs, struct(self.probability("text").alias("score")))

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Filter to rows whose text scores at least ``min_score``, leaving columns unchanged."""
        return docs.filter(self.probability("text") >= min_score)

    def probability(self, text: Column | str) -> Column:
        @arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.probabilities(_extract_batch_features(texts)))

        return score_batch(text)


def _extract_features(text_col: str) -> Column:
    @arrow_udf("array<double>")
    def featurize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(_extract_batch_features(texts)), pa.list_(pa.float64()))

    return featurize_batch(text_col)


def _extract_batch_features(texts: Iterable[pa.StringScalar]) -> np.ndarray:
    features = [Measures.of(bytes(text.as_buffer() or b"")) for text in texts]
    return np.reshape(features, (-1, len(Measures._fields)))
