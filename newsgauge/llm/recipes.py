"""Settings and models shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from newsgauge.llm import bpe
from newsgauge.llm.columns import filter_by_id
from newsgauge.llm.packing import split_into_pieces
from newsgauge.llm.quality_classifier import QualityClassifier
from newsgauge.llm.quality_rules import NgramRatios
from newsgauge.llm.vocabulary import Vocabulary, tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def is_held_out() -> Column:
    """Return true for the deterministic 25 percent of ids held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def fit_ratios(docs: DataFrame, labels: DataFrame) -> NgramRatios:
    """Fit n-gram ratios of the documents labelled as good against the full corpus."""
    return NgramRatios.fit(filter_by_id(docs, labels.filter(col("quality") == 1)), docs)


def build_training_pieces(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Tokenize every document and split it into pieces that fit in a training sequence."""
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path(BYTE_TOKENIZER))
    return split_into_pieces(
        bpe.encode(docs, vocabulary), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, with_ids
    )
