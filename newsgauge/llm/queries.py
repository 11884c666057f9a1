"""Predefined queries over a corpus directory. Each is a function of ``(spark, data_dir)``.

Each query applies one operator to a whole table with the settings in ``recipes``. Token ids and
texts are reported as checksums, so results stay small and can be compared between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    size,
)

from newsgauge.llm import bpe, jaccard, licenses, recipes, sharding
from newsgauge.llm.columns import null_to_empty
from newsgauge.llm.license_templates import NAMES
from newsgauge.llm.packing import pack
from newsgauge.llm.quality_classifier import MIN_QUALITY_SCORE
from newsgauge.llm.quality_rules import evaluate_quality_rules
from newsgauge.llm.tables import read_table
from newsgauge.llm.vocabulary import Vocabulary, tokenizer_path

N_SHARDS = 8


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.find_similarity_groups(docs, shingle_words=3, percent=90)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word-level vocabulary, and decode it again."""
    vocabulary = Vocabulary(spark, tokenizer_path(recipes.WORD_TOKENIZER))
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.round_trip_digests(encoded_df, vocabulary)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token training sequences and return each piece's position."""
    pieces_df = recipes.build_training_pieces(
        read_table(spark, data_dir, "documents"), with_ids=False
    )
    return pack(pieces_df, recipes.SEQUENCE_TOKENS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents, ordered by id, into eight shards of roughly equal byte size.

    ``law`` names the balancing metric. These shards cannot be added incrementally, so ``grown_shard``
    is null.
    """
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size("text").alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    return sharding.assign_shards(sizes_df, N_SHARDS, col("size")).select(
        *sizes_df.columns,
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. Labels of ``held_out`` documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    classifier = recipes.fit_classifier(docs, read_table(spark, data_dir, "labels"))
    return classifier.score(docs).select(
        "doc_id",
        recipes.is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses each document names or quotes. The base columns cover name matches only."""
    name_matches = F.filter("matches", lambda match: match.template < len(NAMES))
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches.first_word).alias("first_word"),
        array_max(name_matches.first_word).alias("last_word"),
        array_join(licenses.distinct_labels(name_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on the heuristic rules and its similarity to those labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    ratios = recipes.fit_ratios(docs, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality_rules(docs, ratios).select(
        "doc_id", *count_columns, "base_failed", "kept", "score"
    )
