"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with
the ``documents`` and ``labels`` tables. All stages but the last filter rows without modifying them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from newsgauge.llm import jaccard, packing, quality_rules, recipes
from newsgauge.llm.tables import read_table
from newsgauge.scratch import materialize, release
from newsgauge.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled ``docs`` and keep documents scoring at least 0.7.

    Null text is treated as empty, and duplicate rows are kept or dropped together. Unless both
    classes have labels, the classifier cannot be trained and all rows are kept.
    """
    classifier = recipes.fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    return classifier.keep_good(docs) if classifier.model.terms else docs


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or lexically unlike those labelled good.

    Null and empty texts count as too short, and duplicate rows are kept or dropped together. If no
    documents are labelled good, only the first two rules apply.
    """
    ratios = recipes.fit_ratios(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.filter_by_quality_rules(docs, ratios)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows collapse to one, null ids are dropped, and null or blank texts never match.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a sequence.

    Every row is packed; null or empty text becomes a single end-of-document token.
    ``packing.assemble_sequences`` turns the result into one row per sequence.
    """
    return packing.pack(recipes.build_training_pieces(docs), recipes.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_breakers),
    ("ngram_jaccard_join", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder to write one row per sequence to")
    args = parser.parse_args()

    spark = build_session("corpus pipeline")
    try:
        packing.assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)
    finally:
        release(spark)


if __name__ == "__main__":
    main()
