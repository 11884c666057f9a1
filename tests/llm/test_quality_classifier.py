import numpy as np
import pytest
from pyspark.sql.functions import lit

from newsgauge.llm.additive import AdditiveModel, Boosting
from newsgauge.llm.quality_classifier import QualityClassifier
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, junk, prose


def compute_accuracy(model, features, labels):
    return np.mean((model.probabilities(features) > 0.5) == labels)


def test_main_effects_learn_nonlinear_relationship():
    features = np.random.default_rng(1).normal(size=(4000, 3))
    labels = (np.abs(features[:, 1]) < 0.7).astype(int)
    model = AdditiveModel.fit(features[:2000], labels[:2000], Boosting(n_pairs=0))
    assert compute_accuracy(model, features[2000:], labels[2000:]) > 0.97


def test_pairwise_term_learns_interaction_that_main_effects_miss():
    features = np.random.default_rng(2).normal(size=(4000, 4))
    features[:, 1] = 5.0
    labels = (features[:, 0] * features[:, 3] > 0).astype(int)
    main_effects_model = AdditiveModel.fit(
        features[:2000], labels[:2000], Boosting(n_pairs=0)
    )
    pairwise_model = AdditiveModel.fit(
        features[:2000], labels[:2000], Boosting(n_pairs=1)
    )
    assert pairwise_model.terms[-1].features == (0, 3)
    assert compute_accuracy(main_effects_model, features[2000:], labels[2000:]) < 0.6
    assert compute_accuracy(pairwise_model, features[2000:], labels[2000:]) > 0.95


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [(prose if i % 4 else junk)(i, 20 + i) for i in range(240)]
    labels = [(i, int(i % 4 > 0)) for i in range(240)]
    labels += [(1, 1), (2, None), (3, 7), (None, 0), (999, 0)]
    docs_df = make_documents_df(spark, texts).withColumn("quality", lit("clash"))
    return docs_df, spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(labelled):
    return QualityClassifier.fit(*labelled)


def test_keeps_unseen_prose_and_drops_unseen_junk(spark, classifier):
    texts = [(prose if i % 2 else junk)(1000 + i, 30 + 40 * i) for i in range(60)]
    filtered_df = classifier.keep_good(make_documents_df(spark, texts))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(1, 60, 2))


def test_scores_full_text_without_truncation(spark, classifier):
    text_with_junk_suffix = f"{prose(1, 5000)}\n{junk(2, 60_000)}"
    assert (
        classifier.score(make_documents_df(spark, [text_with_junk_suffix]))
        .first()
        .score
        < 0.5
    )


def test_score_depends_only_on_text_for_edge_case_and_duplicate_rows(spark, classifier):
    docs_df = make_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *[(None, text) for text in EDGE_CASE_TEXTS]],
    )
    scored_df = classifier.score(docs_df.withColumn("Score", lit("clash")))
    rows = scored_df.collect()
    assert scored_df.columns == ["doc_id", "text", "score"] and len(rows) == 2 * len(
        EDGE_CASE_TEXTS
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        len({(row.text or "", row.score) for row in rows}) == len(EDGE_CASE_TEXTS) - 1
    )


def test_training_sample_is_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    first = QualityClassifier.fit(docs_df, labels_df, max_examples=80).model
    second = QualityClassifier.fit(
        docs_df.repartition(5), labels_df.repartition(3), max_examples=80
    ).model
    assert all(
        np.array_equal(a.table, b.table)
        for a, b in zip(first.terms, second.terms, strict=True)
    )


def test_handles_empty_input(spark, labelled):
    docs_df, labels_df = labelled
    untrained = QualityClassifier.fit(docs_df, labels_df.limit(0))
    assert untrained.score(docs_df).first().score == 0.5
    assert untrained.score(make_documents_df(spark, [])).collect() == []
