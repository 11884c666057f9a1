import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from newsgauge.llm.quality_rules import (
    NgramRatios,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    get_executed_plan,
    prose,
)

NEUTRAL_NGRAM_RATIOS = NgramRatios([0.0])


def split_on_ascii_whitespace(text):
    return [word.decode() for word in (text or "").encode().split()]


def compute_expected_metrics(text):
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return dict(
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=sum(char in "#*$%&|<>" for char in text or ""),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(repeated_positions),
        base_failed=len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "c\n"], k=rng.randrange(60)))
        for _ in range(150)
    ]
    boundary_texts = [
        " ".join(["a b c d e", *map(str, range(n)), "a b c d e"]) for n in (39, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "x " * 50_000,
        prose(1, 40_000) + prose(1, 90),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"kept": lit("clash"), "words": lit("own")}
    )
    rows = evaluate_quality_rules(docs_df, NEUTRAL_NGRAM_RATIOS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = compute_expected_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert (row.kept, row.score, row.words) == (not row.base_failed, 0, "own")


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    def extract_ngrams(text):
        return split_on_ascii_whitespace(text) + list(
            zip(split_on_ascii_whitespace(text), split_on_ascii_whitespace(text)[1:])
        )

    trusted = ["the cat sat", "the cat ran"]
    raw = [*trusted, "buy buy now", "the dog sat", "", None]
    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()
    ratios = NgramRatios.fit(
        make_documents_df(spark, trusted), make_documents_df(spark, raw), smoothing=1
    )
    for row in evaluate_quality_rules(make_documents_df(spark, raw), ratios).collect():
        log_ratios = [
            math.log((trusted_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in extract_ngrams(row.text)
        ]
        assert row.score == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1), abs=1e-4
        )


def test_ngram_score_rejects_junk_that_passes_base_rules(spark):
    docs_df = make_documents_df(
        spark, [(prose if i % 5 else junk)(i, 150) for i in range(400)]
    )
    ratios = NgramRatios.fit(docs_df.filter("doc_id % 5 IN (1, 2)"), docs_df)
    assert evaluate_quality_rules(docs_df, ratios).filter("base_failed").isEmpty()
    assert sorted(
        row.doc_id for row in filter_by_quality_rules(docs_df, ratios).collect()
    ) == [i for i in range(400) if i % 5]


def test_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_executed_plan(
        evaluate_quality_rules(
            spark.range(3).selectExpr("string(id) AS text"), NEUTRAL_NGRAM_RATIOS
        )
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_empty_input_yields_neutral_model(spark):
    empty_df = make_documents_df(spark, [])
    non_empty_df = make_documents_df(spark, ["some words"])
    for trusted_df, raw_df in ((empty_df, non_empty_df), (non_empty_df, empty_df)):
        assert NgramRatios.fit(trusted_df, raw_df, n_buckets=4).log_ratios == [0.0] * 4
    assert evaluate_quality_rules(empty_df, NEUTRAL_NGRAM_RATIOS).collect() == []
