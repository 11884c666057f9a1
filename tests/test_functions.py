"""Edge-case tests for the column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from newsgauge.functions import clock, origin, scores, text
from newsgauge.schemas import DOUBLE, FLOAT, POST, STRING, TIMESTAMP, schema
from tests.builders import make_df


def evaluate_expression(spark, expression, rows, row_schema=POST) -> list:
    return (
        make_df(spark, rows, row_schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def evaluate_column_function(spark, function, inputs, data_type) -> list:
    return evaluate_expression(
        spark, function(col("x")), [{"x": x} for x in inputs], schema(x=data_type)
    )


def make_utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_from_epoch_truncates_to_seconds_and_returns_null_for_invalid_input(spark):
    cases = {
        1704153599.9: make_utc_datetime(2024, 1, 1, 23, 59, 59),
        1730608200.0: make_utc_datetime(2024, 11, 3, 4, 30),
        **dict.fromkeys([1e17, -1.0, math.nan, math.inf, None]),
    }
    assert evaluate_column_function(spark, clock.from_epoch, cases, DOUBLE) == list(
        cases.values()
    )


def test_parse_utc_accepts_only_valid_timestamps_in_expected_format(spark):
    invalid_inputs = [
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.000",
        "2024-01-01 10:00:00\n",
        " 2024-01-01 10:00:00",
        "2025-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "0000-01-01 10:00:00",
        "24-01-01 10:00:00",
        None,
    ]
    cases = {
        "2024-02-29 10:00:00": make_utc_datetime(2024, 2, 29, 10),
        "2024-3-10 2:0:5": make_utc_datetime(2024, 3, 10, 2, 0, 5),
    }
    cases.update(dict.fromkeys(invalid_inputs))
    assert evaluate_column_function(spark, clock.parse_utc, cases, STRING) == list(
        cases.values()
    )


def test_date_week_and_hour_truncation_uses_utc_before_and_after_epoch(spark):
    timestamps = [
        make_utc_datetime(2025, 11, 3, 0, 10),
        make_utc_datetime(1969, 12, 28, 23, 59, 59),
    ]
    assert evaluate_column_function(spark, clock.utc_date, timestamps, TIMESTAMP) == [
        date(2025, 11, 3),
        date(1969, 12, 28),
    ]
    assert evaluate_column_function(spark, clock.utc_week, timestamps, TIMESTAMP) == [
        date(2025, 11, 3),
        date(1969, 12, 22),
    ]
    assert evaluate_column_function(spark, clock.utc_hour, timestamps, TIMESTAMP) == [
        make_utc_datetime(2025, 11, 3),
        make_utc_datetime(1969, 12, 28, 23),
    ]


def test_full_text_keeps_separator_when_title_or_text_is_null(spark):
    rows = [{"title": "a"}, {"text": "b"}, {}]
    assert evaluate_expression(spark, text.full_text(), rows) == ["a ", " b", " "]


def test_story_normalizes_case_and_punctuation_but_not_accents(spark):
    cases = {
        " Rates—HELD!\n": "rates held",
        "CAFÉ 2": "café 2",
        "cafés": "cafe s",
        "🔥?": None,
    }
    assert evaluate_expression(
        spark, text.story(), [{"title": title} for title in cases]
    ) == list(cases.values())


def test_extracts_domain_and_normalizes_url(spark):
    cases = {
        "HTTPS://WWW.Alpha.example:8080/A/b//?q=/x": (
            "alpha.example",
            "alpha.example/A/b",
        ),
        "http://www.m.alpha.example#/top": ("m.alpha.example", "m.alpha.example"),
    }
    invalid_urls = ["/r/news", "https:///x", "http://www.", " http://a.example", None]
    cases.update(dict.fromkeys(invalid_urls, (None, None)))
    rows = [{"url": url} for url in cases]
    actual = zip(
        evaluate_expression(spark, origin.domain(), rows),
        evaluate_expression(spark, origin.normalized_url(), rows),
    )
    assert list(actual) == list(cases.values())
    assert evaluate_expression(
        spark, origin.domain(), [{"url": "http://a.example", "is_self": True}]
    ) == [None]


def test_is_pending_and_label_handle_boundary_and_invalid_scores(spark):
    rows = [
        {"prob_fake": p} for p in (None, -1.0, 0.0, 0.8499999, 0.85, 1.0, 1.5, math.nan)
    ]
    assert (
        evaluate_expression(spark, scores.is_pending(), rows)
        == [True, True] + [False] * 6
    )
    labels = [None, None, "True", "True", "Fake", "Fake", None, None]
    assert evaluate_expression(spark, scores.label(), rows) == labels


def test_softmax_is_numerically_stable_for_large_logits(spark):
    logits = [
        [0.0, 0.0],
        [0.0, 2.0],
        [1000.0, -1000.0],
        [-3e38, 3e38],
        [1000.0, 1000.0, 1000.0],
    ]
    probabilities = evaluate_column_function(
        spark, scores.softmax_share, logits, ArrayType(FLOAT)
    )
    assert probabilities == pytest.approx([0.5, 0.880797, 0.0, 1.0, 1 / 3])
