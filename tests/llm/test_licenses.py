"""Tests for license detection. All notices and copyright holders are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from newsgauge.llm.licenses import Automaton, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose

# Each template part is paired with its equivalent regex over single-letter words.
WORD_STRATEGY = st.sampled_from("abc").map(lambda word: (word, word))
VARIABLE_STRATEGY = st.integers(1, 2).map(
    lambda n: (f'<<var;name="x>";words={n}>>', f".{{0,{n}}}")
)


def join_template_parts(parts):
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def optional(parts):
    markup, pattern = join_template_parts(parts)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?"


TEMPLATE_PARTS_STRATEGY = st.lists(
    st.recursive(
        WORD_STRATEGY | VARIABLE_STRATEGY,
        lambda part: st.lists(part, max_size=3).map(optional),
        max_leaves=4,
    ),
    max_size=3,
)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    TEMPLATE_PARTS_STRATEGY,
    WORD_STRATEGY,
    TEMPLATE_PARTS_STRATEGY,
    st.text("abcd", max_size=12),
)
def test_automaton_matches_equivalent_regex(prefix_parts, word, suffix_parts, text):
    markup, pattern = join_template_parts([*prefix_parts, word, *suffix_parts])
    matches = Automaton.compile(markup).find([letter.encode() for letter in text])
    assert bool(matches) == bool(re.search(pattern, text))
    assert all(
        re.fullmatch(pattern, text[start : start + length])
        for start, length, _ in matches
    )


def test_finds_all_overlapping_matches():
    assert Automaton.compile("a a").find([b"a"] * 4) == [
        (0, 2, 1.0),
        (1, 2, 1.0),
        (2, 2, 1.0),
    ]


@pytest.mark.parametrize(
    "template",
    ["a <<endOptional>>", "a <<beginOptional>> b", "a <<bold>>", "<<var>>", "", "..."],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton.compile(template)


def test_requires_mandatory_text_and_allows_optional_and_variable_parts(spark):
    clause = (
        "Neither the name of {} nor the names of its contributors may be used to {} products\n"
        " * derived from this work without prior written permission."
    )
    cases = {
        clause.format("Example Widgets, Inc.", "ENDORSE or promote"): ["bsd-3-clause"],
        clause.format("Example Widgets, Inc.", "endorse and promote"): [],
        clause.format("very " * 12 + "long name", "endorse or promote"): [],
        "Apache License, Version 2.0 or the MIT-license": [
            "apache",
            "apache-2.0",
            "mit",
        ],
        "Apache Software License 2.0": ["apache-2.0"],
        "GNU General Public License as published by the Free Software Foundation, version 3": [
            "gpl",
            "gpl-3.0",
        ],
        "GNU General Public License as published by version 3": ["gpl"],
        "submit license, MIT licenses, MIT\u00a0License": [],
    }
    assert {
        row.text: row.labels
        for row in scan_licenses(make_documents_df(spark, cases)).collect()
    } == cases


def test_reports_match_offsets_and_score_at_end_of_long_text(spark):
    row = scan_licenses(
        make_documents_df(spark, [prose(1, 100_000) + " Apache License 2.0"])
    ).first()
    assert [
        (match.label, match.first_word, match.n_words) for match in row.matches
    ] == [
        ("apache", 100_000, 2),
        ("apache-2.0", 100_000, 4),
    ]
    assert (row.n_words, row.score) == (100_004, 4 / 6)


def test_handles_edge_cases_duplicates_column_name_collisions_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    ).withColumn("labels", lit(1))
    rows = scan_licenses(docs_df).collect()
    assert [(row.matches, row.labels, row.score) for row in rows] == [
        ([], [], 0)
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert {row.n_words for row in rows if not row.text} == {0}
    assert scan_licenses(docs_df.limit(0)).collect() == []
