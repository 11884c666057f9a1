"""Tests for physical plan properties that matter at scale but are not visible in small query results."""

import re

import pytest

from newsgauge.plans import (
    collecting,
    ingesting,
    learning,
    reports,
    scoring,
    steps,
    stories,
)


@pytest.fixture
def final_plan(spark, crowded_dir, capsys):
    """Provide a function that runs a query and returns its final physical plan after AQE."""

    def get_final_plan(query) -> str:
        result = query(spark, crowded_dir)
        result.collect()
        result.explain()
        return re.split(r"(?m)^\+- == Initial Plan ==", capsys.readouterr().out)[0]

    return get_final_plan


def test_report_prunes_columns_and_partially_aggregates_before_single_shuffle(
    final_plan,
):
    plan = final_plan(reports.reliability_by_subreddit)
    assert "ReadSchema: struct<subreddit:string,prob_fake:float>" in plan
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan


def test_pending_filter_is_pushed_down_to_scan(final_plan):
    plan = final_plan(steps.stamp_score)
    assert "PushedFilters: [Or(IsNull(prob_fake),EqualTo(prob_fake,-1.0))]" in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.top_fake_posts,
        collecting.newest_posts_per_subreddit,
        learning.review_sample,
    ],
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(final_plan, query):
    plan = final_plan(query)
    assert plan.count("Window [row_number()") == len(
        re.findall("WindowGroupLimit .* Partial", plan)
    )


@pytest.mark.parametrize("query", [ingesting.parse_messages])
def test_messages_are_parsed_in_single_plan_node(final_plan, query):
    assert sum("from_json" in line for line in final_plan(query).splitlines()) == 1


@pytest.mark.parametrize(
    "query",
    [stories.story_spread, reports.top_fake_domains, learning.evaluate_stored_scores],
)
def test_plan_branches_reuse_single_posts_scan(final_plan, query):
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*subreddit", final_plan(query))) == 1
    )


def test_explain_fake_scores_scans_tokenizes_and_shuffles_once(final_plan):
    plan = final_plan(scoring.explain_fake_scores)
    assert len(re.findall(r"FileScan parquet \[[^\]]*title", plan)) == 1
    assert (
        plan.count("regexp_extract_all") == plan.count("Exchange hashpartitioning") == 1
    )


def test_trust_signals_plan_branches_do_not_read_title_or_url(final_plan):
    assert not re.search("regexp_|title#|url#", final_plan(reports.post_trust_signals))


def test_tokenization_uses_no_shuffle_or_python_udf(final_plan):
    plan = final_plan(scoring.tokenize_posts)
    assert "Exchange" not in plan
    assert "Python" not in plan
