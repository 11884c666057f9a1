"""Tests for reports with no exact SQL equivalent and for code paths triggered only by hot keys."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from newsgauge.analytics import evaluation, polls, sketches
from newsgauge.plans import collecting_sql, learning, reports, reports_sql
from newsgauge.plans import common_sql as sql
from newsgauge.schemas import FACT_CHECK, POST, POST_KEY
from newsgauge.sources.inputs import read_input
from tests.builders import SECONDS_PER_DAY, make_df, make_post, values
from tests.expected import assert_matches_sql, fetch_sql_rows


def test_edit_history_matches_sql_when_hot_keys_are_split_across_tasks(
    spark, crowded_dir
):
    history_df = polls.build_edit_history(
        read_input(spark, crowded_dir, "listings"), hot_rows=9
    )
    assert_matches_sql(history_df, collecting_sql.POST_VERSIONS, crowded_dir)


@pytest.mark.parametrize("folder", ["crowded_dir", "sample_dir"])
def test_spreader_estimates_are_close_to_exact_counts(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = fetch_sql_rows(reports_sql.EXACT_FAKE_SPREADERS, data_dir)
    estimates = {
        row[:4]: row[4:]
        for row in reports.approx_fake_spreaders(spark, data_dir).collect()
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4:], rel=0.02) for row in exact_rows
    }


def test_sketches_have_bounded_size_and_deduplicate_authors_across_days(spark):
    rows = [
        make_post(f"p{n}", n % 2 * SECONDS_PER_DAY, author=f"u{n // 2}", prob_fake=0.9)
        for n in range(60_000)
    ]
    summaries_df = sketches.build_daily_spreader_summaries(make_df(spark, rows, POST))
    assert max(map(len, values(summaries_df, "authors"))) < 17_000
    overall = (
        sketches.estimate_spreaders_by_period(summaries_df)
        .filter("grain = 'all'")
        .first()
    )
    assert (overall.n_fake, overall.n_urls) == (60_000, 0)
    assert overall.n_authors == pytest.approx(30_000, rel=0.03)


@pytest.mark.parametrize("folder", ["crowded_dir", "sample_dir"])
def test_approx_quantiles_are_observed_scores_within_rank_tolerance(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    scores_sql = f"SELECT domain, list(prob_fake) FROM {sql.ENRICHED_POSTS} WHERE scored GROUP BY domain"
    scores_by_domain = {
        domain: np.array(scores)
        for domain, scores in fetch_sql_rows(scores_sql, data_dir)
    }
    rows = reports.approx_score_quantiles(spark, data_dir).collect()
    assert {row.domain for row in rows} == set(scores_by_domain) - {None}
    for row in rows:
        scores = scores_by_domain[row.domain]
        assert row.n_scored == len(scores)
        for quantile, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert estimate in scores
            assert (
                np.mean(scores < estimate) - 0.01
                <= quantile
                <= np.mean(scores <= estimate) + 0.01
            )


def test_review_sample_draws_up_to_twenty_candidates_per_stratum_with_weights(
    spark, crowded_dir
):
    candidates_sql = f"""
        SELECT {sql.KEY}, subreddit, if({sql.IS_FAKE}, 'fake', if(prob_fake > 0.5, 'doubtful', 'low'))
        FROM posts ANTI JOIN fact_checks USING (post_id)
        WHERE {sql.IS_SCORED} AND subreddit IS NOT NULL"""
    candidates = set(fetch_sql_rows(candidates_sql, crowded_dir))
    stratum_sizes = Counter(row[3:] for row in candidates)
    sample_df = learning.review_sample(spark, crowded_dir)
    sample_rows = values(sample_df, *sample_df.columns)
    assert len(sample_rows) == len({row[:5] for row in sample_rows} & candidates)
    assert Counter(row[3:6] for row in sample_rows) == {
        (*stratum, n): min(n, 20) for stratum, n in stratum_sizes.items()
    }
    assert sum(row[6] for row in sample_rows) == pytest.approx(len(candidates))


def test_stratified_sample_depends_on_seed_but_not_time_or_row_order(spark):
    posts_df = make_df(
        spark, [make_post(f"p{n}", n, prob_fake=0.1) for n in range(2000)], POST
    )

    def sample_keys(df, seed):
        sample_df = evaluation.stratified_sample(
            df, make_df(spark, [], FACT_CHECK), 400, seed
        )
        return values(sample_df, *POST_KEY)

    keys = sample_keys(posts_df, 1)
    assert (
        keys
        == sample_keys(posts_df.orderBy(desc("post_id")).repartition(5), 1)
        != sample_keys(posts_df, 2)
    )
    counts_by_quartile = Counter(int(post_id[1:]) // 500 for *_, post_id in keys)
    assert all(70 < counts_by_quartile[quartile] < 130 for quartile in range(4))
