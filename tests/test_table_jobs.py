"""Tests for batch job side effects: reruns, interruptions, quarantining and unaffected partitions."""

import math
import os
import time
from datetime import timedelta, timezone

import pytest
from pyspark.sql.functions import col

from newsgauge import schemas
from newsgauge.jobs import loading, publishing, scoring
from newsgauge.plans.common import copy_posts_to_table
from newsgauge.schemas import POSITION_COLUMNS, POST, POST_KEY
from newsgauge.sources.inputs import read_input
from newsgauge.sources.quarantine import Quarantine
from newsgauge.sources.tables import DayTable, open_post_table
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    list_data_files,
    make_df,
    make_post,
    create_posts_table,
    values,
)
from tests.expected import assert_tables_equal
from tests.work import measured_work


class TitleScorerSpy:
    """A test scorer that casts the title to a score and records the post IDs of each call."""

    def __init__(self, calls_before_failure=math.inf):
        self.asked = []
        self.calls_before_failure = calls_before_failure

    def probabilities(self, posts_df, key_columns):
        if len(self.asked) >= self.calls_before_failure:
            raise InterruptedError
        self.asked.append(values(posts_df, "post_id"))
        return posts_df.select(
            *key_columns, col("title").cast("float").alias("prob_fake")
        )


def test_post_with_nan_score_stays_pending_and_is_not_counted(spark, tmp_path):
    rows = [make_post("a", title="NaN"), make_post("b", title="0.9", prob_fake=None)]
    table = create_posts_table(spark, tmp_path, rows)
    assert scoring.score_pending(table, TitleScorerSpy(), at(9)) == 1
    actual = values(table.read(), "post_id", "prob_fake", "prediction", "last_checked")
    assert actual == [("a", -1.0, None, None), ("b", pytest.approx(0.9), "Fake", at(9))]


def test_score_today_uses_utc_date_and_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    table = create_posts_table(
        spark,
        tmp_path,
        [
            make_post("a", SECONDS_PER_DAY - 1, title="0.5"),
            make_post("b", SECONDS_PER_DAY, title="0.5"),
        ],
    )
    next_day_files = list_data_files(tmp_path / "post_date=2025-11-02")
    next_day_local_time = at(SECONDS_PER_DAY - 1).astimezone(
        timezone(timedelta(hours=9))
    )
    assert scoring.score_today(table, TitleScorerSpy(), next_day_local_time) == 1
    assert values(table.read(), "post_id", "prob_fake") == [("a", 0.5), ("b", -1.0)]
    assert list_data_files(tmp_path / "post_date=2025-11-02") == next_day_files

    files_after_first_pass = list_data_files(tmp_path)
    assert scoring.score_today(table, TitleScorerSpy(), next_day_local_time) == 0
    assert list_data_files(tmp_path) == files_after_first_pass


def test_large_partition_is_scored_in_one_pass(spark, tmp_path):
    table = create_posts_table(
        spark, tmp_path, [make_post(f"p{n}", n, title="0.1") for n in range(200)]
    )
    assert [scoring.score_pending(table, TitleScorerSpy()) for _ in range(2)] == [
        200,
        0,
    ]


def test_scoring_loop_reads_only_new_files_after_first_pass(spark, tmp_path):
    table = create_posts_table(spark, tmp_path, [make_post("old", prob_fake=0.5)])
    [old_file] = list_data_files(tmp_path)

    def generate_stop_signals():
        yield False
        old_file.write_bytes(b"would fail if it were opened")
        os.utime(old_file, (time.time() - 600,) * 2)
        table.upsert(
            make_df(
                spark,
                [make_post("new", SECONDS_PER_DAY, title="0.9")],
                schemas.STORED_POST,
            )
        )
        yield True

    scorer = TitleScorerSpy()
    scoring.run_scoring_loop(table, scorer, 0, generate_stop_signals().__next__)
    assert scorer.asked == [["new"]]


def test_scoring_loop_scans_file_without_pending_posts_once(
    spark, word_model, tmp_path, monkeypatch
):
    monkeypatch.setattr("newsgauge.sources.tables.MIN_BYTES_PER_FILE", 1)
    # With a score below -1, the file's min/max statistics cannot rule out a pending post.
    rows = [make_post(f"p{n}", n, prob_fake=n / 1000 or -2.0) for n in range(1000)]
    table = create_posts_table(spark, tmp_path / "all posts", rows)
    table.upsert(
        make_df(
            spark, [make_post("new", title=None, prob_fake=None)], schemas.STORED_POST
        )
    )
    with measured_work(spark, tmp_path) as metrics:
        scoring.run_scoring_loop(
            table, word_model, 0, iter([False, False, True]).__next__
        )
    # The partition is scanned once and rewritten once.
    assert metrics.rows_read < 2500
    assert values(table.read().filter("last_checked IS NOT NULL"), "post_id") == ["new"]
    assert table.read().count() == 1001


def test_scoring_loop_retries_unscored_and_reset_posts(spark, tmp_path):
    table = create_posts_table(
        spark, tmp_path, [make_post("a", title="0.1"), make_post("b", title="0.2")]
    )

    def generate_stop_signals():
        yield False
        reset_posts = [make_post("a", title="NaN"), make_post("b", title="0.5")]
        table.upsert(make_df(spark, reset_posts, schemas.STORED_POST))
        yield from (False, True)

    scorer = TitleScorerSpy()
    scoring.run_scoring_loop(table, scorer, 0, generate_stop_signals().__next__)
    assert scorer.asked == [["a", "b"], ["a", "b"], ["a"]]
    assert values(table.read(), "post_id", "prob_fake") == [("a", -1.0), ("b", 0.5)]


def test_post_inserted_after_pending_count_is_retried_if_unscored(
    spark, tmp_path, monkeypatch
):
    table = create_posts_table(spark, tmp_path, [make_post("a", title="0.1")])
    scorer, settled = TitleScorerSpy(), set()

    def upsert_then_yield_chunk(sizes, chunk_size):
        table.upsert(make_df(spark, [make_post("b", title="NaN")], schemas.STORED_POST))
        yield list(sizes)

    with monkeypatch.context() as patch:
        patch.setattr(scoring, "_chunks_of_days", upsert_then_yield_chunk)
        scoring.score_pending(table, scorer, settled=settled)
    scoring.score_pending(table, scorer, settled=settled)
    assert scorer.asked == [["a", "b"], ["b"]]


def test_scoring_loop_scores_duplicate_and_empty_posts_and_preserves_null_id_rows(
    spark, word_model, tmp_path
):
    rows = [
        make_post(post_id, title=None, text=None, prob_fake=None)
        for post_id in ("a", "a", None)
    ]
    table = create_posts_table(
        spark, tmp_path, [*rows, make_post("b", SECONDS_PER_DAY, title="", text="")]
    )
    scoring.run_scoring_loop(table, word_model, 0, iter([False, True]).__next__)
    actual = values(
        table.read().fillna("no id", "post_id").fillna(-9.0), "post_id", "prob_fake"
    )
    assert actual == [("a", 0.5), ("a", 0.5), ("b", 0.5), ("no id", -9.0)]


def test_interrupted_backlog_run_resumes_without_rescoring_posts(spark, tmp_path):
    table = create_posts_table(
        spark,
        tmp_path,
        [make_post(f"p{day}", day * SECONDS_PER_DAY, title="0.5") for day in range(3)],
    )
    with pytest.raises(InterruptedError):
        scoring.score_pending(
            table, TitleScorerSpy(calls_before_failure=1), posts_per_commit=1
        )
    resumed_scorer = TitleScorerSpy()
    assert scoring.score_pending(table, resumed_scorer) == 2
    assert resumed_scorer.asked == [["p1", "p2"]]
    assert values(table.read(), "prob_fake") == [0.5] * 3


def test_invalid_and_unmatched_outputs_are_quarantined_once_with_reason(
    spark, tmp_path
):
    table = create_posts_table(spark, tmp_path / "posts", [make_post("a")])
    valid_output = {
        **make_post("a"),
        "post_time": "2025-11-1 0:0:0",
        "logits": [0.0, 0.0],
        "scored_at": at(5),
    }
    wrong_date = {"post_date": at(SECONDS_PER_DAY).date()}
    overrides = [
        {},
        {"post_id": None},
        {"post_time": "NaT"},
        {"logits": [1.0]},
        wrong_date,
    ]
    rows = [
        {**valid_output, **override, "output_id": output_id}
        for output_id, override in enumerate(overrides)
    ]
    quarantine = Quarantine.of_model_outputs(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        scoring.apply_outputs(
            table, make_df(spark, rows * 2, schemas.MODEL_OUTPUT), quarantine
        )
    expected_reasons = [
        (1, "missing_key"),
        (2, "bad_time"),
        (3, "bad_logits"),
        (4, "no_such_post"),
    ]
    assert values(quarantine.read(), "output_id", "reason") == expected_reasons
    assert values(table.read(), "title", "prob_fake", "last_checked") == [
        ("rates held", 0.5, at(5))
    ]


def test_load_archive_creates_table_and_quarantines_rows_with_missing_keys(
    spark, tmp_path
):
    overrides = [{"post_time": at(0.9)}, {"post_id": None}, {"post_time": None}]
    rows = [
        {**make_post("a"), **override, "load_seq": load_seq}
        for load_seq, override in enumerate(overrides)
    ]
    table = open_post_table(spark, str(tmp_path / "posts"))
    quarantine = Quarantine.of_archive_posts(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        assert (
            loading.load_archive(
                table, make_df(spark, rows, schemas.ARCHIVE_POST), quarantine
            )
            == 1
        )
    assert values(table.read(), "post_id", "post_time", "prob_fake") == [
        ("a", at(0), -1.0)
    ]
    assert values(quarantine.read(), "load_seq", "reason") == [
        (1, "missing_id"),
        (2, "missing_time"),
    ]


def test_accepted_and_quarantined_records_reconcile_with_distinct_input(
    spark, crowded_dir, tmp_path
):
    records_df = read_input(spark, crowded_dir, "post_messages")
    accepted_table = loading.message_table(spark, str(tmp_path / "accepted"))
    quarantine = Quarantine.of_records(spark, str(tmp_path / "quarantine"))
    loading.route_records(records_df, accepted_table, quarantine)
    routed_positions = values(accepted_table.read(), *POSITION_COLUMNS) + values(
        quarantine.read(), *POSITION_COLUMNS
    )
    assert sorted(routed_positions) == values(records_df.distinct(), *POSITION_COLUMNS)
    assert set(values(quarantine.read(), *records_df.columns)) < set(
        values(records_df, *records_df.columns)
    )


def test_replay_topic_is_idempotent(spark, crowded_dir, tmp_path):
    table = copy_posts_to_table(spark, crowded_dir)
    quarantine = Quarantine.of_records(spark, str(tmp_path))
    records_df = read_input(spark, crowded_dir, "post_messages")
    loading.replay_topic(table, records_df, quarantine)
    expected_posts = table.read().toArrow()
    n_rejected = quarantine.read().count()
    assert set(
        values(loading.replay_topic(table, records_df, quarantine), "outcome")
    ) == {"kept"}
    assert_tables_equal(table.read().toArrow(), expected_posts)
    assert quarantine.read().count() == n_rejected


def test_export_overwrites_previous_export(spark, tmp_path):
    target = DayTable(spark, str(tmp_path), POST, POST_KEY)
    loading.export_posts(
        make_df(spark, [make_post("old"), make_post("gone", SECONDS_PER_DAY)], POST),
        target,
    )
    loading.export_posts(
        make_df(spark, [make_post("a", text=""), make_post("b")], POST), target
    )
    assert values(target.read(), "post_id", "text") == [("a", ""), ("b", None)]


def test_export_raises_if_rows_are_lost(spark, tmp_path):
    class LossyTable(DayTable):
        def write(self, df):
            super().write(df.filter("post_id != 'b'"))

    target = LossyTable(spark, str(tmp_path), POST, POST_KEY)
    with pytest.raises(loading.ExportMismatchError, match="2025-11-01"):
        loading.export_posts(
            make_df(spark, [make_post("a"), make_post("b")], POST), target
        )


def test_republishing_overwrites_only_requested_dates(spark, tmp_path):
    reports_table = publishing.report_table(spark, str(tmp_path))
    publishing.publish_reports(
        make_df(
            spark, [make_post("p", day * SECONDS_PER_DAY) for day in range(3)], POST
        ),
        reports_table,
    )
    updated_df = make_df(
        spark,
        [
            make_post("p", day * SECONDS_PER_DAY, subreddit="business")
            for day in range(2)
        ],
        POST,
    )
    publishing.publish_reports(updated_df, reports_table, ["2025-11-02", "2025-11-03"])
    actual = values(reports_table.read(), "report_date", "name")
    assert actual == [(at(0).date(), "news"), (at(SECONDS_PER_DAY).date(), "business")]
