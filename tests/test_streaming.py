"""Streaming results match batch results regardless of batch boundaries, restarts and write failures."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat, lit, sha2, timestamp_seconds

from newsgauge.jobs.scoring import score_pending
from newsgauge.operators.messages import parse_records
from newsgauge.operators.rows import create_empty_df
from newsgauge.plans import (
    collecting_sql,
    ingesting_sql,
    monitors_sql,
    scoring,
    scoring_sql,
)
from newsgauge.plans.common import copy_posts_to_table
from newsgauge.schemas import (
    LISTING,
    MESSAGE,
    MODEL_OUTPUT,
    POSITION_COLUMNS,
    POST,
    RECORD,
)
from newsgauge.sources.files import stream_files
from newsgauge.sources.inputs import TABLES, input_path, read_input
from newsgauge.sources.tables import open_post_table
from newsgauge.sources.topics import FolderTopic
from newsgauge.streaming.answers import AnswerMatcher, union_event_streams
from newsgauge.streaming.bursts import AuthorBursts
from newsgauge.streaming.collector import Collector
from newsgauge.streaming.domains import (
    CredibilityTagger,
    DomainAlerts,
    StoryCorroboration,
)
from newsgauge.streaming.first_sightings import FirstSightings, HourlyReliability
from newsgauge.streaming.ingest import Ingest, ScoringIngest
from newsgauge.streaming.recovery import (
    AuditedIngest,
    RecoveryDrillError,
    run_recovery_drill,
)
from newsgauge.streaming.topic_health import LateMessages, PartitionProgress
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    list_data_files,
    to_epoch_seconds,
    make_df,
    append_parquet_file,
    make_listing,
    make_post,
    make_raw_record,
    make_record,
    create_posts_table,
    values,
)
from tests.expected import assert_matches_sql
from tests.work import measured_work


@dataclass
class IncrementalJobRunner:
    """Writes input in batches and starts a new job in the same directory for each batch."""

    spark: object
    root: object

    @property
    def folder(self) -> str:
        return str(self.root / "job")

    def stream(self, rows: list[dict], schema=RECORD, name: str = "inbox"):
        append_parquet_file(self.root / name, rows, schema)
        return stream_files(self.spark, str(self.root / name), schema)

    def feed(
        self, make_job: Callable, batches: list, schema=RECORD, prepare=lambda s: s
    ):
        """Run one job per batch. The second batch fails between write and commit, so it runs twice."""
        for batch_index, rows in enumerate(batches):
            stream = prepare(self.stream(rows, schema))
            if batch_index == 1:
                run_with_crash_before_commit(make_job(self.spark, self.folder), stream)
            job = make_job(self.spark, self.folder)
            job.run(stream)
        return job


def run_with_crash_before_commit(job, stream) -> None:
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise OSError("crashed before the commit")

    job.write_batch = write_and_crash
    with pytest.raises(StreamingQueryException, match="crashed before the commit"):
        job.run(stream)


@pytest.fixture
def feeder(spark, tmp_path, monkeypatch) -> IncrementalJobRunner:
    # Lower the limits so that three small batches are enough to trigger appends and slice splits.
    monkeypatch.setattr("newsgauge.sources.tables.MIN_BYTES_PER_FILE", 1)
    monkeypatch.setattr("newsgauge.sources.tables.MAX_SLICE_BYTES", 4000)
    return IncrementalJobRunner(spark, tmp_path)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, name)).to_pylist()


def split_into_unordered_batches(rows: list[dict]) -> list[list[dict]]:
    return [rows[start::3] for start in range(3)]


def split_into_ordered_batches(column: str, rows: list[dict]) -> list[list[dict]]:
    """Split rows into three batches ordered by `column`, repeating the first batch in the other two."""
    distinct_values = sorted({row[column] for row in rows})
    lower = distinct_values[len(distinct_values) // 3]
    upper = distinct_values[2 * len(distinct_values) // 3]
    early = [row for row in rows if row[column] <= lower]
    middle = [row for row in rows if lower < row[column] <= upper]
    late = [row for row in rows if upper < row[column]]
    return [early, middle + early, late + early]


@pytest.mark.parametrize(
    ("make_job", "source", "table", "sql"),
    [
        (FirstSightings, "post_messages", "sightings", monitors_sql.FIRST_SIGHTINGS),
        (
            PartitionProgress,
            "post_messages",
            "progress",
            monitors_sql.PARTITION_PROGRESS,
        ),
        (LateMessages, "post_messages", "late", monitors_sql.LATE_MESSAGES),
        (AuthorBursts, "post_messages", "bursts", monitors_sql.AUTHOR_BURSTS),
        (
            StoryCorroboration,
            "post_messages",
            "stories",
            monitors_sql.CORROBORATED_STORIES,
        ),
        (DomainAlerts, "posts", "alerts", monitors_sql.DOMAIN_ALERTS),
    ],
    ids=["first sightings", "progress", "late", "bursts", "corroboration", "alerts"],
)
def test_monitor_over_unordered_batches(
    spark, feeder, crowded_dir, make_job, source, table, sql
):
    job = feeder.feed(
        make_job,
        split_into_unordered_batches(read_input_rows(crowded_dir, source)),
        TABLES[source],
    )
    assert_matches_sql(job.result(), sql, crowded_dir)
    parquet_df = spark.read.parquet(f"{feeder.folder}/{table}").to(job.result().schema)
    assert_matches_sql(parquet_df, sql, crowded_dir)


@pytest.mark.parametrize(
    "make_job", [FirstSightings, LateMessages, AuthorBursts, StoryCorroboration]
)
def test_small_batch_does_not_scan_full_history(spark, feeder, monkeypatch, make_job):
    def make_message(n: int) -> dict:
        fields = {
            "author": f"a{n // 4}",
            "title": f"story {n // 2}",
            "url": f"http://d{n % 2}.example",
        }
        return make_record(
            n, f"p{n:05}", 200 * n - 7200 * (n % 4 == 3), sent=200 * n, **fields
        )

    monkeypatch.setattr("newsgauge.sources.tables.MAX_SLICE_BYTES", 16_000)
    job = make_job(spark, feeder.folder)
    job.run(feeder.stream([make_message(n) for n in range(4000)]))
    with measured_work(spark, feeder.root) as metrics:
        job.run(feeder.stream([make_message(n) for n in range(4000, 4004)]))
    assert 0 < metrics.rows_read < 1500


def test_hourly_reliability_over_unordered_batches(feeder, crowded_dir, word_model):
    batches = split_into_unordered_batches(
        read_input_rows(crowded_dir, "post_messages")
    )
    job = feeder.feed(lambda *args: HourlyReliability(*args, word_model), batches)
    assert_matches_sql(job.result(), monitors_sql.HOURLY_RELIABILITY, crowded_dir)


def test_credibility_tags_over_unordered_batches(spark, feeder, crowded_dir):
    history_df = read_input(spark, crowded_dir, "posts")
    batches = split_into_unordered_batches(
        read_input_rows(crowded_dir, "post_messages")
    )
    job = feeder.feed(lambda *args: CredibilityTagger(*args, history_df), batches)
    assert_matches_sql(job.result(), monitors_sql.TAGGED_LINKS, crowded_dir)


def test_late_messages_over_batches_in_offset_order(feeder, crowded_dir):
    job = feeder.feed(
        LateMessages,
        split_into_ordered_batches(
            "msg_offset", read_input_rows(crowded_dir, "post_messages")
        ),
    )
    assert_matches_sql(job.result(), monitors_sql.LATE_MESSAGES, crowded_dir)


def test_model_outputs_match_messages_regardless_of_arrival_order(feeder, crowded_dir):
    output_batches = iter(
        split_into_unordered_batches(read_input_rows(crowded_dir, "model_outputs"))
    )

    def union_with_next_outputs(records_df):
        return union_event_streams(
            records_df, feeder.stream(next(output_batches), MODEL_OUTPUT, "outputs")
        )

    batches = split_into_unordered_batches(
        read_input_rows(crowded_dir, "post_messages")
    )
    job = feeder.feed(AnswerMatcher, batches, prepare=union_with_next_outputs)
    assert_matches_sql(job.result(), monitors_sql.MESSAGES_WITH_OUTPUTS, crowded_dir)


def test_model_output_after_midnight_matches_previous_day_message(spark, feeder):
    job = AnswerMatcher(spark, feeder.folder)
    model_output = {
        "output_id": 1,
        "post_id": "a",
        "scored_at": at(SECONDS_PER_DAY + 1),
    }
    for records, outputs in [
        ([make_record(1, sent=SECONDS_PER_DAY - 1)], []),
        ([], [model_output]),
    ]:
        job.run(
            union_event_streams(
                feeder.stream(records), feeder.stream(outputs, MODEL_OUTPUT, "outputs")
            )
        )
    assert values(job.result(), "msg_offset", "output_id", "wait_millis") == [
        (1, 1, 2000)
    ]


def test_late_post_merges_two_bursts(feeder):
    def make_bot_records(*seconds):
        return [
            make_record(second, f"p{second}", second, author="bot")
            for second in seconds
        ]

    job = feeder.feed(
        AuthorBursts,
        [make_bot_records(0, 1, 2, 3602, 3603, 3604), make_bot_records(1802)],
    )
    assert values(job.result(), "burst_start", "burst_end", "n_posts") == [
        (at(0), at(3604), 7)
    ]


def test_out_of_order_message_moves_story_to_earlier_date(feeder):
    def make_link_record(offset, domain, sent):
        return make_record(
            offset, domain, sent=sent, title="Rates held", url=f"http://{domain}"
        )

    job = feeder.feed(
        StoryCorroboration,
        [
            [
                make_link_record(1, "b", SECONDS_PER_DAY),
                make_link_record(2, "c", SECONDS_PER_DAY),
            ],
            [make_link_record(3, "c", 0)],
        ],
    )
    assert values(job.result(), "first_domain", "second_domain", "n_domains") == [
        ("c", "b", 2)
    ]


@pytest.fixture
def three_buckets(spark, monkeypatch):
    """Use one state bucket per partition, shared by several keys and split across Arrow batches."""
    monkeypatch.setattr("newsgauge.streaming.job.BUCKETS_PER_PARTITION", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def count_state_updates(job, stream) -> int:
    """Run one batch and count the rows its last stateful operator updates. Each costs one Python call."""
    query = job.start(stream)
    query.awaitTermination()
    return query.recentProgress[0].stateOperators[0].numRowsUpdated


def make_headline_records(domain: str, n_stories: int, sent: int) -> list[dict]:
    fields = {"sent": sent, "partition": sent, "url": f"http://{domain}"}
    return [
        make_record(n, f"{domain}{n}", title=f"story {n}", **fields)
        for n in range(n_stories)
    ]


def test_story_state_is_bucketed_and_only_affected_buckets_are_updated(spark, feeder):
    job = StoryCorroboration(spark, feeder.folder)
    assert (
        count_state_updates(
            job, feeder.stream(make_headline_records("a", 4000, sent=0))
        )
        < 1000
    )
    assert (
        count_state_updates(job, feeder.stream(make_headline_records("b", 1, sent=1)))
        == 1
    )
    assert values(job.result(), "story", "first_domain", "second_domain") == [
        ("story 0", "a", "b")
    ]


def test_pending_stories_survive_restart_with_more_shuffle_partitions(
    spark, feeder, request
):
    conf_key = "spark.sql.shuffle.partitions"
    request.addfinalizer(partial(spark.conf.set, conf_key, spark.conf.get(conf_key)))
    StoryCorroboration(spark, feeder.folder).run(
        feeder.stream(make_headline_records("a", 20, sent=0))
    )
    spark.conf.set(conf_key, 7)
    job = StoryCorroboration(spark, feeder.folder)
    job.run(feeder.stream(make_headline_records("b", 20, sent=1)))
    assert values(job.result(), "first_domain", "second_domain") == [("a", "b")] * 20


def test_stories_in_same_bucket_stay_isolated_with_invalid_and_duplicate_messages(
    feeder, three_buckets
):
    # The malformed records are synthetic.
    invalid_records = [
        make_raw_record(100, None),
        make_raw_record(101, b'{"id": '),
        make_record(102, None, title="story 9", url="http://x"),
        make_record(103, title="story 9", url=None),
        make_record(104, title="story 9", url="http://x", is_self=True),
        *[
            make_record(105 + n, title=title, url=f"http://x{n}")
            for n, title in enumerate([None, "", "?!"])
        ],
    ]
    pending_records = make_headline_records("b", 12, sent=2)
    batches = [
        pending_records * 2 + invalid_records,
        make_headline_records("c", 4, sent=3) + invalid_records,
        [],
        make_headline_records("a", 2, sent=1),
    ]
    job = feeder.feed(StoryCorroboration, batches)
    assert values(
        job.result(), "story", "first_domain", "second_domain", "n_domains"
    ) == [
        ("story 0", "a", "b", 3),
        ("story 1", "a", "b", 3),
        ("story 2", "b", "c", 2),
        ("story 3", "b", "c", 2),
    ]


def make_author_records(author: str | None, *seconds: int) -> list[dict]:
    return [
        make_record(second, f"p{second}", second, author=author) for second in seconds
    ]


def test_author_state_is_bucketed_and_only_affected_buckets_are_updated(spark, feeder):
    job = AuthorBursts(spark, feeder.folder)
    records = [
        record
        for n in range(4000)
        for record in make_author_records(f"a{n}", 2 * n, 2 * n + 1)
    ]
    assert count_state_updates(job, feeder.stream(records)) < 1000
    assert (
        count_state_updates(job, feeder.stream(make_author_records("a3999", 8000))) == 1
    )
    assert values(job.result(), "author", "n_posts") == [("a3999", 3)]


def test_authors_in_same_bucket_stay_isolated_with_invalid_and_duplicate_messages(
    feeder, three_buckets
):
    authors = ["", "Ann", "ann", "none", "é"]
    early_records, late_records = (
        [
            record
            for author in [*authors, None, "None"]
            for record in make_author_records(author, *seconds)
        ]
        for seconds in [(0, 3600, 5401), (0, 1800)]
    )
    # The malformed records are synthetic.
    invalid_records = [
        make_raw_record(7000, None),
        make_raw_record(7001, b"[]"),
        make_record(7002, None, 5, author="ann"),
    ]
    job = feeder.feed(
        AuthorBursts, [early_records * 2 + invalid_records, late_records, []]
    )
    actual = values(job.result(), "author", "burst_start", "burst_end", "n_posts")
    assert actual == [(author, at(0), at(3600), 3) for author in authors]


def test_later_posts_retract_alert(spark, feeder):
    job = DomainAlerts(spark, feeder.folder)
    for score, n_alerts in [(0.9, 6), (0.1, 0)]:
        link_posts = [
            make_post(f"p{n}-{score}", n, url="http://a.example", prob_fake=score)
            for n in range(3)
        ]
        job.run(feeder.stream(link_posts, POST))
        assert job.result().count() == n_alerts


def test_collector_publishes_each_id_once_across_restarts(
    spark, feeder, crowded_dir, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    batches = split_into_ordered_batches(
        "poll_seq", read_input_rows(crowded_dir, "listings")
    )
    feeder.feed(lambda *args: Collector(*args, topic), batches, LISTING)
    records_df = topic.read(spark)
    published_df = parse_records(records_df).select(*MESSAGE.names)
    assert_matches_sql(published_df, collecting_sql.COLLECTED_MESSAGES, crowded_dir)
    assert records_df.select(*POSITION_COLUMNS).distinct().count() == records_df.count()


def test_collector_with_fresh_state_appends_to_existing_topic(spark, feeder, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    listings_df = feeder.stream([make_listing(1, "a")], LISTING)
    for state_dir in ("first", "second"):
        Collector(spark, str(tmp_path / state_dir), topic).run(listings_df)
    assert topic.read(spark).select(*POSITION_COLUMNS).distinct().count() == 2


@pytest.mark.parametrize(
    ("limit", "expected"), [(2, ["b", "c"]), (None, ["a", "b", "c"])]
)
def test_collector_applies_subreddit_filter_and_limit(
    spark, feeder, tmp_path, limit, expected
):
    topic = FolderTopic(str(tmp_path / "topic"))
    listings = [make_listing(1, post_id, subreddit="science") for post_id in "abc"] + [
        make_listing(2, "unwatched")
    ]
    Collector(spark, feeder.folder, topic, ["science"], limit).run(
        feeder.stream(listings, LISTING)
    )
    assert (
        sorted(json.loads(value)["id"] for value in values(topic.read(spark), "value"))
        == expected
    )


def test_ingest_over_unordered_batches(spark, feeder, crowded_dir):
    table = copy_posts_to_table(spark, crowded_dir)
    batches = split_into_unordered_batches(
        read_input_rows(crowded_dir, "post_messages")
    )
    job = feeder.feed(lambda *args: Ingest(*args, table), batches)
    assert_matches_sql(
        table.read().select(*POST.names), ingesting_sql.POSTS_AFTER_INGEST, crowded_dir
    )
    batch_counts_df = (
        job.counts.read().groupBy("batch_id").sum("n_records").toDF("batch_id", "n")
    )
    assert values(batch_counts_df, "batch_id", "n") == list(
        enumerate(map(len, batches))
    )


def test_scoring_ingest_over_unordered_batches(
    spark, feeder, crowded_dir, word_model, tmp_path
):
    table = open_post_table(spark, str(tmp_path / "posts"))
    batches = split_into_unordered_batches(
        read_input_rows(crowded_dir, "post_messages")
    )
    feeder.feed(lambda *args: ScoringIngest(*args, table, word_model), batches)
    scored_df = table.read().select(*table.key, "subreddit", "prob_fake", "prediction")
    assert_matches_sql(scored_df, scoring_sql.SCORED_MESSAGES, crowded_dir)


def test_audited_ingest_counts_each_message_once(spark, feeder, crowded_dir, tmp_path):
    table = open_post_table(spark, str(tmp_path / "posts"))
    batches = split_into_unordered_batches(
        read_input_rows(crowded_dir, "post_messages")
    )
    job = feeder.feed(lambda *args: AuditedIngest(*args, table), batches)
    assert_matches_sql(job.balance(), ingesting_sql.INGEST_COUNTS, crowded_dir)


def test_ingest_can_keep_scores_of_unchanged_posts(spark, feeder, tmp_path):
    table = create_posts_table(
        spark,
        tmp_path / "posts",
        [make_post(post_id, prob_fake=0.5) for post_id in "ab"],
    )
    resent_records = [
        make_record(1, "a", title="rates held", upvotes=7),
        make_record(2, "b", title="rates cut"),
    ]
    Ingest(spark, feeder.folder, table, keep_scores=True).run(
        feeder.stream(resent_records)
    )
    assert values(table.read(), "post_id", "upvotes", "prob_fake") == [
        ("a", 7, 0.5),
        ("b", None, -1.0),
    ]


def test_scoring_ingest_can_keep_scores_of_unchanged_posts(
    spark, feeder, word_model, tmp_path
):
    table = create_posts_table(
        spark,
        tmp_path / "posts",
        [make_post(post_id, prob_fake=1.0) for post_id in "ab"],
    )
    resent_records = [
        make_record(1, "a", title="rates held", upvotes=7),
        make_record(2, "b", title=""),
    ]
    ScoringIngest(spark, feeder.folder, table, word_model, keep_scores=True).run(
        feeder.stream(resent_records)
    )
    assert values(table.read(), "post_id", "upvotes", "prob_fake") == [
        ("a", 7, 1.0),
        ("b", None, 0.5),
    ]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 100], ids=["at once", "in groups"]
)
def test_ingest_looks_up_keys_once(spark, tmp_path, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr("newsgauge.sources.tables.MIN_BYTES_PER_FILE", 1)
    monkeypatch.setattr(
        "newsgauge.operators.joins.MAX_BROADCAST_BYTES", max_broadcast_bytes
    )
    table = create_posts_table(
        spark,
        tmp_path / "posts",
        [make_post(f"p{n}", n % 2 * SECONDS_PER_DAY) for n in range(2000)],
    )
    second_day_files = list_data_files(f"{table.path}/post_date=2025-11-02")
    runner = IncrementalJobRunner(spark, tmp_path)
    stream = runner.stream(
        [
            make_record(1, "p0", title="edited"),
            make_record(2, "z", SECONDS_PER_DAY, title="new"),
        ]
    )
    with measured_work(spark, tmp_path) as metrics:
        Ingest(spark, runner.folder, table).run(stream)
    # Both date partitions are scanned for the keys, and the first is rewritten.
    assert metrics.rows_read < 2000 + 1000 + 100
    assert second_day_files < list_data_files(table.path)
    changed_df = table.read().filter("title != 'rates held'")
    assert values(changed_df, "post_id", "title") == [("p0", "edited"), ("z", "new")]
    assert table.read().count() == 2001


def test_ingest_replaces_duplicates_and_rows_missing_metadata_and_skips_stale_messages(
    spark, feeder, tmp_path
):
    def make_ingested_post(post_id: str, offset: int) -> dict:
        return make_post(
            post_id, msg_time=at(offset), msg_partition=0, msg_offset=offset
        )

    rows = [
        make_post("a"),
        make_post("a"),
        make_post("b", msg_offset=9),
        make_ingested_post("c", 0),
        make_ingested_post("c", 3),
    ]
    table = create_posts_table(
        spark,
        tmp_path / "posts",
        [*rows, make_ingested_post("d", 3), make_post("e", SECONDS_PER_DAY)],
    )
    sent = [
        make_record(1 + n, post_id) for n, post_id in enumerate([*"abcd", None])
    ] + [make_record(6, "f", SECONDS_PER_DAY)]
    feeder.feed(lambda *args: Ingest(*args, table), [[], sent * 2])
    unchanged_rows = [(post_id, "rates held") for post_id in "cce"]
    assert values(table.read(), "post_id", "title") == sorted(
        unchanged_rows + [(post_id, None) for post_id in "abdf"]
    )


def test_upserting_and_scoring_a_post_rewrites_one_slice_of_large_partition(
    spark, word_model, tmp_path
):
    n_posts = 80_000
    table = open_post_table(spark, str(tmp_path / "posts"))
    posts_df = spark.range(n_posts).select(
        lit(at(0).date()).alias("post_date"),
        timestamp_seconds(col("id") + int(to_epoch_seconds(0))).alias("post_time"),
        col("id").cast("string").alias("post_id"),
        concat(*[sha2(concat("id", lit(f"-{n}")), 512) for n in range(8)]).alias(
            "text"
        ),
        lit(0.5).cast("float").alias("prob_fake"),
    )
    table.write(
        create_empty_df(spark, table.schema).unionByName(
            posts_df, allowMissingColumns=True
        )
    )
    files_before = list_data_files(table.path)
    runner = IncrementalJobRunner(spark, tmp_path)

    with measured_work(spark, tmp_path, broadcast_by_estimate=False) as metrics:
        resent_df = runner.stream([make_record(1, "50000", 50_000)])
        Ingest(spark, runner.folder, table, keep_scores=True).run(resent_df)
        assert score_pending(table, word_model) == 1
    assert len({path.parent for path in files_before}) >= 4
    assert (
        len({path.parent for path in files_before ^ list_data_files(table.path)}) == 1
    )
    assert metrics.rows_shuffled < n_posts / 2
    assert table.read().count() == n_posts


@pytest.mark.parametrize("folder", ["crowded_dir", "sample_dir"])
def test_interleaved_ingest_and_scoring_lose_no_updates(request, spark, folder, caplog):
    data_dir = request.getfixturevalue(folder)
    with caplog.at_level(logging.INFO, "newsgauge"):
        posts_df = scoring.ingest_while_scoring(spark, data_dir)
    assert_matches_sql(
        posts_df.drop("last_checked"),
        scoring_sql.POSTS_AFTER_INGEST_AND_SCORING,
        data_dir,
    )
    log_initials = "".join(message[0] for message in caplog.messages)
    assert (
        log_initials.count("I") >= 2
        and "SI" in log_initials
        and log_initials.endswith("S")
    )


def test_recovery_drill_raises_if_no_write_fails(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("newsgauge.streaming.recovery._UnavailableLog.write")
    with pytest.raises(RecoveryDrillError):
        run_recovery_drill(
            spark,
            make_df(spark, [make_record(1), make_record(2)], RECORD),
            str(tmp_path),
        )


def test_scoring_ingest_logs_scored_count_per_batch(
    spark, feeder, word_model, tmp_path, caplog
):
    job = ScoringIngest(
        spark,
        feeder.folder,
        open_post_table(spark, str(tmp_path / "posts")),
        word_model,
    )
    with caplog.at_level(logging.INFO, "newsgauge"):
        job.run(feeder.stream([make_record(1, "a")]))
        job.run(
            feeder.stream(
                [make_record(1, "a"), make_record(2, "b"), make_record(3, "c")]
            )
        )
    assert caplog.messages[::2] == [
        "Ingest batch 0 scored 1 posts",
        "Ingest batch 1 scored 2 posts",
    ]


def test_score_message_stream_sets_last_checked_on_every_post(spark, sample_dir):
    scored_df = scoring.score_message_stream(spark, sample_dir)
    assert scored_df.filter("last_checked IS NULL").isEmpty()
    assert_matches_sql(
        scored_df.drop("last_checked"), scoring_sql.SCORED_MESSAGES, sample_dir
    )


def test_ingest_skips_empty_batches_and_logs_non_empty_batches(
    spark, feeder, tmp_path, caplog
):
    job = Ingest(spark, feeder.folder, open_post_table(spark, str(tmp_path / "posts")))
    with caplog.at_level(logging.INFO, "newsgauge"):
        job.run(feeder.stream([]))
        assert (tmp_path / "posts").is_dir()
        assert not list_data_files(tmp_path / "posts") | list_data_files(feeder.folder)
        job.run(feeder.stream([make_raw_record(1, None)]))
    assert caplog.messages == ["Ingest batch 1 held 1 records, 1 rejected"]
    assert values(job.quarantine.read(), "reason") == ["malformed"]
    assert not list_data_files(tmp_path / "posts")
