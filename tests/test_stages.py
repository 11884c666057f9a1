"""Tests for settings, the daily pipeline run and the CLI."""

import json
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path

import pytest

from newsgauge import cli, stages
from newsgauge.models.scorer import ModelNotFoundError
from newsgauge.schemas import FACT_CHECK, LISTING
from newsgauge.settings import Settings
from newsgauge.sources.inputs import input_path
from newsgauge.streaming.job import StreamJob
from tests.builders import (
    list_data_files,
    to_epoch_seconds,
    append_parquet_file,
    make_listing,
    make_post,
    create_posts_table,
    values,
)


@pytest.fixture
def settings_file(tmp_path, crowded_dir) -> str:
    listings = [
        {
            "poll_seq": 1,
            "id": "a",
            "subreddit": "science",
            "title": "cure",
            "created_utc": to_epoch_seconds(0.5),
        },
        {"poll_seq": 1, "id": "timeless", "subreddit": "science"},
        {
            "poll_seq": 2,
            "id": "unwatched",
            "subreddit": "news",
            "created_utc": to_epoch_seconds(0),
        },
    ]
    (tmp_path / "listings").mkdir()
    (tmp_path / "listings" / "poll.json").write_text(
        "\n".join(map(json.dumps, listings))
    )
    config = {
        name: str(tmp_path / name) for name in ("listings", "topic", "posts", "state")
    }
    config.update(
        model=input_path(crowded_dir, "model_tokens"),
        listings_format="json",
        subreddits=["science"],
        retry_delay_seconds=0,
    )
    return write_settings(tmp_path, config)


def write_settings(directory: Path, config: dict) -> str:
    path = directory / "settings.toml"
    path.write_text(
        "\n".join(f"{name} = {json.dumps(value)}" for name, value in config.items())
    )
    return str(path)


def test_daily_run_processes_json_polls_end_to_end_and_is_idempotent(
    spark, settings_file, tmp_path
):
    cli.main(["daily", settings_file])
    posts = Settings.from_file(settings_file).open_posts(spark).read()
    assert values(posts.filter("prob_fake >= 0"), "post_id", "author") == [
        ("a", "None")
    ]
    quarantine = spark.read.parquet(str(tmp_path / "state/ingest/quarantine"))
    assert values(quarantine, "reason") == ["bad_time"]

    files_before_rerun = list_data_files(tmp_path)
    for command in (["daily"], ["collect"], ["classify"], ["score", "--today"]):
        cli.main([*command, settings_file])
    assert list_data_files(tmp_path) == files_before_rerun

    cli.main(
        ["publish", settings_file, str(tmp_path / "reports"), "--days", "2025-11-01"]
    )
    assert values(
        spark.read.parquet(str(tmp_path / "reports")), "name", "n_scored"
    ) == [("science", 1)]


def test_collector_output_is_independent_of_input_file_layout(spark, tmp_path):
    first_poll = [make_listing(1, f"p{n:02}", n, score=1) for n in range(14)]
    for rows in ([make_listing(2, "p13", 13, score=2)], first_poll[:7], first_poll[7:]):
        append_parquet_file(tmp_path / "polls", rows, LISTING)
    paths = {
        name: str(tmp_path / name) for name in ("topic", "posts", "state", "model")
    }
    settings = Settings(listings=str(tmp_path / "polls"), files_per_batch=1, **paths)
    stages.collect(spark, settings)
    messages = [
        json.loads(value)
        for value in values(settings.open_topic().read(spark), "value")
    ]
    assert [(message["id"], message["upvotes"]) for message in messages] == [
        (f"p{n:02}", 1) for n in range(4, 14)
    ]


@pytest.mark.parametrize(
    ("name", "feed", "table"),
    [("domain-alerts", "posts", "alerts"), ("answers", "model_outputs", "answers")],
)
def test_feed_monitors_require_feed_option_and_write_output(
    spark, crowded_dir, tmp_path, name, feed, table
):
    config = {
        key: str(tmp_path / key) for key in ("listings", "posts", "state", "model")
    }
    config["topic"] = input_path(crowded_dir, "post_messages")
    settings_file = write_settings(tmp_path, config)
    with pytest.raises(ValueError, match="feed"):
        cli.main(["monitor", settings_file, name])
    cli.main(["monitor", settings_file, name, "--feed", input_path(crowded_dir, feed)])
    assert not spark.read.parquet(str(tmp_path / "state" / name / table)).isEmpty()


def test_commands_persist_fitted_models_and_results(spark, tmp_path):
    link_posts = [
        make_post(post_id, prob_fake=p, url="http://a.example")
        for post_id, p in (("a", 0.9), ("b", 0.1))
    ]
    create_posts_table(spark, tmp_path / "posts", link_posts)
    verdicts = [
        {"post_id": "a", "verdict": "Fake"},
        {"post_id": "b", "verdict": "True"},
    ]
    append_parquet_file(tmp_path / "verdicts", verdicts, FACT_CHECK)
    config = {
        name: str(tmp_path / name)
        for name in ("listings", "topic", "posts", "state", "model")
    }
    settings_file = write_settings(tmp_path, config)
    for command in ("calibrate", "learn-trust"):
        cli.main(
            [
                command,
                settings_file,
                str(tmp_path / "verdicts"),
                str(tmp_path / command),
            ]
        )
        assert list_data_files(tmp_path / command / "model")
    cli.main(["topics", settings_file, str(tmp_path / "topics")])
    for output_dir in ("calibrate/posts", "learn-trust/posts", "topics"):
        assert values(spark.read.parquet(str(tmp_path / output_dir)), "post_id") == [
            "a",
            "b",
        ]


def test_maintenance_commands_run_on_configured_tables(spark, crowded_dir, tmp_path):
    config = {
        "listings": input_path(crowded_dir, "listings"),
        "topic": input_path(crowded_dir, "post_messages"),
        "model": input_path(crowded_dir, "model_tokens"),
        "posts": str(tmp_path / "posts"),
        "state": str(tmp_path / "state"),
    }
    settings_file = write_settings(tmp_path, config)
    for command, *args in [
        ["load-archive", input_path(crowded_dir, "archive_posts")],
        ["backfill"],
        ["replay"],
        ["refresh"],
        ["apply-outputs", input_path(crowded_dir, "model_outputs")],
        ["repair"],
        ["export", str(tmp_path / "export")],
        ["monitor", "source-credibility", "--output", str(tmp_path / "tagged")],
    ]:
        cli.main([command, settings_file, *args])
    exported_posts, stored_posts = (
        spark.read.parquet(str(tmp_path / name)) for name in ("export", "posts")
    )
    assert values(exported_posts, "post_id", "prediction") == values(
        stored_posts, "post_id", "prediction"
    )
    assert set(values(exported_posts, "prediction")) == {"Fake", "True", None}
    tagged_posts = spark.read.parquet(str(tmp_path / "tagged"))
    assert all(
        0 < credibility < 1 for credibility in values(tagged_posts, "credibility")
    )


def test_rescore_writes_trained_model_scores_to_new_table(spark, tmp_path):
    posts = create_posts_table(
        spark, tmp_path / "posts", [make_post("a", title="shock cure"), make_post("b")]
    )
    verdicts = [
        {"post_id": "a", "verdict": "Fake"},
        {"post_id": "b", "verdict": "True"},
    ]
    append_parquet_file(tmp_path / "verdicts", verdicts, FACT_CHECK)
    config = {
        name: str(tmp_path / name)
        for name in ("listings", "topic", "posts", "state", "model")
    }
    settings_file = write_settings(tmp_path, {**config, "model_kind": "trained"})
    cli.main(["train", settings_file, str(tmp_path / "verdicts"), config["model"]])
    cli.main(["rescore", settings_file, str(tmp_path / "rescored")])
    scores = dict(
        values(spark.read.parquet(str(tmp_path / "rescored")), "post_id", "prob_fake")
    )
    assert scores["a"] > 0.5 > scores["b"]
    assert values(posts.read(), "prob_fake") == [-1.0, -1.0]


@pytest.mark.parametrize(
    ("failures", "attempts", "outcome"),
    [
        ([2, 3, 3], [3, 4, 4], nullcontext()),
        ([3, 0, 0], [3, 0, 0], pytest.raises(OSError, match="collect")),
        ([0, 4, 0], [1, 4, 0], pytest.raises(OSError, match="ingest")),
    ],
)
def test_daily_run_retries_stages_and_stops_when_retries_are_exhausted(
    settings_file, monkeypatch, failures, attempts, outcome
):
    stage_names = ["collect", "ingest", "score"]
    calls = []

    def make_flaky_stage(name, n_failures):
        def stage(spark, settings):
            calls.append(name)
            if calls.count(name) <= n_failures:
                raise OSError(name)

        return stage

    for name, n_failures in zip(stage_names, failures):
        monkeypatch.setattr(stages, name, make_flaky_stage(name, n_failures))
    with outcome:
        stages.run_daily(None, Settings.from_file(settings_file))
    assert calls == [
        name for name, count in zip(stage_names, attempts) for _ in range(count)
    ]


def test_stage_raises_before_writing_when_model_is_missing(
    spark, settings_file, tmp_path
):
    settings = replace(
        Settings.from_file(settings_file), model=str(tmp_path / "missing")
    )
    for stage in (stages.classify, stages.score):
        with pytest.raises(ModelNotFoundError):
            stage(spark, settings)
    assert not (tmp_path / "posts").exists()


def test_classifier_stream_triggers_every_twenty_seconds(
    spark, settings_file, monkeypatch
):
    intervals = []
    monkeypatch.setattr(
        StreamJob, "run", lambda job, stream, every: intervals.append(every)
    )
    stages.classify(spark, Settings.from_file(settings_file), follow=True)
    assert intervals == ["20 seconds"]


def test_example_settings_file_loads():
    settings = Settings.from_file(
        str(Path(__file__).parents[1] / "settings.example.toml")
    )
    assert settings.open_topic().name == "posts"


def test_queries_can_be_listed_and_run(spark, crowded_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "reliability_by_subreddit" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "reliability_by_subreddit",
            crowded_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "news" in values(spark.read.parquet(str(tmp_path / "out")), "subreddit")
