"""Write scores to the post table, from a classifier or from an external system's logits."""

import logging
import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    struct,
    when,
)

from newsgauge.functions import scores
from newsgauge.functions.clock import parse_utc
from newsgauge.models.scorer import Scorer, classify
from newsgauge.operators.ranking import get_latest_records, top_k_per_group
from newsgauge.schemas import POST_KEY, SCORE_COLUMNS
from newsgauge.scratch import materialize
from newsgauge.sources.files import input_file_column, get_input_files, exclude_files
from newsgauge.sources.quarantine import Quarantine
from newsgauge.sources.tables import (
    Days,
    DayTable,
    PostStore,
    in_turn,
    count_rows_per_day,
)

log = logging.getLogger(__name__)

POSTS_PER_COMMIT = 100_000_000

# How far the storage system's clock may lag behind the scorer's.
_CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)


def compute_timestamped_scores(
    posts: DataFrame, scorer: Scorer, run_time: datetime | None = None
) -> DataFrame:
    """Return the key and the three score columns for each post that the model can score."""
    last_checked = lit(_resolve_run_time(run_time))
    return classify(posts, scorer, POST_KEY).withColumn("last_checked", last_checked)


def with_scores(posts: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Replace the scores in ``posts`` with ``new_scores``; posts without a new score become pending."""
    joined_df = posts.drop(*SCORE_COLUMNS).join(new_scores, POST_KEY, "left")
    return joined_df.withColumns(scores.pending_where(scores.is_pending())).select(
        *posts.columns
    )


def get_oldest_per_day(posts: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` posts of each day in table sort order, with their rank in ``place``."""
    return top_k_per_group(posts, ["post_date"], ["post_time", "post_id"], k)


def score_pending(
    table: PostStore,
    scorer: Scorer,
    run_time: datetime | None = None,
    *,
    days: Days | None = None,
    changed_since: datetime | None = None,
    settled: set[str] | None = None,
    posts_per_commit: int = POSTS_PER_COMMIT,
) -> int:
    """Score all pending posts in ``days`` (default: all days) and return the number written.

    A large backlog is committed in batches of whole days, so an interrupted run keeps its progress.
    The write lock is held from each batch's read to its commit, so no score is written for a text
    that has since changed. Only slices with a pending post are rewritten. To reduce the scan, pass
    a time at which nothing was left pending as ``changed_since``.

    Table files are immutable, so a file with no pending posts never needs rescanning. To skip such
    files across passes, give each call the same ``settled`` set, which is updated in place.
    """
    run_time = _resolve_run_time(run_time)
    skipped_files = set() if settled is None else settled
    with table.turn:
        posts = table.read(days, changed_since)
        backlog = _find_backlog(posts, skipped_files)
        snapshot_files = get_input_files(posts)
    n_written = 0
    for batch_days in _chunks_of_days(backlog, posts_per_commit):
        with table.turn:
            posts = table.read(batch_days, changed_since)
            # The backlog count is stale if another writer has committed since it was computed.
            n_pending = (
                sum(backlog[day] for day in batch_days)
                if get_input_files(posts) <= snapshot_files
                else None
            )
            pending_df = exclude_files(posts.filter(scores.is_pending()), skipped_files)
            n_scored = table.update(
                compute_timestamped_scores(pending_df, scorer, run_time)
            ).n_rows
            if settled is not None and n_scored == n_pending:
                settled.update(get_input_files(table.read(batch_days, changed_since)))
        n_written += n_scored
    log.info("Scored %d of %d pending posts", n_written, sum(backlog.values()))
    return n_written


def run_scoring_loop(
    table: PostStore,
    scorer: Scorer,
    poll_interval_seconds: float,
    is_last_pass: Callable[[], bool],
    today: bool = False,
) -> None:
    """Run the scoring service: poll for pending posts, across all days or only today, and score them."""
    changed_since, fully_scored_files = None, set()
    while True:
        is_last = is_last_pass()
        started_at = datetime.now(UTC)
        if today:
            score_today(table, scorer)
        else:
            score_pending(
                table, scorer, changed_since=changed_since, settled=fully_scored_files
            )
        if is_last:
            return
        changed_since = started_at - _CLOCK_SKEW_TOLERANCE
        time.sleep(poll_interval_seconds)


def score_today(
    table: PostStore, scorer: Scorer, run_time: datetime | None = None
) -> int:
    """Run ``score_pending`` for the run time's UTC date, reading no other partition.

    The clock is read once, so a pass that ends after midnight still writes to the right partition.
    """
    run_time = _resolve_run_time(run_time)
    return score_pending(table, scorer, run_time, days=[run_time.date()])


def rescore(
    posts: DataFrame, scorer: Scorer, target: DayTable, run_time: datetime | None = None
) -> DataFrame:
    """Write ``posts`` with new scores to ``target`` and return label transition counts per subreddit."""
    target.create()
    target.write(
        with_scores(posts, compute_timestamped_scores(posts, scorer, run_time)),
        like=posts,
    )
    old_label = coalesce(scores.label(), lit("Unscored")).alias("old_label")
    return (
        target.read()
        .join(posts.select(*POST_KEY, old_label), POST_KEY)
        .groupBy("subreddit", "old_label", "prediction")
        .agg(
            count("*").alias("n_posts"),
            avg(scores.valid_score()).alias("avg_prob_fake"),
        )
    )


@in_turn
def apply_outputs(
    table: PostStore, outputs: DataFrame, quarantine: Quarantine
) -> DataFrame:
    """Overwrite scores with an external classifier's latest results and return the applied scores.

    Results that are invalid or match no stored post go to ``quarantine`` and are never inserted.
    """
    keyed_df = outputs.select(
        "post_date",
        parse_utc(col("post_time")).alias("post_time"),
        "post_id",
        struct("*").alias("output"),
    )
    stored_keys_df = table.read(count_rows_per_day(outputs)).select(
        *POST_KEY, lit(True).alias("is_stored")
    )
    keyed_df = keyed_df.withColumn("reason", _rejection_reason())
    joined_df = keyed_df.filter("reason IS NULL").join(stored_keys_df, POST_KEY, "left")
    joined_df = joined_df.withColumn(
        "reason", when(isnull("is_stored"), "no_such_post")
    )
    checked_df = materialize(
        keyed_df.filter("reason IS NOT NULL").unionByName(joined_df.drop("is_stored")),
        "outputs",
    )
    quarantine.add(checked_df.filter("reason IS NOT NULL").select("output.*", "reason"))

    valid_df = checked_df.filter("reason IS NULL").select(
        *POST_KEY,
        "output.output_id",
        col("output.scored_at").alias("last_checked"),
        scores.softmax_share(col("output.logits")).cast("float").alias("prob_fake"),
    )
    latest_df = get_latest_records(valid_df, POST_KEY, ["last_checked", "output_id"])
    updates_df = latest_df.withColumn("prediction", scores.label()).select(
        *POST_KEY, *SCORE_COLUMNS
    )
    log.info("Applied model outputs to %d posts", table.update(updates_df).n_rows)
    return updates_df


def _rejection_reason() -> Column:
    return (
        when(isnull("post_id") | isnull("post_date"), "missing_key")
        .when(isnull("post_time"), "bad_time")
        .when(~scores.are_finite_logits(col("output.logits")), "bad_logits")
    )


def _resolve_run_time(run_time: datetime | None) -> datetime:
    """Return ``run_time`` in UTC, defaulting to now. A naive datetime is treated as UTC."""
    if run_time is None:
        return datetime.now(UTC)
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def _find_backlog(posts: DataFrame, settled: set[str]) -> dict[str, int]:
    """Count pending ``posts`` per day, and reset ``settled`` to the input files that have none."""
    observation = Observation()
    pending_df = (
        exclude_files(posts.filter(scores.is_pending()), settled)
        .select("post_date", input_file_column().alias("file"))
        .observe(observation, collect_set("file").alias("files"))
    )
    backlog = count_rows_per_day(pending_df)
    settled.clear()
    settled.update(
        get_input_files(posts) - set(observation.get["files"] if backlog else [])
    )
    return backlog


def _chunks_of_days(
    counts_by_day: dict[str, int], chunk_size: int
) -> Iterator[list[str]]:
    chunk, n_rows = [], 0
    for day in sorted(counts_by_day):
        chunk.append(day)
        n_rows += counts_by_day[day]
        if n_rows >= chunk_size:
            yield chunk
            chunk, n_rows = [], 0
    if chunk:
        yield chunk
