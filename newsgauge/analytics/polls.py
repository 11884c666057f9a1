"""Reports on polled listings: latest posts, edit history and poll coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    min_by,
    struct,
)

from newsgauge.operators.joins import HOT_KEY_ROWS, find_hot_keys
from newsgauge.operators.listings import (
    POSTS_PER_POLL,
    newest_first,
    get_latest_per_poll,
)
from newsgauge.operators.ranking import get_latest_records, top_k_per_group
from newsgauge.operators.running import (
    RunningAggregate,
    add_range_buckets,
    bucket_integer,
    add_running_aggregates,
)

_CONTENT_COLUMNS = ["title", "selftext", "author"]


def get_latest_per_subreddit(listings: DataFrame, k: int = POSTS_PER_POLL) -> DataFrame:
    """Return the latest snapshot of the ``k`` newest posts in each polled subreddit."""
    latest_snapshots = get_latest_records(listings, ["subreddit", "id"], ["poll_seq"])
    return top_k_per_group(latest_snapshots, ["subreddit"], newest_first(), k).select(
        "subreddit", "place", "id", "title", "score", "created_utc"
    )


def build_edit_history(listings: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return one row per post version: consecutive snapshots with the same title, body and author.

    Most posts appear in few polls, so all steps share a single shuffle by id. The rare hot ids with
    at least ``hot_rows`` snapshots are bucketed to spread the same steps across many tasks.
    """
    snapshots = listings.select(
        "id",
        "poll_seq",
        "polled_at",
        "score",
        struct(*_CONTENT_COLUMNS).alias("content"),
    )
    id_counts = listings.groupBy("id").count()
    hot_ids = [
        row.id
        for row in find_hot_keys(id_counts, ["id"], col("count"), hot_rows).collect()
    ]
    is_hot = col("id").isin(hot_ids)
    history = _build_versions(snapshots.filter(~is_hot), None, None)
    if not hot_ids:
        return history
    bucketed = add_range_buckets(snapshots.filter(is_hot).distinct(), "id", "poll_seq")
    return history.unionByName(
        _build_versions(bucketed, col("range_no"), bucket_integer("version_no"))
    )


def compute_poll_coverage(
    listings: DataFrame, limit: int = POSTS_PER_POLL
) -> DataFrame:
    """Compute coverage per subreddit when each poll fetches only the ``limit`` newest posts.

    A gap poll has no overlap with the previous poll, so posts between them may have been missed.
    An idle poll returns no new posts.
    """
    latest_per_poll = get_latest_per_poll(
        listings.select("subreddit", "poll_seq", "id", "created_utc"), limit
    )
    polls = add_range_buckets(
        latest_per_poll.groupBy("subreddit", "poll_seq").agg(
            collect_list("id").alias("ids")
        ),
        "subreddit",
        "poll_seq",
    )
    polls_with_previous = add_running_aggregates(
        polls,
        ["subreddit"],
        ["poll_seq"],
        col("range_no"),
        previous=RunningAggregate(F.max, struct("poll_seq", "ids"), "before"),
    )
    poll_counts = polls_with_previous.groupBy("subreddit").agg(
        count("*").alias("n_polls"),
        count_if(~arrays_overlap("ids", "previous.ids")).alias("n_gap_polls"),
    )
    fetched_posts = polls.select("subreddit", explode("ids").alias("id"), "poll_seq")
    post_counts = (
        fetched_posts.unionByName(
            listings.select("subreddit", "id"), allowMissingColumns=True
        )
        .groupBy("subreddit", "id")
        .agg(F.min("poll_seq").alias("caught_by"))
        .groupBy("subreddit")
        .agg(
            count("*").alias("n_posts"),
            count_if(isnull("caught_by")).alias("n_missed"),
            count_distinct("caught_by").alias("n_useful_polls"),
        )
    )
    n_idle_polls = (col("n_polls") - col("n_useful_polls")).alias("n_idle_polls")
    return poll_counts.join(post_counts, "subreddit").select(
        "subreddit", "n_polls", "n_posts", "n_missed", "n_gap_polls", n_idle_polls
    )


def _build_versions(
    snapshots: DataFrame, snapshot_bucket: Column | None, version_bucket: Column | None
) -> DataFrame:
    window_args = (["id"], ["poll_seq"], snapshot_bucket)
    previous = RunningAggregate(F.max, struct("poll_seq", "content"), "before")
    deduplicated = add_running_aggregates(
        snapshots, *window_args, previous=previous
    ).filter(~col("previous.poll_seq").eqNullSafe(col("poll_seq")))
    is_new_version = ~col("previous.content").eqNullSafe(col("content"))
    versions = (
        add_running_aggregates(
            deduplicated,
            *window_args,
            version_no=RunningAggregate(F.sum, is_new_version.cast("int"))
        )
        .groupBy("id", col("version_no").cast("int").alias("version_no"), "content")
        .agg(
            min_by("polled_at", "poll_seq").alias("valid_from"),
            count("*").alias("n_sightings"),
            F.max("score").alias("max_score"),
        )
    )
    version_desc = -col("version_no")
    versions_with_next = add_running_aggregates(
        versions,
        ["id"],
        [version_desc],
        None if version_bucket is None else -version_bucket,
        following=RunningAggregate(F.min, struct("version_no", "valid_from"), "before"),
    )
    valid_to = col("following.valid_from").alias("valid_to")
    return versions_with_next.select(
        "id",
        "version_no",
        "content.*",
        "valid_from",
        valid_to,
        "n_sightings",
        "max_score",
    )
