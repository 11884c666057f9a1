"""Convert polled listings into messages for new posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, isnan, when

from newsgauge.functions.origin import author_or_placeholder
from newsgauge.operators.ranking import get_earliest_records, top_k_per_group
from newsgauge.schemas import MESSAGE

# The news subreddits watched by default, and the number of newest posts kept per poll.
WATCHED_SUBREDDITS = (
    "news",
    "worldnews",
    "politics",
    "inthenews",
    "economics",
    "business",
)
POSTS_PER_POLL = 10


def filter_watched_subreddits(
    df: DataFrame, subreddits: Sequence[str] = WATCHED_SUBREDDITS
) -> DataFrame:
    """Keep the rows whose subreddit exactly matches one of ``subreddits``."""
    return df.filter(col("subreddit").isin(list(subreddits)))


def newest_first() -> list[Column]:
    """Return the listing sort order: newest first, null or NaN times last, ties by descending id."""
    created = when(~isnan("created_utc"), col("created_utc"))
    return [created.desc_nulls_last(), desc("id")]


def get_latest_per_poll(listings: DataFrame, limit: int = POSTS_PER_POLL) -> DataFrame:
    """Return the ``limit`` newest posts of each poll, deduplicating polls that landed twice."""
    return top_k_per_group(
        listings.distinct(), ["subreddit", "poll_seq"], newest_first(), limit
    ).drop("place")


def get_first_seen_posts(listings: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each post from the first poll that listed it (among its ``limit`` newest, if given).

    Ranking within polls uses only four narrow columns, so the post text is shuffled only once.
    """
    if limit is not None:
        latest_per_poll = get_latest_per_poll(
            listings.select("subreddit", "poll_seq", "id", "created_utc"), limit
        )
        first_polls = latest_per_poll.groupBy("id").agg(
            F.min("poll_seq").alias("poll_seq")
        )
        listings = listings.join(first_polls, ["poll_seq", "id"], "left_semi")
    return get_earliest_records(listings, ["id"], ["poll_seq"])


def to_messages(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the nine message fields of each listed post, followed by ``extra_cols``."""
    renamed = listings.withColumnsRenamed({"score": "upvotes", "selftext": "text"})
    return renamed.withColumn("author", author_or_placeholder()).select(
        *MESSAGE.names, *extra_cols
    )


def get_unseen_messages(listings: DataFrame, seen: DataFrame) -> DataFrame:
    """Return one message per listed ``id`` not in ``seen``, from the first poll that listed it.

    ``poll_seq`` identifies that poll and ``n_sightings`` counts all polls that listed the post.
    """
    poll_counts = listings.groupBy("id").agg(
        count_distinct("poll_seq").alias("n_sightings")
    )
    unseen = poll_counts.join(seen.select("id").distinct(), "id", "left_anti")
    return to_messages(
        get_first_seen_posts(listings).join(unseen, "id"), "poll_seq", "n_sightings"
    )
