"""Cross-verification: story corroboration, propagation, clustering and near-duplicate matching."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    some,
    struct,
    unix_seconds,
    when,
)

from newsgauge.functions.clock import DAY
from newsgauge.functions.origin import normalized_url, domain, has_web_url
from newsgauge.functions.scores import FAKE, TRUE, is_fake, is_true, valid_score
from newsgauge.functions.text import story
from newsgauge.models.verdicts import with_verdict
from newsgauge.operators.components import connected_components
from newsgauge.operators.joins import skew_aware_left_join
from newsgauge.operators.rows import with_non_null_columns, enable_shuffle_reuse
from newsgauge.operators.running import (
    RunningAggregate,
    build_cumulative_histogram,
    bucket_integer,
    median,
    add_running_aggregates,
)
from newsgauge.operators.similarity import find_nearest_targets, find_similar_pairs
from newsgauge.schemas import POST_KEY
from newsgauge.scratch import materialize


def cross_verify(posts: DataFrame, min_domains: int = 2) -> DataFrame:
    """Summarize each story and flag it as corroborated if at least ``min_domains`` domains cover it."""
    return (
        with_non_null_columns(posts, story=story())
        .withColumn("domain", domain())
        .groupBy("story")
        .agg(
            count("*").alias("n_posts"),
            count_distinct("domain").alias("n_domains"),
            count_distinct("subreddit").alias("n_subreddits"),
            F.min("post_time").alias("first_time"),
            F.max("post_time").alias("last_time"),
            F.min(valid_score()).alias("min_prob_fake"),
            F.max(valid_score()).alias("max_prob_fake"),
        )
        .withColumn("corroborated", col("n_domains") >= min_domains)
    )


def with_story_domains(df: DataFrame) -> DataFrame:
    """Add ``n_story_domains``, the number of distinct ``domain`` values per ``story``."""
    domain_counts = (
        df.filter("story IS NOT NULL")
        .groupBy("story")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("domain").alias("n_story_domains"),
        )
    )
    # Most stories have a single row, so derive their count from that row instead of a lookup.
    singleton_count = (isnotnull("story") & isnotnull("domain")).cast("long")
    return (
        skew_aware_left_join(
            df, domain_counts.filter("n_rows > 1"), ["story"], "n_rows"
        )
        .withColumn("n_story_domains", coalesce("n_story_domains", singleton_count))
        .drop("n_rows")
    )


def compute_windowed_corroboration(
    posts: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """For each link post, count other domains on its story within +/- ``window_seconds``.

    Also return the time until the next post from another domain. Both metrics come from one
    timeline per story, which avoids comparing posts pairwise.
    """
    story_links = with_non_null_columns(posts, story=story(), domain=domain()).select(
        *POST_KEY, "story", "domain"
    )
    links = materialize(
        story_links.withColumn("row_no", monotonically_increasing_id()), "story-links"
    )
    # Most stories have one post and need no timeline. The rest use a row number as a surrogate key.
    multi_post_stories = (
        links.groupBy("story")
        .agg(count("*").alias("n_rows"), F.min("row_no").alias("story_no"))
        .filter("n_rows > 1")
    )
    keyed_links = materialize(
        skew_aware_left_join(links, multi_post_stories, ["story"], "n_rows").select(
            *POST_KEY,
            "domain",
            col("story_no").alias("story"),
            unix_seconds("post_time").alias("second"),
        ),
        "story-links",
    )
    multi_post_links = keyed_links.filter("story IS NOT NULL")
    # Including the second in the join key reduces skew from popular stories; AQE handles the rest.
    with_metrics = multi_post_links.join(
        _compute_corroboration_by_second(multi_post_links, window_seconds),
        ["second", "story"],
    )
    singletons = keyed_links.filter("story IS NULL").withColumn(
        "n_other_domains", lit(0)
    )
    return with_metrics.unionByName(singletons, allowMissingColumns=True).drop(
        "story", "second"
    )


def compute_subreddit_spread(posts: DataFrame) -> DataFrame:
    """Compute story counts and the median lag for each (origin, follower) pair of subreddits."""
    first_seen = enable_shuffle_reuse(
        with_non_null_columns(posts.filter("subreddit IS NOT NULL"), story=story())
        .groupBy("story", "subreddit")
        .agg(
            F.min(unix_seconds("post_time")).alias("second"),
            some(is_fake()).alias("has_fake"),
        )
    )
    origins = first_seen.groupBy("story").agg(
        count("*").alias("n_subreddits"),
        F.min(struct("second", "subreddit", "has_fake")).alias("first"),
    )
    follower_lags = (
        skew_aware_left_join(
            first_seen, origins.filter("n_subreddits > 1"), ["story"], "n_subreddits"
        )
        .filter(col("subreddit") != col("first.subreddit"))
        .select(
            col("first.subreddit").alias("origin"),
            col("subreddit").alias("follower"),
            (col("second") - col("first.second")).alias("lag"),
            "first.has_fake",
        )
    )
    group_keys = ["origin", "follower"]
    histogram = build_cumulative_histogram(
        follower_lags, group_keys, "lag", count_if("has_fake").alias("n_fake")
    )
    return histogram.groupBy(*group_keys).agg(
        F.sum("n_values").alias("n_stories"),
        F.sum("n_fake").alias("n_fake_stories"),
        median(col("lag")).alias("median_lag_seconds"),
    )


def find_reposted_links(posts: DataFrame) -> DataFrame:
    """Find normalized URLs posted more than once and flag those with conflicting predictions."""
    return (
        with_non_null_columns(posts, link=normalized_url())
        .groupBy("link")
        .agg(
            count("*").alias("n_posts"),
            count_distinct("subreddit").alias("n_subreddits"),
            count_distinct("title").alias("n_titles"),
            F.min(struct("post_time", "post_id"))["post_id"].alias("first_post_id"),
            (some(is_fake()) & some(is_true())).alias("labels_disagree"),
        )
        .filter("n_posts >= 2")
    )


def cluster_posts(posts: DataFrame) -> DataFrame:
    """Cluster post ids into news events using connected components over shared stories and URLs.

    Posts that share a story or URL are linked to the group's lowest post id instead of pairwise, so
    the edge count never exceeds the number of (post, match key) rows.
    """
    # Web URLs always contain a colon and stories never do, so the keys cannot collide.
    match_key = explode(array(story(), when(has_web_url(), col("url")))).alias("tie")
    keyed_posts = posts.select(*POST_KEY, match_key).filter("tie IS NOT NULL")
    groups = materialize(
        keyed_posts.groupBy("tie").agg(
            count("*").alias("n_rows"), F.min("post_id").alias("first_id")
        ),
        "ties",
    )
    edges = skew_aware_left_join(
        keyed_posts, groups.filter("n_rows > 1"), ["tie"], "n_rows"
    ).filter("post_id > first_id")
    components = connected_components(edges.select("first_id", "post_id")).toDF(
        "post_id", "component"
    )

    # Count each story only at its lowest post id, so counts are additive within a cluster.
    story_counts = groups.filter(~col("tie").contains(":")).selectExpr("first_id", "1")
    post_components = materialize(
        posts.selectExpr("post_id", "0 AS credit")
        .union(story_counts)
        .groupBy("post_id")
        .agg(F.sum("credit").alias("own_stories"))
        .join(components, "post_id", "left"),
        "clustered-ids",
    )
    cluster_stats = (
        post_components.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min("post_id").alias("cluster_id"),
            count("*").alias("n_ids"),
            F.sum("own_stories").alias("n_stories"),
        )
    )
    return skew_aware_left_join(
        post_components, cluster_stats, ["component"], "n_ids"
    ).select(
        "post_id",
        coalesce("cluster_id", "post_id").alias("cluster_id"),
        coalesce("n_ids", lit(1)).alias("n_ids"),
        coalesce("n_stories", "own_stories").alias("n_stories"),
    )


def find_similar_story_pairs(
    posts: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all story pairs whose word-set similarity is at least ``threshold``."""
    stories = (
        with_non_null_columns(posts.select("title"), text=story())
        .select("text")
        .distinct()
    )
    return find_similar_pairs(materialize(stories, "stories"), threshold).toDF(
        "story_a", "story_b", "similarity"
    )


def find_nearest_fact_checked(
    posts: DataFrame, fact_checks: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Match each unchecked story to the most similar fact-checked story that meets ``threshold``."""
    post_stories = with_non_null_columns(posts.select("post_id", "title"), text=story())
    ruled_fake = col("ruled_fake")
    majority_verdict = when(
        count_if(ruled_fake) >= count_if(~ruled_fake), FAKE
    ).otherwise(TRUE)
    stories = materialize(
        with_verdict(post_stories, fact_checks, "left")
        .groupBy("text")
        .agg(
            (count(ruled_fake) > 0).alias("is_target"),
            majority_verdict.alias("verdict"),
        ),
        "stories",
    )
    verdicts = stories.filter("is_target").select(
        col("text").alias("text_b"), "verdict"
    )
    nearest = materialize(find_nearest_targets(stories, threshold), "nearest")
    return (
        skew_aware_left_join(nearest, verdicts, ["text_b"])
        .select("text_a", "text_b", "similarity", "verdict")
        .toDF("story", "matched_story", "similarity", "verdict")
    )


def _compute_corroboration_by_second(
    links: DataFrame, window_seconds: int
) -> DataFrame:
    """Compute ``n_other_domains`` and ``seconds_to_next`` once per (story, second) with posts."""
    second = col("second")
    post_events = links.select("story", "second", lit(0).alias("change"), "domain")
    timeline = (
        post_events.unionByName(
            _build_window_deltas(links, window_seconds), allowMissingColumns=True
        )
        .groupBy("story", "second")
        .agg(
            F.sum("change").alias("change"),
            F.min("domain").alias("low"),
            F.max("domain").alias("high"),
        )
    )
    has_post = isnotnull("low")
    posted_seconds = add_running_aggregates(
        timeline,
        ["story"],
        [second],
        bucket_integer(second),
        n_in_reach=RunningAggregate(F.sum, col("change")),
        previous=RunningAggregate(
            F.max, when(has_post, struct(second, "low", "high")), "before"
        ),
    ).filter(has_post)

    # A run of seconds with posts from a single domain ends at the next post from another domain.
    has_multiple_domains = col("low") != col("high")
    ends_run = has_multiple_domains | (col("previous.low") != col("low"))
    with_run_ends = posted_seconds.select(
        "story",
        "second",
        (col("n_in_reach") - 1).alias("n_other_domains"),
        has_multiple_domains.alias("is_shared"),
        when(ends_run, second).alias("run_end"),
    )
    with_next_run_end = add_running_aggregates(
        with_run_ends,
        ["story"],
        [-second],
        bucket_integer(-second),
        next_run_end=RunningAggregate(F.min, col("run_end"), "before"),
    )
    seconds_to_next = when(col("is_shared"), 0).otherwise(col("next_run_end") - second)
    return with_next_run_end.select(
        "story", "second", "n_other_domains", seconds_to_next.alias("seconds_to_next")
    )


def _build_window_deltas(links: DataFrame, window_seconds: int) -> DataFrame:
    """Emit +1 when a domain enters a story's sliding window and -1 when it leaves.

    A domain's posts in one ``window_seconds`` bucket cover a contiguous interval, so each bucket
    is aggregated to one row.
    """
    intervals = links.groupBy(
        "story", "domain", floor(col("second") / window_seconds)
    ).agg(
        (F.min("second") - window_seconds).alias("enters"),
        (F.max("second") + window_seconds + 1).alias("leaves"),
    )
    previous_end = lag("leaves").over(
        Window.partitionBy("story", "domain").orderBy("enters")
    )

    def build_delta(time_col: str, delta: int) -> Column:
        return struct(col(time_col).alias("second"), lit(delta).alias("change"))

    disjoint_intervals = intervals.withColumn(
        "enters", greatest("enters", previous_end)
    )
    return disjoint_intervals.select(
        "story", inline(array(build_delta("enters", 1), build_delta("leaves", -1)))
    )
