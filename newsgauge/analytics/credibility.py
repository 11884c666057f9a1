"""Credibility scores for news domains, based on the posts that link to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from newsgauge.analytics.stories import with_story_domains
from newsgauge.functions.origin import domain, known_author
from newsgauge.functions.scores import is_fake, is_scored, is_true
from newsgauge.functions.text import story
from newsgauge.operators.joins import skew_aware_left_join
from newsgauge.operators.propagation import PropagationStep, propagate_values
from newsgauge.operators.rows import (
    with_columns_once,
    with_non_null_columns,
    enable_shuffle_reuse,
)
from newsgauge.operators.running import (
    RunningAggregate,
    bucket_integer,
    add_running_aggregates,
)
from newsgauge.schemas import POST_KEY
from newsgauge.scratch import materialize

# Smoothing prior: each domain gets this many pseudo-observations at the overall true share.
PRIOR_POSTS = 10


def compute_domain_stats(posts: DataFrame) -> DataFrame:
    """Return ``n_posts``, ``n_scored`` and ``n_true`` per domain."""
    return _aggregate_by_domain(with_non_null_columns(posts, domain=domain()))


def overall_true_share() -> Column:
    """Aggregate domain stats into the share of all scored posts that are true."""
    return try_divide(F.sum("n_true"), F.sum("n_scored"))


def credibility_score(overall_share: Column, prior_posts: int = PRIOR_POSTS) -> Column:
    """Return a domain's smoothed true share, which shrinks small samples towards ``overall_share``."""
    return (col("n_true") + prior_posts * overall_share) / (
        col("n_scored") + prior_posts
    )


def compute_domain_credibility(
    posts: DataFrame, prior_posts: int = PRIOR_POSTS
) -> DataFrame:
    """Return each domain's post counts and credibility score."""
    return _with_credibility(compute_domain_stats(posts), prior_posts)


def build_trust_signals(posts: DataFrame) -> DataFrame:
    """Return each post's label, domain credibility and count of other domains covering its story."""
    # Several branches need the domain and story, so materialize them to parse titles and URLs once.
    enriched = with_columns_once(posts, domain=domain(), story=story())
    signals = materialize(
        enriched.select(*POST_KEY, "domain", "story", "prob_fake"), "signals"
    )
    own_domain_count = (isnotnull("domain") & isnotnull("story")).cast("int")
    corroborated = with_story_domains(signals).select(
        *POST_KEY,
        "domain",
        when(is_scored(), is_fake()).alias("is_fake"),
        (col("n_story_domains") - own_domain_count).alias("n_other_domains"),
    )
    domain_stats = _with_credibility(
        _aggregate_by_domain(signals.filter("domain IS NOT NULL")), PRIOR_POSTS
    )
    domain_scores = domain_stats.select("domain", "n_posts", "credibility")
    return skew_aware_left_join(
        corroborated, domain_scores, ["domain"], "n_posts"
    ).select(*POST_KEY, "domain", "is_fake", "credibility", "n_other_domains")


def compute_point_in_time_credibility(posts: DataFrame) -> DataFrame:
    """Return each link post with its domain's stats as of the post time.

    Score and post events form one timeline per domain, with at most one row per second. A running
    count over the timeline avoids joining every post to all earlier posts.
    """
    post_seconds = unix_seconds("post_time")
    # Post times have one-second resolution, so a score takes effect the second after it is known.
    effective_from = unix_seconds(greatest("post_time", "last_checked")) + 1
    has_timestamped_score = is_scored() & isnotnull("last_checked")
    links = with_non_null_columns(posts, domain=domain())

    def make_event(second: Column, scored: Column, fake: Column) -> Column:
        return struct(
            second.alias("second"), scored.alias("scored"), fake.alias("fake")
        )

    events = array(
        make_event(post_seconds, lit(False), lit(False)),
        when(has_timestamped_score, make_event(effective_from, lit(True), is_fake())),
    )
    timeline = (
        links.select("domain", inline(events))
        .filter("second IS NOT NULL")
        .groupBy("domain", "second")
        .agg(count_if("scored").alias("n_scored"), count_if("fake").alias("n_fake"))
    )
    running_counts = add_running_aggregates(
        timeline,
        ["domain"],
        ["second"],
        bucket_integer("second"),
        n_scored_before=RunningAggregate(F.sum, col("n_scored")),
        n_fake_before=RunningAggregate(F.sum, col("n_fake")),
    )
    fake_rate = try_divide("n_fake_before", "n_scored_before").alias("fake_rate_before")
    # Including the second in the join key spreads out hot domains; AQE handles any remaining skew.
    return (
        links.withColumn("second", post_seconds)
        .join(running_counts, ["second", "domain"])
        .select(*POST_KEY, "domain", "n_scored_before", "n_fake_before", fake_rate)
    )


def propagate_trust(posts: DataFrame, iterations: int = 10) -> DataFrame:
    """Propagate trust scores between domains and the authors who link to them.

    An author's trust is the mean trust of their domains. A domain's trust is the average of its
    own smoothed true share and the mean trust of its authors.
    """
    edges = materialize(
        with_non_null_columns(posts.filter(known_author().isNotNull()), domain=domain())
        .groupBy("author", "domain")
        .agg(*_score_count_aggs()),
        "author-domain-links",
    )
    smoothed_share = (F.sum("n_true") + 1) / (F.sum("n_scored") + 2)
    initial_trust = edges.groupBy(col("domain").alias("node")).agg(
        smoothed_share.alias("value")
    )
    steps = [
        PropagationStep("domain", "author", avg("value")),
        PropagationStep("author", "domain", (smoothed_share + avg("value")) / 2),
    ]
    *_, author_trust, domain_trust = propagate_values(
        edges, initial_trust, steps * iterations
    )

    def build_node_report(kind: str, values: DataFrame) -> DataFrame:
        degrees = edges.groupBy(col(kind).alias("node")).count()
        columns = [lit(kind), "node", "count", "value"]
        return (
            values.join(degrees, "node")
            .select(*columns)
            .toDF("kind", "name", "n_links", "trust")
        )

    return build_node_report("author", author_trust).unionByName(
        build_node_report("domain", domain_trust)
    )


def _aggregate_by_domain(links: DataFrame) -> DataFrame:
    return links.groupBy("domain").agg(
        count("*").alias("n_posts"), *_score_count_aggs()
    )


def _with_credibility(domain_stats: DataFrame, prior_posts: int) -> DataFrame:
    domain_stats = enable_shuffle_reuse(domain_stats)
    return domain_stats.withColumn(
        "overall_true_share", domain_stats.agg(overall_true_share()).scalar()
    ).withColumn(
        "credibility", credibility_score(col("overall_true_share"), prior_posts)
    )


def _score_count_aggs() -> list[Column]:
    return [
        count_if(is_scored()).alias("n_scored"),
        count_if(is_true()).alias("n_true"),
    ]
