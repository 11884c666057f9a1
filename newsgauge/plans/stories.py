"""Queries that analyze stories, their sources and coordinated posting."""

from pyspark.sql import DataFrame, SparkSession

from newsgauge.analytics import coordination, stories
from newsgauge.sources.inputs import read_input


def cross_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the domains and subreddits covering each story and flag corroborated stories.

    A story is a headline normalized for case and punctuation. Corroboration requires two distinct domains.
    """
    return stories.cross_verify(read_input(spark, data_dir, "posts"))


def corroboration_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each link, count other domains covering its story within a day and the seconds to the next.

    ``n_other_domains`` uses a window of 24 hours on either side. ``seconds_to_next`` uses an
    unbounded forward window and is null if no other domain follows.
    """
    return stories.compute_windowed_corroboration(read_input(spark, data_dir, "posts"))


def story_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly stories spread from their first subreddit to others.

    Returns one row per ``origin`` and ``follower``. ``n_fake_stories`` counts the stories with a
    fake post in the origin subreddit.
    """
    return stories.compute_subreddit_spread(read_input(spark, data_dir, "posts"))


def link_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reposted articles by normalized URL and flag those with conflicting labels.

    A ``link`` is domain and path; scheme, port, query, fragment and trailing slashes are ignored.
    """
    return stories.find_reposted_links(read_input(spark, data_dir, "posts"))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts into news events using connected components over shared headlines and links.

    Returns one row per post id. The cluster id is the smallest post id in the cluster, and an
    unconnected post forms a singleton cluster.
    """
    return stories.cluster_posts(read_input(spark, data_dir, "posts"))


def similar_story_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate headlines that exact-match cross-verification misses.

    Returns all story pairs whose word sets have a Jaccard similarity of at least 0.7.
    """
    return stories.find_similar_story_pairs(read_input(spark, data_dir, "posts"))


def match_fact_checked_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unchecked story to the most similar fact-checked story.

    A match requires a word-level Jaccard similarity of at least 0.6. ``verdict`` is the majority
    verdict among the matched story's posts, with ties resolved as Fake.
    """
    posts = read_input(spark, data_dir, "posts")
    return stories.find_nearest_fact_checked(
        posts, read_input(spark, data_dir, "fact_checks")
    )


def domain_co_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domain pairs that cover the same stories and so only weakly corroborate each other.

    A pair must share at least two stories. A ``jaccard`` near 1 indicates mirrors of one source.
    """
    return coordination.compute_co_coverage(read_input(spark, data_dir, "posts"))


def domain_lead_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains with PageRank, based on which domains follow the stories they publish first.

    ``n_led`` counts the stories a domain published first. The ``lead_rank`` values sum to 1.
    """
    return coordination.compute_domain_pagerank(read_input(spark, data_dir, "posts"))


def coordinated_link_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of authors who repeatedly post the same links within minutes of each other.

    A pair must share at least two distinct URLs, each posted by both at most ten minutes apart.
    ``n_fake_urls`` counts the URLs for which either matched post is fake.
    """
    return coordination.find_co_posting_pairs(read_input(spark, data_dir, "posts"))


def coordinated_author_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of authors who post the same links and compute each ring's fake post rate.

    A ring is a connected component of the ``coordinated_link_sharing`` pairs, identified by its
    lexicographically smallest author. Returns one row per member.
    """
    return coordination.find_author_rings(read_input(spark, data_dir, "posts"))
