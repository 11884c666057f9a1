"""Detect coordinated sources: domains that copy each other and authors who co-post links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    some,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from newsgauge.functions.origin import domain, is_link_post, known_author
from newsgauge.functions.scores import is_fake, is_scored
from newsgauge.functions.text import story
from newsgauge.operators import overlap
from newsgauge.operators.components import connected_components
from newsgauge.operators.joins import (
    suffix_columns,
    skew_aware_left_join,
    join_in_tiles,
)
from newsgauge.operators.propagation import PropagationStep, propagate_values
from newsgauge.operators.rows import with_non_null_columns, enable_shuffle_reuse
from newsgauge.scratch import materialize

# Two posts of the same URL count as co-posts if they are at most this many seconds apart.
CO_POST_WINDOW_SECONDS = 600

# Sentinel node that pools the rank of dangling nodes. Domains are never empty, so it cannot collide.
_DANGLING_POOL_NODE = ""


def compute_co_coverage(posts: DataFrame) -> DataFrame:
    """Return domain pairs that share at least two stories, with their Jaccard similarity."""
    domain_stories = (
        with_non_null_columns(posts, story=story(), domain=domain())
        .select("domain", "story")
        .distinct()
    )
    pairs = overlap.find_pairs_sharing_groups(
        domain_stories, "domain", "story"
    ).withColumnsRenamed({"n_groups_a": "n_stories_a", "n_groups_b": "n_stories_b"})
    union_size = col("n_stories_a") + col("n_stories_b") - col("n_shared")
    return pairs.withColumn("jaccard", col("n_shared") / union_size)


def compute_domain_pagerank(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute domain PageRank, where covering a story is a vote for the first domain to cover it."""
    first_seen = enable_shuffle_reuse(
        with_non_null_columns(posts, story=story(), domain=domain())
        .groupBy("story", "domain")
        .agg(F.min("post_time").alias("time"))
    )
    leaders = first_seen.groupBy("story").agg(
        count("*").alias("n_domains"),
        F.min(struct("time", "domain"))["domain"].alias("leader"),
    )
    votes = materialize(
        skew_aware_left_join(
            first_seen, leaders.filter("n_domains > 1"), ["story"], "n_domains"
        )
        .groupBy("domain", coalesce("leader", "domain").alias("leader"))
        .agg(count("*").alias("n_stories")),
        "votes",
    )
    is_leader = col("domain") == col("leader")
    domains = materialize(
        votes.groupBy("domain").agg(
            F.sum(when(is_leader, col("n_stories")).otherwise(0)).alias("n_led"),
            F.sum(when(~is_leader, col("n_stories")).otherwise(0)).alias("n_votes"),
        ),
        "domains",
    )
    edges, initial_ranks = _build_pagerank_graph(
        votes.filter(~is_leader), domains, damping
    )
    step = PropagationStep(
        "source", "target", F.sum(col("base") + damping * col("share") * col("value"))
    )
    ranks = propagate_values(edges, initial_ranks, [step] * iterations)[-1].toDF(
        "domain", "lead_rank"
    )
    return domains.join(ranks, "domain").select("domain", "n_led", "lead_rank")


def find_co_posting_pairs(
    posts: DataFrame, window_seconds: int = CO_POST_WINDOW_SECONDS
) -> DataFrame:
    """Return author pairs that co-posted at least two URLs.

    Posts are pre-aggregated by URL, author and time slot, and only identical or adjacent slots
    are joined. Each author's most posted URL is excluded from candidate generation (see
    ``overlap``), so a link shared by every author generates no candidate pairs.
    """
    post_seconds = unix_seconds("post_time")
    slots = (
        posts.filter(known_author().isNotNull() & (col("url") != "") & is_link_post())
        .groupBy("url", "author", floor(post_seconds / window_seconds).alias("slot"))
        .agg(
            sort_array(collect_set(post_seconds)).alias("seconds"),
            F.min(when(is_fake(), post_seconds)).alias("first_fake"),
            F.max(when(is_fake(), post_seconds)).alias("last_fake"),
        )
    )
    ranked = overlap.with_largest_group(slots, "author", "url")
    candidate_slots = ranked.filter(~overlap.is_in_largest_group("url"))
    candidate_pairs = join_in_tiles(
        _explode_adjacent_slots(suffix_columns(candidate_slots, "a", "url", "slot")),
        suffix_columns(candidate_slots, "b", "url", "slot"),
        ["url", "slot"],
    )
    # Put the author with fewer rows on side a, whose slots are exploded below, to reduce the cost.
    is_a_smaller = "(n_rows_a, author_a) < (n_rows_b, author_b)"
    co_posts = materialize(
        _filter_pairs_within_window(
            candidate_pairs.filter(is_a_smaller), window_seconds
        )
        .groupBy(
            "author_a", "author_b", "url", overlap.unchecked_group().alias("unsettled")
        )
        .agg(F.min("gap").alias("gap"), some("is_fake").alias("is_fake")),
        "coincidences",
    )
    unchecked_urls = co_posts.select(
        "author_a", "author_b", col("unsettled").alias("url")
    ).distinct()
    slots_a = unchecked_urls.join(
        suffix_columns(ranked, "a", "url", "slot"), ["url", "author_a"]
    )
    remaining_pairs = _explode_adjacent_slots(slots_a).join(
        suffix_columns(ranked, "b", "url", "slot"), ["url", "slot", "author_b"]
    )

    columns = ["author_a", "author_b", "url", "gap", "is_fake"]
    return (
        co_posts.select(*columns)
        .unionByName(
            _filter_pairs_within_window(remaining_pairs, window_seconds).select(
                *columns
            )
        )
        .groupBy(
            least("author_a", "author_b").alias("author_a"),
            greatest("author_a", "author_b").alias("author_b"),
        )
        .agg(
            count_distinct("url").alias("n_urls"),
            count_distinct(when(col("is_fake"), col("url"))).alias("n_fake_urls"),
            F.min("gap").alias("min_gap_seconds"),
        )
        .filter("n_urls >= 2")
    )


def find_author_rings(
    posts: DataFrame, window_seconds: int = CO_POST_WINDOW_SECONDS
) -> DataFrame:
    """Group authors connected by ``find_co_posting_pairs`` into rings, with each ring's fake rate."""
    pairs = materialize(
        find_co_posting_pairs(posts, window_seconds).select("author_a", "author_b"),
        "partners",
    )
    degrees = (
        pairs.select(explode(array("author_a", "author_b")).alias("author"))
        .groupBy("author")
        .agg(count("*").alias("n_partners"))
    )
    author_stats = posts.groupBy("author").agg(
        count_if(is_scored()).alias("n_scored"), count_if(is_fake()).alias("n_fake")
    )
    members = connected_components(pairs).toDF("author", "component")
    rings = (
        members.join(author_stats, "author")
        .groupBy("component")
        .agg(
            F.min("author").alias("ring_id"),
            count("*").alias("ring_size"),
            try_divide(F.sum("n_fake"), F.sum("n_scored")).alias("ring_fake_rate"),
        )
    )
    return skew_aware_left_join(
        members.join(degrees, "author"), rings, ["component"], "ring_size"
    ).select("author", "ring_id", "ring_size", "n_partners", "ring_fake_rate")


def _explode_adjacent_slots(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", explode(sequence(col("slot") - 1, col("slot") + 1)))


def _filter_pairs_within_window(pairs: DataFrame, window_seconds: int) -> DataFrame:
    """Keep slot pairs with posts within the window, adding their minimum ``gap`` and ``is_fake``."""

    def is_within_window(first: Column, last: Column, side: str) -> Column:
        """Compare only first and last posts, which suffices because no slot exceeds the window."""
        seconds_col = f"seconds_{side}"
        return (array_min(seconds_col) - last <= window_seconds) & (
            first - array_max(seconds_col) <= window_seconds
        )

    def has_fake(side: str, other_side: str) -> Column:
        return is_within_window(
            col(f"first_fake_{side}"), col(f"last_fake_{side}"), other_side
        )

    # Once both authors' timestamps are merged and sorted, the closest pair is adjacent. The least
    # significant bit encodes the author.
    merged_expr = "sort_array(transform(seconds_a, s -> 2 * s) || transform(seconds_b, s -> 2 * s + 1))"
    gaps_expr = """zip_with(merged, slice(merged, 2, size(merged)),
                       (x, y) -> if((x ^ y) & 1 = 1, (y >> 1) - (x >> 1), NULL))"""
    return (
        pairs.filter(
            is_within_window(array_min("seconds_a"), array_max("seconds_a"), "b")
        )
        .withColumn("merged", expr(merged_expr))
        .withColumn("gap", array_min(expr(gaps_expr)))
        .withColumn(
            "is_fake", (has_fake("a", "b") | has_fake("b", "a")).eqNullSafe(True)
        )
    )


def _build_pagerank_graph(
    votes: DataFrame, domains: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted PageRank edges and the initial ranks.

    Dangling domains (those with no outgoing votes) distribute their rank uniformly. A synthetic pool
    node holds their total rank: it copies their incoming edges and has an edge to every domain. Each
    iteration then needs one join and one sum, with no separate global aggregation.
    """
    is_dangling = col("n_votes") == 0
    n_domains, n_dangling = domains.agg(count("*"), count_if(is_dangling)).first()
    uniform_share = 1 / max(n_domains, 1)
    vote_edges = skew_aware_left_join(votes, domains, ["domain"], "n_votes").select(
        "domain", "leader", col("n_stories") / col("n_votes"), lit(0.0)
    )
    pool_out_edges = domains.select(
        lit(_DANGLING_POOL_NODE),
        "domain",
        lit(uniform_share),
        lit((1 - damping) * uniform_share),
    )
    domain_in_edges = vote_edges.union(pool_out_edges).toDF(
        "source", "target", "share", "base"
    )
    dangling_nodes = domains.filter(is_dangling).select(col("domain").alias("target"))
    pool = domains.sparkSession.range(0, 1, 1, 1).select(
        lit(_DANGLING_POOL_NODE).alias("node")
    )
    # A zero-weight self-loop keeps the pool in the graph when there are no dangling nodes.
    pool_in_edges = (
        domain_in_edges.join(dangling_nodes, "target")
        .union(pool.select("node", "node", lit(0.0), lit(0.0)))
        .groupBy("source", lit(_DANGLING_POOL_NODE).alias("target"))
        .agg(F.sum("share").alias("share"), F.sum("base").alias("base"))
    )
    initial_ranks = domains.select("domain", lit(uniform_share)).union(
        pool.select("node", lit(n_dangling * uniform_share))
    )
    return (
        materialize(domain_in_edges.unionByName(pool_in_edges), "rank-edges"),
        initial_ranks,
    )
