"""Where, when and in what words fake posts turn up: leads for moderators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    unix_seconds,
)

from newsgauge.functions.clock import DAY, utc_hour, utc_week
from newsgauge.functions.origin import domain, known_author
from newsgauge.functions.scores import is_fake, is_scored, is_true
from newsgauge.functions.text import headline_words
from newsgauge.operators.ranking import top_k_per_group
from newsgauge.operators.rows import with_columns_once, with_non_null_columns


def filter_fake_posts(posts: DataFrame) -> DataFrame:
    """The fake posts that belong to a subreddit."""
    return posts.filter(is_fake() & isnotnull("subreddit"))


def detect_hourly_spikes(
    posts: DataFrame, factor: int = 3, min_fake: int = 2
) -> DataFrame:
    """Hours with over ``factor`` times a subreddit's hourly mean of fake posts of the day before."""
    by_time = Window.partitionBy("subreddit").orderBy(unix_seconds("hour_start"))
    day_before = coalesce(F.sum("n_fake").over(by_time.rangeBetween(-DAY, -1)), lit(0))
    n_fake = col("n_fake")
    return (
        filter_fake_posts(posts)
        .groupBy("subreddit", utc_hour("post_time").alias("hour_start"))
        .agg(
            F.count("*").alias("n_fake"),
            count_distinct(known_author()).alias("n_authors"),
        )
        .select(
            "subreddit",
            "hour_start",
            "n_fake",
            day_before.alias("n_fake_before"),
            "n_authors",
        )
        .filter((n_fake >= min_fake) & (24 * n_fake > factor * col("n_fake_before")))
    )


def top_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most upvoted fake posts of each subreddit and day."""
    order = [desc_nulls_last("upvotes"), desc("prob_fake"), "post_time", "post_id"]
    return top_k_per_group(
        filter_fake_posts(posts), ["subreddit", "post_date"], order, k
    ).select(
        "subreddit",
        "post_date",
        "place",
        "post_id",
        "post_time",
        "title",
        "upvotes",
        "prob_fake",
    )


def top_domains(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` domains with the most fake posts in each subreddit, and their share of all."""
    counts = (
        with_non_null_columns(filter_fake_posts(posts), domain=domain())
        .groupBy("subreddit", "domain")
        .agg(F.count("*").alias("n_fake"))
    )
    totals = counts.groupBy("subreddit").agg(F.sum("n_fake").alias("total"))
    so_far = F.sum("n_fake").over(Window.partitionBy("subreddit").orderBy("place"))
    return (
        top_k_per_group(counts, ["subreddit"], [desc("n_fake"), "domain"], k)
        .join(totals, "subreddit")
        .select(
            "subreddit",
            "place",
            "domain",
            "n_fake",
            (col("n_fake") / col("total")).alias("fake_share"),
            (so_far / col("total")).alias("running_share"),
        )
    )


def compute_word_odds_ratios(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Per headline word, the odds of being in a fake post over those of being in a true one."""
    scored = posts.filter(is_scored())
    counts = [count_if(is_fake()).alias("n_fake"), count_if(is_true()).alias("n_true")]
    totals = scored.agg(struct(*counts)).scalar()

    def odds(name: str):
        return (col(name) + 0.5) / (col("totals")[name] - col(name) + 0.5)

    return (
        scored.select(
            "prob_fake", explode(array_distinct(headline_words())).alias("word")
        )
        .groupBy("word")
        .agg(*counts)
        .filter(col("n_fake") + col("n_true") >= min_posts)
        .withColumn("totals", totals)
        .select(
            "word",
            "n_fake",
            "n_true",
            (odds("n_fake") / odds("n_true")).alias("odds_ratio"),
        )
    )


def find_frequent_phrases(
    posts: DataFrame, min_count: int = 3, one_in: int = 5000
) -> DataFrame:
    """Two-word phrases that make up at least ``one_in`` of a week's phrases in fake headlines.

    The counts are exact: each task sums its own phrases before the shuffle, so nothing would be
    gained by estimating them.
    """
    split = with_columns_once(posts.filter(is_fake()), words=headline_words()).filter(
        size("words") >= 2
    )
    first_words = posexplode(F.slice("words", 1, size("words") - 1)).alias(
        "index", "word"
    )
    phrase = concat_ws(" ", "word", get("words", col("index") + 1))
    counts = (
        split.select(utc_week("post_time").alias("week_start"), "words", first_words)
        .groupBy("week_start", phrase.alias("phrase"))
        .agg(F.count("*").alias("n_estimated"))
    )
    # There is one total per calendar week, which bounds the broadcast.
    totals = broadcast(
        counts.groupBy("week_start").agg(F.sum("n_estimated").alias("n_total"))
    )
    count = col("n_estimated")
    return counts.join(totals, "week_start").filter(
        (count >= min_count) & (one_in * count >= col("n_total"))
    )
