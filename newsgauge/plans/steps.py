"""Individual collection, ingestion and scoring steps, each run in isolation on a full table.

These queries expose a job's intermediate data, which helps when debugging unexpected results.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    datediff,
    lit,
    octet_length,
    size,
    when,
)

from newsgauge.analytics.table_health import POSTS_PER_PASS, ROWS_PER_SCAN
from newsgauge.functions import clock, scores
from newsgauge.functions.message_json import decode_text, encode_message
from newsgauge.functions.origin import author_or_placeholder
from newsgauge.functions.text import full_text, input_tokens
from newsgauge.jobs import scoring
from newsgauge.models.scorer import classify
from newsgauge.operators import listings, messages
from newsgauge.operators.rows import with_columns_once
from newsgauge.plans.common import (
    copy_posts_to_table,
    create_temp_post_table,
    load_word_model,
)
from newsgauge.plans.scoring import END_OF_DAY, WEEK_LATER
from newsgauge.schemas import (
    MESSAGE,
    METADATA_COLUMNS,
    POSITION_COLUMNS,
    POST,
    POST_KEY,
    SCORE_COLUMNS,
)
from newsgauge.scratch import new_temp_path
from newsgauge.sources.inputs import input_path, read_input, stream_input
from newsgauge.sources.topics import FolderTopic
from newsgauge.streaming.archive import archive_stream
from newsgauge.streaming.distinct import DistinctRowLog
from newsgauge.streaming.ingest import Ingest


def listing_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings read from the collector's input stream."""
    return archive_stream(
        stream_input(spark, data_dir, "listings"), new_temp_path(spark, "listings")
    )


def subreddit_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter listings to the watched subreddits."""
    return listings.filter_watched_subreddits(read_input(spark, data_dir, "listings"))


def newest_per_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest posts from each subreddit poll."""
    return listings.get_latest_per_poll(read_input(spark, data_dir, "listings"))


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate post ids across all polls and subreddits in the listing stream."""
    ids = stream_input(spark, data_dir, "listings").select("id")
    job = DistinctRowLog(spark, new_temp_path(spark, "ids"), ids.schema)
    job.run(ids)
    return job.result()


def author_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's author in message format, with a placeholder for deleted authors."""
    listings_df = read_input(spark, data_dir, "listings")
    return listings_df.select("poll_seq", "id", author_or_placeholder().alias("author"))


def project_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each listing to the nine message fields."""
    return listings.to_messages(read_input(spark, data_dir, "listings"))


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each listing as a JSON message."""
    messages_df = listings.to_messages(
        read_input(spark, data_dir, "listings"), "poll_seq"
    )
    return messages_df.select(
        "poll_seq", "id", decode_text(encode_message()).alias("json")
    )


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a message for each listing, then read the topic back and return the parsed messages."""
    topic = FolderTopic(new_temp_path(spark, "topic"))
    topic.publish(
        project_message(spark, data_dir).select(encode_message().alias("value")), "all"
    )
    return messages.parse_records(topic.read(spark)).select(*MESSAGE.names)


def message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offset and return each record's position, time and size."""
    records = FolderTopic(input_path(data_dir, "post_messages")).stream(spark)
    sizes = records.select(
        *POSITION_COLUMNS, "msg_time", octet_length("value").alias("n_bytes")
    )
    return archive_stream(sizes, new_temp_path(spark, "records"))


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's value as text, returning null for invalid UTF-8."""
    records = read_input(spark, data_dir, "post_messages")
    return records.select(*POSITION_COLUMNS, decode_text(col("value")).alias("json"))


def flatten_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record into the nine message columns, keeping duplicates."""
    parsed = messages.parse_records(read_input(spark, data_dir, "post_messages"))
    return parsed.select(*MESSAGE.names)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each listing's ``created_utc`` to a whole-second timestamp, or null if invalid."""
    post_time = clock.from_epoch(col("created_utc")).alias("post_time")
    return read_input(spark, data_dir, "listings").select(
        "poll_seq", "id", "created_utc", post_time
    )


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC partition date for each archived post."""
    archive = read_input(spark, data_dir, "archive_posts")
    return archive.select(
        "load_seq", "post_time", clock.utc_date("post_time").alias("post_date")
    )


def project_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid message to a post's content, key and pending score columns."""
    valid_messages = messages.parse_valid_messages(
        read_input(spark, data_dir, "post_messages")
    )
    return (
        messages.to_pending_posts(valid_messages)
        .select(*POST.names)
        .drop(*METADATA_COLUMNS)
    )


def mark_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's score columns, with NaN and out-of-range scores reset to pending."""
    posts = read_input(spark, data_dir, "posts")
    requeued = posts.withColumns(scores.pending_where(~scores.is_scored()))
    return requeued.select(*POST_KEY, *SCORE_COLUMNS)


def create_post_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``create`` on an existing post table and return the preserved rows."""
    table = copy_posts_to_table(spark, data_dir)
    table.create()
    return table.read().select(*POST.names)


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire topic into the post table as one batch and return the table."""
    table = copy_posts_to_table(spark, data_dir)
    valid_messages = messages.parse_valid_messages(
        read_input(spark, data_dir, "post_messages")
    )
    table.upsert(messages.get_latest_posts(valid_messages))
    return table.read().select(*POST.names)


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and sum the logged counts per post date; rejected records have a null date."""
    ingest = Ingest(
        spark, new_temp_path(spark, "ingest"), create_temp_post_table(spark)
    )
    ingest.run(stream_input(spark, data_dir, "post_messages"))
    return (
        ingest.counts.read()
        .groupBy("post_date")
        .agg(F.sum("n_records").alias("n_records"))
    )


def utc_today(
    spark: SparkSession, data_dir: str, run_time: datetime = END_OF_DAY
) -> DataFrame:
    """Return each post's age in days as of the UTC run date; current-day scoring reads only age 0."""
    age = datediff(clock.utc_date(lit(run_time)), "post_date").alias("age_days")
    return read_input(spark, data_dir, "posts").select(*POST_KEY, age)


def scan_day(
    spark: SparkSession, data_dir: str, run_time: datetime = END_OF_DAY
) -> DataFrame:
    """Read the five columns a scoring pass needs from one date partition of the post table."""
    partition_df = copy_posts_to_table(spark, data_dir).read([run_time.date()])
    return partition_df.select("post_id", "title", "text", "prob_fake", "post_time")


def pending_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that are pending scoring."""
    return read_input(spark, data_dir, "posts").filter(scores.is_pending())


def day_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest 150 posts per day, the only rows a rate-limited scorer scans."""
    return _get_oldest_per_day(read_input(spark, data_dir, "posts"), ROWS_PER_SCAN)


def pending_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest 50 pending posts per day, a rate-limited scorer's next batch."""
    return _get_oldest_per_day(pending_filter(spark, data_dir), POSTS_PER_PASS)


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier input text for each post."""
    return read_input(spark, data_dir, "posts").select(
        *POST_KEY, full_text().alias("full_text")
    )


def tokenize_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's tokens, truncated to the classifier's input limit and joined by spaces."""
    tokenized = with_columns_once(
        read_input(spark, data_dir, "posts"), kept=input_tokens()
    )
    return tokenized.select(
        *POST_KEY,
        size("kept").alias("n_tokens"),
        array_join("kept", " ").alias("tokens")
    )


def score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word model's probability and label for each post."""
    return classify(
        read_input(spark, data_dir, "posts"), load_word_model(spark, data_dir)
    )


def softmax_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the softmax probability of "fake" for each model output, or null for invalid logits."""
    logits = col("logits")
    prob_fake = when(
        scores.are_finite_logits(logits), scores.softmax_share(logits)
    ).cast("float")
    return read_input(spark, data_dir, "model_outputs").select(
        "output_id", prob_fake.alias("prob_fake")
    )


def parse_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each model output's ``post_time`` string as a timestamp, or null if invalid."""
    outputs = read_input(spark, data_dir, "model_outputs")
    return outputs.select(
        "output_id", clock.parse_utc(col("post_time")).alias("post_time")
    )


def drop_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep posts whose score is a valid probability; only these may be labelled or averaged."""
    posts = read_input(spark, data_dir, "posts")
    return posts.filter(scores.is_scored()).select(*POST_KEY, "prob_fake")


def label_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each post's label from its stored score, or null if unscored."""
    posts = read_input(spark, data_dir, "posts")
    return posts.select(*POST_KEY, "prob_fake", scores.label().alias("prediction"))


def stamp_score(
    spark: SparkSession, data_dir: str, run_time: datetime = WEEK_LATER
) -> DataFrame:
    """Return the score, label and timestamp a scoring run would write for each pending post."""
    model = load_word_model(spark, data_dir)
    return scoring.compute_timestamped_scores(
        pending_filter(spark, data_dir), model, run_time
    )


def scored_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts a scoring run would update, per day."""
    return (
        stamp_score(spark, data_dir)
        .groupBy("post_date")
        .agg(count("*").alias("n_scored"))
    )


def empty_batch_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows written per day by each of two scoring passes. The second pass is a no-op."""
    model = load_word_model(spark, data_dir)
    table = copy_posts_to_table(spark, data_dir)
    count_exprs = []
    for column_name in ("n_first_pass", "n_second_pass"):
        run_time = datetime.now(UTC)
        scoring.score_pending(table, model, run_time)
        count_exprs.append(count_if(col("last_checked") == run_time).alias(column_name))
    return (
        table.read().groupBy("post_date").agg(count("*").alias("n_posts"), *count_exprs)
    )


def _get_oldest_per_day(posts: DataFrame, k: int) -> DataFrame:
    return scoring.get_oldest_per_day(posts.select(*POST_KEY, "prob_fake"), k)
