"""Queries that score posts with a classifier."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsgauge.analytics import reliability
from newsgauge.functions.scores import is_pending
from newsgauge.jobs import scoring
from newsgauge.models import word
from newsgauge.models.network import NetworkModel
from newsgauge.models.scorer import classify
from newsgauge.models.transformer import TransformerModel
from newsgauge.plans.common import (
    copy_posts_to_table,
    create_temp_post_table,
    join_change_log,
    load_word_model,
)
from newsgauge.schemas import POST, POST_KEY, SCORE_COLUMNS
from newsgauge.scratch import new_temp_path
from newsgauge.sources.files import exists
from newsgauge.sources.inputs import input_path, read_input, stream_input
from newsgauge.sources.quarantine import Quarantine
from newsgauge.sources.tables import DayTable, open_post_table
from newsgauge.sources.topics import FolderTopic
from newsgauge.streaming.ingest import Ingest, ScoringIngest

# Fixed run times keep results deterministic: the last second of a high-volume day, and a week later.
END_OF_DAY = datetime(2025, 11, 9, 23, 59, 59, tzinfo=UTC)
WEEK_LATER = datetime(2025, 11, 17, tzinfo=UTC)


def subreddit_reliability_from_messages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the news reliability of each watched subreddit from raw messages.

    Messages are deduplicated to the latest per post and scored with the word model. Nothing is
    written to storage.
    """
    model = load_word_model(spark, data_dir)
    return reliability.build_report_from_messages(
        read_input(spark, data_dir, "post_messages"), model
    )


def score_current_day(
    spark: SparkSession, data_dir: str, run_time: datetime = END_OF_DAY
) -> DataFrame:
    """Score the pending posts for the UTC date of ``run_time`` and return the newly scored rows.

    Cheap enough to run frequently: it reads one date and rewrites only the slices with pending posts.
    """
    model = load_word_model(spark, data_dir)
    table = copy_posts_to_table(spark, data_dir)
    scoring.score_today(table, model, run_time)
    run_date = run_time.astimezone(UTC).date()
    previously_pending = read_input(spark, data_dir, "posts").filter(
        is_pending() & (col("post_date") == run_date)
    )
    scored = (
        table.read([run_date])
        .filter(~is_pending())
        .join(previously_pending, POST_KEY, "left_semi")
    )
    return scored.select(*POST_KEY, *SCORE_COLUMNS)


def score_pending_posts(
    spark: SparkSession, data_dir: str, run_time: datetime = WEEK_LATER
) -> DataFrame:
    """Score pending posts across all dates and return the table's scores.

    This backfills posts missed by current-day scoring runs. Rows that are not pending are left
    unchanged, even if their scores are invalid.
    """
    model = load_word_model(spark, data_dir)
    table = copy_posts_to_table(spark, data_dir)
    scoring.score_pending(table, model, run_time)
    return table.read().select(*POST_KEY, *SCORE_COLUMNS)


def score_with_transformer(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run_time: datetime = WEEK_LATER,
) -> DataFrame:
    """Score all pending posts with a pretrained transformer and return the table's scores.

    The model is loaded from ``model_dir`` if given, falling back to ``<data_dir>/transformer`` and
    then the ``model_files`` table. Title and body are truncated to 512 subword tokens.
    """
    if model_dir or exists(spark, f"{data_dir}/transformer"):
        model = TransformerModel.load(spark, model_dir or f"{data_dir}/transformer")
    else:
        model = TransformerModel.from_table(spark, input_path(data_dir, "model_files"))
    table = copy_posts_to_table(spark, data_dir)
    scoring.score_pending(table, model, run_time)
    return table.read().select(*POST_KEY, *SCORE_COLUMNS)


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts as their messages arrive and return the scored table.

    The table starts empty. Late-arriving posts are always scored and written to the partition for
    their post date. ``last_checked`` is the scoring time.
    """
    model = load_word_model(spark, data_dir)
    table = create_temp_post_table(spark)
    scoring_ingest = ScoringIngest(
        spark, new_temp_path(spark, "classifier"), table, model
    )
    scoring_ingest.run(stream_input(spark, data_dir, "post_messages"))
    return table.read().select(*POST_KEY, "subreddit", *SCORE_COLUMNS)


def ingest_while_scoring(
    spark: SparkSession, data_dir: str, pause_seconds: float = 0.5
) -> DataFrame:
    """Run ingestion and scoring concurrently on the same post table and return the table.

    The topic is consumed in about three micro-batches while the scorer loops, with a final pass
    after ingestion ends. Writes are serialized, so no updates are lost, no posts remain pending
    and every score matches its row's current text. ``last_checked`` is the scoring time.
    """
    model = load_word_model(spark, data_dir)
    table = copy_posts_to_table(spark, data_dir)
    ingest_dir = new_temp_path(spark, "ingest")
    topic = FolderTopic.in_batches(
        read_input(spark, data_dir, "post_messages"), f"{ingest_dir}/topic", 3
    )
    ingest_query = Ingest(spark, ingest_dir, table).start(topic.stream(spark))
    try:
        scorer_table = open_post_table(spark, table.path)
        scoring.run_scoring_loop(
            scorer_table, model, pause_seconds, lambda: not ingest_query.isActive
        )
        ingest_query.awaitTermination()
    finally:
        ingest_query.stop()
    return table.read().select(*POST_KEY, "title", "text", "upvotes", *SCORE_COLUMNS)


def apply_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert an external classifier's logits to scores, update the table and return it.

    The latest valid output for each post overwrites any existing score. Outputs with an invalid
    key, timestamp or logits, or with no matching post, are quarantined.
    """
    table = copy_posts_to_table(spark, data_dir)
    quarantine = Quarantine.of_model_outputs(spark, new_temp_path(spark, "quarantine"))
    applied = scoring.apply_outputs(
        table, read_input(spark, data_dir, "model_outputs"), quarantine
    )
    change_log = applied.select(*POST_KEY, lit(True).alias("was_updated"))
    return join_change_log(table, change_log, was_updated=False).select(
        *POST_KEY, *SCORE_COLUMNS, "was_updated"
    )


def rescore_all_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all posts into a new table and count the label changes.

    This previews a new model while the existing table stays live. Returns one row per subreddit,
    old label (Unscored if there is no valid score) and new prediction.
    """
    model = load_word_model(spark, data_dir)
    target = DayTable(spark, new_temp_path(spark, "rescored"), POST, POST_KEY)
    return scoring.rescore(read_input(spark, data_dir, "posts"), model, target)


def score_with_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neural classifier's probability and label for each post."""
    model_paths = [
        input_path(data_dir, name) for name in ("model_tokens", "model_units")
    ]
    model = NetworkModel.load(spark, *model_paths)
    return classify(read_input(spark, data_dir, "posts"), model)


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post's title and body as a classifier input of at most 512 token ids.

    ``input_ids`` holds a start token, the first 510 words and an end token. ``n_tokens`` counts all
    words, and ``n_unknown`` counts the out-of-vocabulary words among the first 510.
    """
    return word.tokenize(
        read_input(spark, data_dir, "posts"), load_word_model(spark, data_dir)
    )


def score_long_posts_in_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full text of long posts in chunks to show the effect of truncation.

    Returns one row per post longer than 510 tokens, with the first chunk's probability, the
    maximum probability and the length-weighted mean across all chunks.
    """
    return word.score_in_chunks(
        read_input(spark, data_dir, "posts"), load_word_model(spark, data_dir)
    )


def explain_fake_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing tokens for each post the word model classifies as fake.

    A token's ``contribution`` is its weight times its number of occurrences, in log odds.
    """
    return word.explain_fakes(
        read_input(spark, data_dir, "posts"), load_word_model(spark, data_dir)
    )
