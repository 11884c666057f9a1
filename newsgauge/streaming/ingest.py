"""Ingest messages from the topic into the post table, optionally scoring them as they arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from newsgauge.functions.scores import is_pending
from newsgauge.jobs.loading import preserve_unchanged_scores
from newsgauge.jobs.scoring import compute_timestamped_scores, with_scores
from newsgauge.models.scorer import Scorer
from newsgauge.operators import messages
from newsgauge.operators.joins import broadcast_if_small, estimate_row_bytes
from newsgauge.schemas import ARRIVAL_ORDER, DATE, LONG, POST_KEY, schema
from newsgauge.scratch import cached
from newsgauge.sources.batch_log import BatchLog
from newsgauge.sources.quarantine import Quarantine
from newsgauge.sources.tables import KEY_EXISTS_COLUMN, PostStore, count_rows_per_day
from newsgauge.streaming.job import StreamJob

log = logging.getLogger(__name__)


def filter_newer_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop incoming posts whose stored row came from the same message or a later one.

    ``KEY_EXISTS_COLUMN`` flags the remaining posts that replace a stored row.
    """
    arrival = struct(*ARRIVAL_ORDER)
    # Stored keys are almost unique. Aggregating after the shuffle needs no sort beyond the join's.
    stored_by_key = stored.repartition(*POST_KEY).groupBy(*POST_KEY)
    stored_arrivals = stored_by_key.agg(
        F.max(when(isnotnull("msg_time"), arrival)).alias("stored_arrival"),
        lit(True).alias(KEY_EXISTS_COLUMN),
    )
    return (
        incoming.join(stored_arrivals, POST_KEY, "left")
        .filter(isnull("stored_arrival") | (arrival > col("stored_arrival")))
        .select(
            *incoming.columns, isnotnull(KEY_EXISTS_COLUMN).alias(KEY_EXISTS_COLUMN)
        )
    )


class Ingest(StreamJob):
    """Upsert valid messages as pending posts and quarantine invalid records.

    The most recently sent message is kept for each key, regardless of which batch it arrives in.
    With ``keep_scores``, a post that is resent with unchanged text keeps its score. ``counts`` logs
    each batch's record count per post date, with a null date for rejected records.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        table: PostStore,
        keep_scores: bool = False,
    ):
        super().__init__(spark, base_path)
        self.table = table
        self.keep_scores = keep_scores
        self.quarantine = Quarantine.of_records(spark, f"{base_path}/quarantine")
        self.counts = BatchLog(
            spark, f"{base_path}/counts", schema(post_date=DATE, n_records=LONG)
        )
        table.create()

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.validate_records(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            daily_counts = count_rows_per_day(batch)
            n_records = sum(daily_counts.values())
            n_rejected = daily_counts.get(None, 0)
            if not n_records:
                return
            if n_rejected:
                self.quarantine.add(messages.filter_rejected(batch))
            if n_records > n_rejected:
                self.consume(messages.filter_accepted(batch), batch_id)
        count_rows = [
            {"post_date": day, "n_records": count}
            for day, count in daily_counts.items()
        ]
        self.counts.write_values(batch_id, count_rows)
        log.info(
            "Ingest batch %d held %d records, %d rejected",
            batch_id,
            n_records,
            n_rejected,
        )

    def consume(self, valid_messages: DataFrame, batch_id: int) -> None:
        """Convert one batch's valid messages to posts and store them."""
        with self.table.turn:
            stored = self.table.matching(valid_messages)
            posts = filter_newer_than_stored(
                messages.get_latest_posts(valid_messages), stored
            )
            self.store(
                preserve_unchanged_scores(posts, stored) if self.keep_scores else posts,
                batch_id,
            )

    def store(self, posts: DataFrame, batch_id: int) -> None:
        self.table.upsert(posts)


class ScoringIngest(Ingest):
    """An ingest job that scores posts before storing them, so that each is written only once."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        table: PostStore,
        scorer: Scorer,
        keep_scores: bool = False,
    ):
        super().__init__(spark, base_path, table, keep_scores)
        self.scorer = scorer

    def store(self, posts: DataFrame, batch_id: int) -> None:
        pending = posts.filter(is_pending())
        with cached(posts), cached(
            compute_timestamped_scores(pending, self.scorer)
        ) as scores:
            n_scored, n_bytes = scores.agg(
                F.count("*"), F.sum(estimate_row_bytes(scores.schema))
            ).first()
            scored = with_scores(pending, broadcast_if_small(scores, n_bytes or 0))
            self.table.upsert(scored.unionByName(posts.filter(~is_pending())))
        log.info("Ingest batch %d scored %d posts", batch_id, n_scored)
