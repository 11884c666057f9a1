"""Read landed polls and publish one JSON message for each new post."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsgauge.functions.message_json import encode_message
from newsgauge.operators import listings
from newsgauge.schemas import LONG, STRING, schema
from newsgauge.scratch import cached
from newsgauge.sources.layout import range_key_from_id
from newsgauge.sources.tables import KeyedTable
from newsgauge.sources.topics import FolderTopic, KafkaTopic
from newsgauge.streaming.job import StreamJob

log = logging.getLogger(__name__)

_SEEN_ID_SCHEMA = schema(id=STRING, batch_id=LONG)


class Collector(StreamJob):
    """Publish each post id once, using its earliest poll. The input is a stream of complete polls.

    Each batch should read all available files, so that the result does not depend on how polls are
    split across them. Published ids are persisted in a table and survive restarts. Set
    ``posts_per_poll=None`` to include every listed post instead of only the newest.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        topic: FolderTopic | KafkaTopic,
        subreddits: Sequence[str] = listings.WATCHED_SUBREDDITS,
        posts_per_poll: int | None = listings.POSTS_PER_POLL,
    ):
        super().__init__(spark, base_path)
        self.topic = topic
        self.subreddits = subreddits
        self.posts_per_poll = posts_per_poll
        self.seen = KeyedTable(
            spark, f"{base_path}/seen", _SEEN_ID_SCHEMA, ["id"], range_key_from_id("id")
        )
        topic.create(spark)

    def transform(self, stream: DataFrame) -> DataFrame:
        return listings.filter_watched_subreddits(stream, self.subreddits)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        first_seen_posts = listings.get_first_seen_posts(batch, self.posts_per_poll)
        with cached(listings.to_messages(first_seen_posts)) as candidates:
            n_candidates = candidates.count()
            if n_candidates == 0:
                return
            already_published = self.seen.matching(candidates).filter(
                col("batch_id") < batch_id
            )
            self._publish(
                candidates.join(already_published, "id", "left_anti"), batch_id
            )
        log.info("Collector batch %d listed %d distinct posts", batch_id, n_candidates)

    def _publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish messages before recording their ids, so that a crash in between loses no posts."""
        # The query id survives restarts, so with the batch id it uniquely identifies a batch across retries.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.topic.publish(
            messages.select(encode_message().alias("value")), f"{query_id}.{batch_id}"
        )
        self.seen.upsert(messages.select("id", lit(batch_id).alias("batch_id")))
