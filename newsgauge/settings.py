"""Data locations and service configuration for a deployment, loaded from a TOML file."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from newsgauge.functions.scores import FAKE_CLASS
from newsgauge.models.naive_bayes import load_trained
from newsgauge.models.network import NetworkModel
from newsgauge.models.scorer import Scorer
from newsgauge.models.transformer import TransformerModel
from newsgauge.models.word import WordModel
from newsgauge.operators.listings import POSTS_PER_POLL, WATCHED_SUBREDDITS
from newsgauge.schemas import LISTING
from newsgauge.sources.cassandra import CassandraPostTable
from newsgauge.sources.files import stream_files
from newsgauge.sources.inputs import input_path
from newsgauge.sources.tables import PostStore, open_post_table
from newsgauge.sources.topics import FolderTopic, KafkaTopic


@dataclass(frozen=True)
class Settings:
    """Settings for the collect, ingest and score stages.

    Attributes:
        listings: Landing directory for poll results, stored as ``listings_format`` files.
        topic: A directory, or ``kafka://host:port[,host:port]/name``.
        posts: A directory, or ``cassandra://keyspace/table``.
        state: Shared directory for checkpoints, seen IDs, counts and quarantine tables.
        model: Path to the classifier; see ``load_model``.
        posts_per_poll: Maximum posts to keep per poll, newest first; 0 means no limit.
        keep_scores: Whether a post that is resent with unchanged text keeps its score.
        records_per_batch: Maximum records per micro-batch for a Kafka topic.
        files_per_batch: Maximum files per micro-batch for a file-based topic. Not applied to polls.
    """

    listings: str
    topic: str
    posts: str
    state: str
    model: str
    model_kind: str = "word"
    listings_format: str = "parquet"
    subreddits: Sequence[str] = WATCHED_SUBREDDITS
    posts_per_poll: int = POSTS_PER_POLL
    keep_scores: bool = False
    fake_class: int = FAKE_CLASS
    interval_seconds: int = 20
    retry_delay_seconds: float = 120
    records_per_batch: int | None = None
    files_per_batch: int | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    def read_listings(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(
            self.listings, self.listings_format, LISTING, recursiveFileLookup=True
        )

    def stream_listings(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.listings, LISTING, self.listings_format)

    def open_topic(self) -> FolderTopic | KafkaTopic:
        if not self.topic.startswith("kafka://"):
            return FolderTopic(self.topic, self.files_per_batch)
        bootstrap_servers, topic_name = self.topic.removeprefix("kafka://").split("/")
        return KafkaTopic(
            bootstrap_servers, topic_name, self.records_per_batch, self.kafka_options
        )

    def open_posts(self, spark: SparkSession) -> PostStore:
        if not self.posts.startswith("cassandra://"):
            return open_post_table(spark, self.posts)
        keyspace, table_name = self.posts.removeprefix("cassandra://").split("/")
        return CassandraPostTable(spark, keyspace, table_name)

    def load_model(self, spark: SparkSession) -> Scorer:
        """Load ``model`` according to ``model_kind``.

        ``word`` expects a token table, ``network`` a data directory with ``model_tokens`` and
        ``model_units``, ``trained`` the output of ``naive_bayes.train``, ``transformer`` a directory
        with a tokenizer and weights, and ``transformer-table`` a table containing those files.
        """
        match self.model_kind:
            case "word":
                return WordModel.load(spark, self.model)
            case "network":
                table_paths = [
                    input_path(self.model, name)
                    for name in ("model_tokens", "model_units")
                ]
                return NetworkModel.load(spark, *table_paths)
            case "trained":
                return load_trained(spark, self.model)
            case "transformer":
                return TransformerModel.load(spark, self.model, self.fake_class)
            case "transformer-table":
                return TransformerModel.from_table(spark, self.model, self.fake_class)
        raise ValueError(f"Unknown model_kind {self.model_kind!r}")
