"""Tests for the Kafka and Cassandra adapters that run without either service.

A fake data source replaces the Kafka connector, and Spark's built-in catalog replaces the
Cassandra connector. These tests do not verify that the real connectors accept the same input.
"""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)
from newsgauge.schemas import POST_KEY, RECORD, STORED_POST
from newsgauge.sources.cassandra import CATALOG_CLASS, CassandraPostTable
from newsgauge.sources.tables import DELETED_COLUMN, WriteResult, open_post_table
from newsgauge.sources.topics import KafkaTopic
from newsgauge.streaming.ingest import Ingest
from tests.builders import SECONDS_PER_DAY, make_df, make_post, values


@pytest.fixture
def kafka_session(spark, monkeypatch):
    class EchoReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield None, json.dumps(self.options).encode(), 3, 2**32, None

        def write(self, rows):
            messages = [
                {name: value.decode() for name, value in row.asDict().items()}
                for row in rows
            ]
            Path(self.options["echo"]).write_text(json.dumps([self.options, messages]))
            return WriterCommitMessage()

    class FileStreamReader(DataSourceStreamReader):
        """Read each line of the subscribed file as a record, using the line index as its offset."""

        def __init__(self, options):
            self.log = Path(options["subscribe"])
            self.first = (
                0
                if options["startingOffsets"] == "earliest"
                else self.latestOffset()["at"]
            )

        def initialOffset(self):
            return {"at": self.first}

        def latestOffset(self):
            return {"at": len(self.log.read_bytes().splitlines())}

        def partitions(self, start, end):
            return [InputPartition(range(start["at"], end["at"]))]

        def read(self, partition):
            lines = self.log.read_bytes().splitlines()
            return (
                (None, lines[offset], 0, offset, datetime.fromtimestamp(offset, UTC))
                for offset in partition.value
            )

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return EchoReaderWriter(self.options)

        def streamReader(self, schema):
            return FileStreamReader(self.options)

        def writer(self, schema, overwrite):
            return EchoReaderWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "newsgauge.sources.topics.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    return spark


def test_kafka_read_starts_at_earliest_and_includes_partition_and_offset(kafka_session):
    records_df = KafkaTopic("broker.invalid:9092", "posts").read(kafka_session)
    assert records_df.schema.simpleString() == RECORD.simpleString()
    [row] = records_df.collect()
    assert (row.msg_partition, row.msg_offset) == (3, 2**32)
    assert json.loads(row.value) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "posts",
        "startingoffsets": "earliest",
        "minpartitions": str(kafka_session.sparkContext.defaultParallelism),
    }


def test_kafka_stream_ingest_resumes_after_restart(kafka_session, tmp_path):
    topic = KafkaTopic("broker.invalid:9092", str(tmp_path / "log"))
    table = open_post_table(kafka_session, str(tmp_path / "posts"))
    lines = [
        json.dumps({"id": post_id, "created_utc": 5, "upvotes": n})
        for n, post_id in enumerate("abac")
    ]
    for n_sent in (2, 5):
        (tmp_path / "log").write_text("\n".join([*lines, "cut off {"][:n_sent]))
        job = Ingest(kafka_session, str(tmp_path / "ingest"), table)
        job.run(topic.stream(kafka_session))
    assert values(table.read(), "post_id", "upvotes") == [("a", 2), ("b", 1), ("c", 3)]
    assert values(job.counts.read(), "batch_id", "n_records") == [
        (0, 2),
        (1, 1),
        (1, 2),
    ]


def test_kafka_messages_are_published_without_a_key(kafka_session, tmp_path):
    topic = KafkaTopic(
        "broker.invalid:9092", "posts", options={"echo": str(tmp_path / "sent")}
    )
    topic.publish(
        kafka_session.range(0, 1, 1, 1).select(lit(b"{}").alias("value")), "first"
    )
    options, messages = json.loads((tmp_path / "sent").read_text())
    assert (options["topic"], messages) == ("posts", [{"value": "{}"}])


def test_cassandra_table_is_partitioned_by_day_and_clustered_by_time_and_id(
    spark, monkeypatch
):
    statements = []
    session = spark.newSession()
    monkeypatch.setattr(session, "sql", statements.append)
    monkeypatch.setattr(
        session, "table", lambda name: make_df(spark, [], STORED_POST).drop("url")
    )
    CassandraPostTable(session, "news", "posts").create()
    assert session.conf.get("spark.sql.catalog.cassandra") == CATALOG_CLASS
    for statement in statements:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    keyspace_ddl, table_ddl, alter_ddl = statements
    assert "IF NOT EXISTS" in keyspace_ddl and "IF NOT EXISTS" in table_ddl
    assert (
        "PARTITIONED BY (post_date)" in table_ddl
        and "'post_time.asc,post_id.asc'" in table_ddl
    )
    assert alter_ddl.endswith("ADD COLUMNS (url string)")


def test_cassandra_update_writes_only_given_columns_for_existing_keys(
    spark, monkeypatch
):
    written_rows = []
    existing_df = make_df(
        spark, [make_post("a"), make_post("b", SECONDS_PER_DAY)], STORED_POST
    )
    session = spark.newSession()
    monkeypatch.setattr(session, "table", lambda name: existing_df)
    table = CassandraPostTable(session, "news", "posts")
    monkeypatch.setattr(table, "_append", lambda df: written_rows.extend(df.collect()))

    updates_df = make_df(
        spark, [make_post("a", upvotes=1), make_post("b")], STORED_POST
    ).select(*POST_KEY, "upvotes")
    assert table.update(updates_df) == WriteResult(1, ["2025-11-01"])
    assert [(row.post_id, row.upvotes, len(row)) for row in written_rows] == [
        ("a", 1, 4)
    ]
    assert values(table.read(["2025-11-02"]), "post_id") == ["b"]
    with pytest.raises(NotImplementedError):
        table.upsert(updates_df.withColumn(DELETED_COLUMN, lit(True)))
