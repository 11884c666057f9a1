"""Builders for small test inputs. All posts, names and addresses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from newsgauge.schemas import STORED_POST
from newsgauge.sources.tables import open_post_table

START = datetime(2025, 11, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_epoch_seconds(seconds: float) -> float:
    return START.timestamp() + seconds


def make_post(post_id: str, seconds: int = 0, **columns) -> dict:
    """Build a pending post created the given number of seconds after ``START``."""
    key = {
        "post_id": post_id,
        "post_time": at(seconds),
        "post_date": at(seconds).date(),
    }
    return {
        **key,
        "title": "rates held",
        "subreddit": "news",
        "prob_fake": -1.0,
        **columns,
    }


def make_record(
    offset: int,
    post_id: str = "a",
    seconds: float = 0,
    *,
    sent=None,
    partition=0,
    **fields,
):
    """Build a topic record for a post. By default, message timestamps follow offset order."""
    message = {"id": post_id, "created_utc": to_epoch_seconds(seconds), **fields}
    return make_raw_record(offset, json.dumps(message).encode(), sent, partition)


def make_raw_record(offset: int, value: bytes | None, sent=None, partition=0) -> dict:
    sent_at = at(offset if sent is None else sent)
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": sent_at,
        "value": value,
    }


def make_listing(poll_seq: int, post_id: str, seconds: float = 0, **columns) -> dict:
    base_row = {
        "poll_seq": poll_seq,
        "polled_at": at(poll_seq),
        "id": post_id,
        "subreddit": "news",
    }
    return {
        **base_row,
        "title": "rates held",
        "created_utc": to_epoch_seconds(seconds),
        **columns,
    }


def make_arrow_table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows: list[dict], schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(table_dir: Path, rows: list[dict], schema) -> None:
    """Add one Parquet file to ``table_dir``."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def create_posts_table(spark, table_dir: Path, rows: list[dict]):
    table = open_post_table(spark, str(table_dir))
    table.write(make_df(spark, rows, STORED_POST))
    return table


def values(df, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    table = df.select(*columns).toArrow()
    rows = list(zip(*[column.to_pylist() for column in table.columns]))
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(table_dir) -> set[Path]:
    """Return the Parquet files under ``table_dir``. Spark gives a rewritten file a new name."""
    return set(Path(table_dir).rglob("*.parquet"))
