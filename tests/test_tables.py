"""Tests for keyed, date-partitioned tables and the scratch directory."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, udf, when

from newsgauge import scratch
from newsgauge.operators import joins
from newsgauge.schemas import POST_KEY, STORED_POST
from newsgauge.sources import files, tables, turns
from newsgauge.sources.tables import (
    DELETED_COLUMN,
    DayTable,
    WriteResult,
    open_post_table,
)
from tests.builders import (
    SECONDS_PER_DAY,
    list_data_files,
    make_df,
    make_post,
    create_posts_table,
    values,
)
from tests.work import measured_work


@pytest.fixture
def table(spark, tmp_path):
    return create_posts_table(
        spark,
        tmp_path,
        [
            make_post("a", author="ann"),
            make_post("b", 5),
            make_post("c", SECONDS_PER_DAY),
        ],
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def make_updates_df(spark, *rows, columns=None):
    df = make_df(spark, list(rows), STORED_POST)
    return df.select(*POST_KEY, *columns) if columns else df


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    df = open_post_table(spark, str(tmp_path / "missing")).read()
    assert df.isEmpty()
    assert df.schema.simpleString() == STORED_POST.simpleString()


def test_upsert_replaces_by_key_and_preserves_other_partitions(
    spark, table, tmp_path, any_join
):
    other_partition_files = list_data_files(tmp_path / "post_date=2025-11-02")
    result = table.upsert(
        make_updates_df(
            spark, make_post("a", title="new"), make_post("a", 1, title="twin")
        )
    )
    assert result == WriteResult(2, ["2025-11-01"])
    assert values(table.read(), "post_id", "title", "author") == [
        ("a", "new", None),
        ("a", "twin", None),
        ("b", "rates held", None),
        ("c", "rates held", None),
    ]
    assert list_data_files(tmp_path / "post_date=2025-11-02") == other_partition_files


def test_partial_upsert_preserves_other_columns(spark, table, any_join):
    table.upsert(
        make_updates_df(
            spark,
            make_post("a", title=None),
            make_post("z", title="new"),
            columns=["title"],
        )
    )
    actual = values(table.read(["2025-11-01"]), "post_id", "title", "author")
    assert actual == [("a", None, "ann"), ("b", "rates held", None), ("z", "new", None)]


def test_upsert_appends_to_large_partition_unless_existing_key_is_updated(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_BYTES_PER_FILE", 1)
    files_to_keep, files_to_rewrite = (
        list_data_files(tmp_path / f"post_date=2025-11-0{day}") for day in (1, 2)
    )
    rows = [
        make_post("z", title="new"),
        make_post("c", SECONDS_PER_DAY, title="new"),
        make_post("y", SECONDS_PER_DAY, title="new"),
    ]
    table.upsert(make_updates_df(spark, *rows))
    assert files_to_keep < list_data_files(
        tmp_path
    ) and not files_to_rewrite & list_data_files(tmp_path)
    table.upsert(make_updates_df(spark, *rows))
    assert values(table.read().filter("title = 'new'"), "post_id") == ["c", "y", "z"]
    assert table.read().count() == 5


def test_growing_partition_is_split_and_update_rewrites_only_affected_slice(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SLICE_BYTES", 60_000)
    rows = [
        make_post(f"p{n:03}", 400 * n, text=os.urandom(500).hex()) for n in range(200)
    ]
    table = create_posts_table(spark, tmp_path, rows[::10])
    assert len(list_data_files(tmp_path)) == 1
    table.upsert(make_updates_df(spark, *rows))
    files_before = list_data_files(tmp_path)
    assert len(files_before) > 3 and all(
        path.stat().st_size <= 60_000 for path in files_before
    )

    table.update(
        make_updates_df(spark, {**rows[70], "upvotes": 1}, columns=["upvotes"])
    )
    table.update(
        make_updates_df(spark, rows[199]).withColumn(DELETED_COLUMN, lit(True))
    )
    assert len(files_before - list_data_files(tmp_path)) == 2
    expected = [(f"p{n:03}", 1 if n == 70 else None) for n in range(199)]
    assert values(table.read(["2025-11-01"]), "post_id", "upvotes") == expected
    assert values(
        table.matching(make_updates_df(spark, rows[70], make_post("z"))), "upvotes"
    ) == [1]
    onward_ids = values(
        table.around(make_updates_df(spark, rows[120]), onward=True), "post_id"
    )
    assert "p060" < onward_ids[0] <= "p120" and onward_ids[-1] == "p198"

    table.write(make_updates_df(spark, make_post("y", 70_000)))
    assert values(table.read(), "post_id") == ["y"]
    table.replace_days(make_updates_df(spark, make_post("z", 5000)), ["2025-11-01"])
    assert values(table.read(), "post_id") == ["z"]


@pytest.fixture
def four_days(spark, tmp_path, monkeypatch):
    """Create four 500-post partitions treated as large, and limit broadcasts to a few dozen keys."""
    monkeypatch.setattr(tables, "MIN_BYTES_PER_FILE", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1200)
    rows = [
        make_post(f"p{n:04}", n % 4 * SECONDS_PER_DAY + n, author="ann", upvotes=0)
        for n in range(2000)
    ]
    return create_posts_table(spark, tmp_path / "posts", rows), rows


@pytest.mark.parametrize(
    ("method", "columns"),
    [("upsert", None), ("upsert", ["upvotes"]), ("update", ["upvotes"])],
)
def test_updates_over_broadcast_limit_do_not_shuffle_existing_rows(
    spark, four_days, tmp_path, method, columns
):
    table, rows = four_days
    updated_rows = [{**row, "upvotes": 1} for row in rows[::51]]
    new_rows = [
        make_post("y", 7, upvotes=1),
        make_post("z", 9 * SECONDS_PER_DAY, upvotes=1),
    ]
    with measured_work(spark, tmp_path, broadcast_by_estimate=False) as metrics:
        result = getattr(table, method)(
            make_updates_df(spark, *updated_rows, *new_rows, columns=columns)
        )

    expected = [(row["post_id"], "ann", int(n % 51 == 0)) for n, row in enumerate(rows)]
    expected_inserts = [("y", None, 1), ("z", None, 1)] if method == "upsert" else []
    assert (
        values(table.read(), "post_id", "author", "upvotes")
        == expected + expected_inserts
    )
    assert result.n_rows == 42
    assert metrics.rows_shuffled < 250
    for path in list_data_files(table.path):
        post_times = pq.read_table(path)["post_time"].to_pylist()
        assert post_times == sorted(post_times)


def test_self_referencing_updates_apply_once_per_batch(four_days):
    table, _ = four_days
    # The updates to the first partition alone exceed the broadcast limit.
    selected_df = table.read().filter(
        "post_date = '2025-11-01' OR int(substr(post_id, 2)) % 31 = 0"
    )
    new_upvotes_df = table.read().agg((F.max("upvotes") + 1).alias("upvotes"))
    table.update(selected_df.select(*POST_KEY).crossJoin(new_upvotes_df))
    expected = [(f"p{n:04}", int(n % 4 == 0 or n % 31 == 0)) for n in range(2000)]
    assert values(table.read(), "post_id", "upvotes") == expected


def test_upsert_can_be_retried_after_failure_between_batches(
    spark, four_days, monkeypatch
):
    table, rows = four_days
    updates_df = make_updates_df(
        spark, *[{**row, "upvotes": 1} for row in rows[::51]], make_post("z", upvotes=1)
    )
    remaining_saves = [table._save]
    monkeypatch.setattr(table, "_save", lambda *args: remaining_saves.pop()(*args))
    with pytest.raises(IndexError):
        table.upsert(updates_df)
    open_post_table(spark, table.path).upsert(updates_df)
    expected = [(f"p{n:04}", int(n % 51 == 0)) for n in range(2000)]
    assert values(table.read(), "post_id", "upvotes") == [*expected, ("z", 1)]


@pytest.mark.parametrize("method", ["write", "upsert"])
def test_large_new_partition_is_sliced_on_first_write(
    spark, tmp_path, monkeypatch, method
):
    monkeypatch.setattr(tables, "MAX_SLICE_BYTES", 60_000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 60_000)
    rows = [
        make_post("a"),
        *[
            make_post(f"p{n:03}", SECONDS_PER_DAY + n, text=os.urandom(250).hex())
            for n in range(400)
        ],
    ]
    table = create_posts_table(
        spark, tmp_path / "posts", rows[:1] if method == "upsert" else []
    )
    with measured_work(spark, tmp_path) as metrics:
        getattr(table, method)(make_updates_df(spark, *rows))
    # An upsert materializes its updates before applying them, so each row is written twice.
    assert metrics.rows_written == len(rows) * (2 if method == "upsert" else 1)
    assert all(path.stat().st_size <= 60_000 for path in list_data_files(table.path))
    assert values(table.matching(make_updates_df(spark, *rows)), "post_id") == [
        row["post_id"] for row in rows
    ]


def test_repeated_lookup_maps_keys_to_slices_in_one_pass(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SLICE_BYTES", 60_000)
    rows = [make_post(f"p{n:03}", n, text=os.urandom(250).hex()) for n in range(400)]
    table = create_posts_table(spark, tmp_path / "posts", rows)
    keys_df = table.read()
    table.matching(keys_df)
    with measured_work(spark, tmp_path) as metrics:
        matched_df = table.matching(keys_df)
    assert metrics.rows_read == len(rows)
    assert matched_df.count() == len(rows)


def test_upsert_picks_up_slices_split_by_another_writer(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SLICE_BYTES", 60_000)
    rows = [make_post(f"p{n:03}", n, text=os.urandom(250).hex()) for n in range(800)]
    for batch in (rows[:400], rows[400:]):
        open_post_table(spark, table.path).upsert(make_updates_df(spark, *batch))
        table.upsert(make_updates_df(spark, {**batch[-1], "title": "new"}))
    assert values(table.read().filter("title = 'new'"), "post_id") == ["p399", "p799"]
    assert table.read().count() == len(rows) + 3


@pytest.mark.parametrize("order", [1, -1])
def test_upsert_rejects_mismatched_slicing_scheme(spark, tmp_path, order):
    path = str(tmp_path)
    original_table, mismatched_table = [
        open_post_table(spark, path),
        DayTable(spark, path, STORED_POST, POST_KEY),
    ][::order]
    original_table.upsert(make_updates_df(spark, make_post("a")))
    with pytest.raises(ValueError, match="sliced"):
        mismatched_table.upsert(make_updates_df(spark, make_post("b", SECONDS_PER_DAY)))


def test_concurrent_writers_do_not_lose_rows(spark, table):
    def add_posts(writer_id: str) -> None:
        writer_table = open_post_table(spark, table.path)
        for n in range(3):
            writer_table.upsert(make_updates_df(spark, make_post(f"{writer_id}{n}")))

    with ThreadPoolExecutor() as pool:
        list(pool.map(add_posts, "xy"))
    assert values(table.read(), "post_id") == "a b c x0 x1 x2 y0 y1 y2".split()


def test_lock_timeout_raises_and_leaves_table_unchanged(spark, table, monkeypatch):
    monkeypatch.setattr(turns, "LEASE_SECONDS", 2)
    monkeypatch.setattr(turns, "PATIENCE_SECONDS", 3)
    with table.turn, pytest.raises(turns.LockTimeoutError):
        open_post_table(spark, table.path).upsert(
            make_updates_df(spark, make_post("z"))
        )
    assert values(table.read(), "post_id") == ["a", "b", "c"]


def test_expired_lease_of_crashed_writer_is_ignored_and_not_deleted(
    spark, table, tmp_path
):
    lease_file = tmp_path / "_writers" / "crashed"
    lease_file.touch()
    os.utime(lease_file, (0, 0))
    assert table.upsert(make_updates_df(spark, make_post("z"))).n_rows == 1
    assert list(lease_file.parent.iterdir()) == [lease_file]


def inject_renewal_failures(monkeypatch, n_failures: int) -> None:
    """Simulate a storage outage by failing the next ``n_failures`` lease file writes."""
    original_touch = turns._Claim._touch
    failures = [Py4JError("storage unavailable")] * n_failures

    def flaky_touch(lease) -> None:
        if failures:
            raise failures.pop()
        original_touch(lease)

    monkeypatch.setattr(turns._Claim, "_touch", flaky_touch)


def test_write_with_expired_lease_raises_and_leaves_table_unchanged(
    spark, table, monkeypatch
):
    monkeypatch.setattr(turns, "LEASE_SECONDS", 1)
    with pytest.raises(turns.LockLostError), table.turn:
        inject_renewal_failures(monkeypatch, 4)
        time.sleep(1.6)
        table.upsert(make_updates_df(spark, make_post("z")))
    assert values(table.read(), "post_id") == ["a", "b", "c"]


def test_lease_survives_one_failed_renewal(spark, table, monkeypatch):
    monkeypatch.setattr(turns, "LEASE_SECONDS", 2)
    monkeypatch.setattr(turns, "PATIENCE_SECONDS", 0)
    with table.turn:
        inject_renewal_failures(monkeypatch, 1)
        time.sleep(2.5)
        with pytest.raises(turns.LockTimeoutError):
            open_post_table(spark, table.path).upsert(
                make_updates_df(spark, make_post("z"))
            )


def test_update_does_not_insert_rows(spark, table, any_join):
    rows = [
        make_post(post_id, offset_seconds, upvotes=1)
        for post_id, offset_seconds in [("a", 0), ("z", 0), ("a", 9 * SECONDS_PER_DAY)]
    ]
    table.update(make_updates_df(spark, *rows, columns=["upvotes"]))
    assert values(table.read(), "post_id", "upvotes") == [
        ("a", 1),
        ("b", None),
        ("c", None),
    ]


def test_empty_upsert_writes_nothing(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    assert table.upsert(make_updates_df(spark)) == WriteResult(0, [])
    assert list_data_files(tmp_path) == files_before


def test_partition_reads_as_empty_after_last_row_is_deleted(spark, table):
    table.update(
        make_updates_df(
            spark, make_post("a"), make_post("c", SECONDS_PER_DAY)
        ).withColumn(DELETED_COLUMN, lit(True))
    )
    assert values(spark.read.parquet(table.path), "post_id") == ["b"]
    assert table.read(["2025-11-02"]).isEmpty()


def test_insert_new_appends_each_key_once(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        table.insert_new(
            make_updates_df(spark, make_post("a"), make_post("z"), make_post("z"))
        )
    actual = values(table.read(), "post_id", "author")
    assert actual == [("a", "ann"), ("b", None), ("c", None), ("z", None)]
    assert files_before < list_data_files(tmp_path)


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = when(col("post_id") == "c", raise_error("disk full")).otherwise(
        "new"
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.write(table.read().withColumn("title", failing_expr))
    assert values(table.read(), "title") == ["rates held"] * 3


def test_overwrite_succeeds_after_task_retries(table, tmp_path_factory):
    failures_dir = tmp_path_factory.mktemp("failures")

    @udf("string")
    def fail_on_first_attempt(post_id):
        if TaskContext.get().attemptNumber() == 0:
            (failures_dir / post_id).touch()
            raise OSError("executor lost")
        return post_id

    table.write(table.read().withColumn("title", fail_on_first_attempt("post_id")))
    assert any(failures_dir.iterdir())
    assert values(table.read(), "title") == ["a", "b", "c"]


def test_merge_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, table, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_save = table._save

    def drop_executor_state_and_save(df, mode):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_save(df, mode)

    monkeypatch.setattr(table, "_save", drop_executor_state_and_save)
    table.update(
        table.read().groupBy(*POST_KEY).agg(count("*").cast("int").alias("upvotes"))
    )
    assert values(table.read(), "upvotes") == [1, 1, 1]


def test_read_by_date_prunes_other_partitions(table):
    assert all(
        "post_date=2025-11-02" in path
        for path in table.read(["2025-11-02"]).inputFiles()
    )


def test_exclude_files_prunes_plan_and_skips_scan_when_no_files_remain(table):
    remaining_df = files.exclude_files(
        table.read(), files.get_input_files(table.read(["2025-11-02"]))
    )
    assert values(remaining_df, "post_id") == ["a", "b"]
    assert (
        "2025-11-02"
        not in remaining_df._jdf.queryExecution().optimizedPlan().toString()
    )
    empty_df = files.exclude_files(table.read(), files.get_input_files(table.read()))
    assert "FileScan" not in empty_df._jdf.queryExecution().executedPlan().toString()


def test_files_are_sorted_by_key_after_writes_and_updates(spark, tmp_path):
    rows = [
        make_post(post_id, offset_seconds)
        for offset_seconds in (7, SECONDS_PER_DAY + 1, 3, SECONDS_PER_DAY)
        for post_id in "béaB"
    ]
    table = create_posts_table(spark, tmp_path, rows)
    table.update(
        make_updates_df(spark, make_post("a", 7, upvotes=1), columns=["upvotes"])
    )
    for path in list_data_files(tmp_path):
        keys = [
            (row["post_time"], row["post_id"])
            for row in pq.read_table(path).to_pylist()
        ]
        assert len(keys) == 8
        assert keys == sorted(keys)


def test_scratch_tables_are_stored_in_shared_directory_until_released(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "of another job").touch()
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        Path(urlparse(path).path).is_relative_to(tmp_path)
        for path in materialized_df.inputFiles()
    )
    scratch.release(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert scratch.shared_root(configured_session) == "hdfs:///shared"
