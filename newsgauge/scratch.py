"""Temporary storage for intermediate results that must survive executor loss.

Results are written to a per-process subdirectory of the shared directory configured by
``spark.checkpoint.dir``.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from newsgauge.sources.files import resolve_hadoop_path

_PROCESS_FOLDER_NAME = f"newsgauge-{uuid.uuid4().hex}"
_tracked_folders: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's temporary directory."""
    process_dir = f"{shared_root(spark)}/{_PROCESS_FOLDER_NAME}"
    _tracked_folders.add(process_dir)
    return f"{process_dir}/{label}-{uuid.uuid4().hex[:12]}"


def list_temp_folders() -> list[str]:
    """List this process's temporary directories that have not been released yet."""
    return sorted(_tracked_folders)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to shared storage and read them back to truncate the lineage."""
    return _write_and_read(rows, new_temp_path(rows.sparkSession, label))


@contextmanager
def temporary(rows: DataFrame, label: str = "rows") -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so long-running services don't leak them."""
    path = new_temp_path(rows.sparkSession, label)
    try:
        yield _write_and_read(rows, path)
    finally:
        _delete_temp_folder(rows.sparkSession, path)


def release(spark: SparkSession) -> None:
    """Delete this process's temporary directories, invalidating any DataFrames that read them."""
    while _tracked_folders:
        _delete_temp_folder(spark, _tracked_folders.pop())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_temp_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
