"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import re
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, substring_index
from pyspark.sql.types import StructType

_LISTING_PARALLELISM = 8

# Spark formats path prefixes inconsistently, so identify a table's files by partition, slice and name.
_FILE_LISTING_DEPTH = 3


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents, leaving an existing directory unchanged."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total bytes under ``path``, or ``(0, 0)`` if it does not exist."""
    return _get_content_summary(*resolve_hadoop_path(spark, path))


def get_folder_sizes(
    spark: SparkSession, path: str, names: Collection[str]
) -> dict[str, tuple[int, int]]:
    """Fetch the file count and total bytes of each named subdirectory of ``path`` in parallel."""
    fs, parent = resolve_hadoop_path(spark, path)
    with ThreadPoolExecutor(_LISTING_PARALLELISM) as pool:
        sizes = pool.map(
            lambda name: _get_content_summary(fs, parent.suffix(f"/{name}")), names
        )
        return dict(zip(names, sizes))


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the partition values from the ``column=value`` directories under ``path``."""
    prefix = f"{column}="
    names = list_names(spark, path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def get_input_files(df: DataFrame) -> set[str]:
    """Return the path suffixes of the files ``df`` reads, or an empty set if it is not file-backed."""
    return {
        "/".join(path.split("/")[-_FILE_LISTING_DEPTH:]) for path in df.inputFiles()
    }


def input_file_column() -> Column:
    """Return each row's source file in the same format as ``get_input_files``."""
    return substring_index(input_file_name(), "/", -_FILE_LISTING_DEPTH)


def exclude_files(df: DataFrame, excluded: set[str]) -> DataFrame:
    """Prune the ``excluded`` files from the scan of ``df`` so they are never opened.

    The plan lists the remaining files and skips the scan entirely if there are none. Spark also
    re-evaluates the predicate for every row that reaches it, so apply cheaper filters first.
    """
    input_files = get_input_files(df)
    if input_files.isdisjoint(excluded):
        return df
    return df.filter(
        substring_index("_metadata.file_path", "/", -_FILE_LISTING_DEPTH).isin(
            input_files - excluded
        )
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and new files under a directory, oldest first."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def _get_content_summary(fs, hadoop_path) -> tuple[int, int]:
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()
