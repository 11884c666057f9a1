"""Batch size limits for text processing, which can use many times the input size in memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

CHUNK_SIZE = 4 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, CHUNK_SIZE * 7 // 8)


def chunks(sizes: pa.Array, limit: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices of total size at most ``limit``. An oversized row gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end
