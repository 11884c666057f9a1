"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Pieces that fill a sequence need no packing or shuffle. The rest are hash-partitioned into pools of
a fixed mean size, and each pool is bin-packed by a single task using ``bin_completion``.
"""

import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from newsgauge.llm.batches import chunks
from newsgauge.llm.bin_completion import pack_sizes
from newsgauge.llm.columns import columns_except
from newsgauge.scratch import materialize

POOL_PIECES = 8192
STEPS_PER_POOL = 1_000_000

_PLACEMENT_FIELDS = [
    StructField("sequence_id", LongType()),
    StructField("offset", LongType()),
]


def split_into_pieces(
    encoded: DataFrame, capacity: int, end_id: int, with_ids: bool = True
) -> DataFrame:
    """Append ``end_id`` to ``ids`` and split into ``(doc_id, piece, start, length, ids_crc32, ids)``.

    A document longer than ``capacity`` tokens is split so that all pieces except the first are full.
    ``start`` is the piece's token offset in the document; the checksum covers little-endian 32-bit ids.
    Null or empty ids yield one piece containing ``end_id``. Use ``with_ids=False`` to plan a packing.
    """
    fields = (
        "piece: int, start: long, length: long, ids_crc32: long"
        + ", ids: array<int>" * with_ids
    )

    # Spark chains this UDF with the encoder in one call, so the ids do not pass through the JVM.
    @arrow_udf(f"array<struct<{fields}>>")
    def split_batch(token_lists: pa.Array) -> pa.Array:
        slices = chunks(token_lists.value_lengths().fill_null(0))
        return pa.concat_arrays(
            [
                _split_token_lists(token_lists[s], capacity, end_id, with_ids)
                for s in slices
            ]
        )

    doc_pieces = encoded.select("doc_id", split_batch("ids").alias("pieces"))
    return doc_pieces.select("doc_id", inline_outer("pieces"))


def pack(
    pieces: DataFrame,
    capacity: int,
    pool_pieces: int = POOL_PIECES,
    steps_per_pool: int = STEPS_PER_POOL,
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Sequence ids are arbitrary.
    ``steps_per_pool`` limits the search for a better packing than best fit, not which rows are packed.

    Every row is assigned once, including duplicates, and equal-length pieces are interchangeable. Rows
    whose length is null, below 1 or above ``capacity`` get null in both columns. Existing columns with
    these two names are replaced; all others are preserved.
    """
    # Materialize the generated ids so that a retried task sees the same pool.
    numbered = materialize(
        pieces.select(
            struct(
                *columns_except(pieces, [field.name for field in _PLACEMENT_FIELDS])
            ).alias("row"),
            col("length").cast("long"),
            monotonically_increasing_id().alias("number"),
        ),
        "pieces",
    )
    is_partial = coalesce(col("length").between(1, capacity - 1), lit(False))
    is_full = col("length") == capacity
    full_or_invalid = numbered.filter(~is_partial).withColumns(
        {
            "sequence_id": when(is_full, col("number")),
            "offset": when(is_full, 0).cast("long"),
        }
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.sort_by("number"), capacity, steps_per_pool)

    partial_pieces = numbered.filter(is_partial)
    n_pools = max(1, round(partial_pieces.count() / pool_pieces))
    packed = partial_pieces.groupBy(pmod(xxhash64("number"), n_pools)).applyInArrow(
        pack_pool, StructType([*numbered.schema, *_PLACEMENT_FIELDS])
    )
    return packed.unionByName(full_or_invalid).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_token_lists(
    token_lists: pa.ListArray, capacity: int, end_id: int, with_ids: bool
) -> pa.ListArray:
    n_tokens = token_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    ids = np.insert(
        token_lists.flatten().to_numpy(), np.cumsum(n_tokens), end_id
    ).astype("<i4", copy=False)
    piece_offsets = np.concatenate([[0], np.cumsum(n_tokens // capacity + 1)])
    row_index = np.repeat(np.arange(len(token_lists)), np.diff(piece_offsets))
    piece_index = np.arange(len(row_index)) - piece_offsets[row_index]
    end = n_tokens[row_index] % capacity + 1 + piece_index * capacity
    length = np.minimum(end, capacity)
    token_offsets = np.concatenate([[0], np.cumsum(length)])

    fields = {
        "piece": piece_index.astype(np.int32),
        "start": end - length,
        "length": length,
    }
    fields["ids_crc32"] = [
        zlib.crc32(ids[start:stop]) for start, stop in pairwise(token_offsets)
    ]
    if with_ids:
        fields["ids"] = pa.ListArray.from_arrays(token_offsets, ids)
    return pa.ListArray.from_arrays(
        piece_offsets, pa.record_batch(fields).to_struct_array()
    )


def _pack_pool(pool: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Add ``sequence_id`` and ``offset`` to a pool. A sequence's id is its first piece's ``number``."""
    lengths = pool["length"].to_pylist()
    piece_ids = pool["number"].to_numpy()
    rows_by_length = defaultdict(list)
    for row_index, length in enumerate(lengths):
        rows_by_length[length].append(row_index)

    sequence_ids = np.empty_like(piece_ids)
    offsets = np.empty_like(piece_ids)
    for sizes in pack_sizes(lengths, capacity, max_steps):
        sequence_id = piece_ids[rows_by_length[sizes[0]][-1]]
        offset = 0
        for size in sizes:
            row_index = rows_by_length[size].pop()
            sequence_ids[row_index], offsets[row_index] = sequence_id, offset
            offset += size
    return pool.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
