import random
import struct
import zlib
from collections import defaultdict
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from newsgauge.llm import packing
from newsgauge.llm.bin_completion import best_fit_decreasing, pack_sizes


def compute_optimal_bin_count(sizes, capacity):
    """Return the minimum bin count over all piece orderings, memoizing the best result per subset."""

    @cache
    def solve_subset(subset_mask):
        candidates = []
        for i, size in enumerate(sizes):
            if subset_mask >> i & 1:
                n_bins, last_bin_load = solve_subset(subset_mask ^ 1 << i)
                candidates.append(
                    (n_bins, last_bin_load + size)
                    if last_bin_load + size <= capacity
                    else (n_bins + 1, size)
                )
        return min(candidates, default=(0, capacity))

    return solve_subset((1 << len(sizes)) - 1)[0]


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(size for pieces in bins for size in pieces) == sorted(sizes)
    assert all(sum(pieces) <= capacity for pieces in bins)


@settings(max_examples=600, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(1, 40), max_size=11)
    | st.lists(st.integers(7, 21), min_size=8, max_size=11)
)
def test_bin_completion_finds_optimal_bin_count(sizes):
    bins = pack_sizes(sizes, 40, max_steps=10**7)
    assert_valid_packing(bins, sizes, 40)
    assert len(bins) == compute_optimal_bin_count(sizes, 40)


def test_bin_completion_matches_or_improves_on_best_fit_decreasing():
    rng = random.Random(1)
    sizes = [rng.randint(200, 500) for _ in range(3000)]
    bin_counts = []
    for max_steps in (0, 20_000, packing.STEPS_PER_POOL):
        assert_valid_packing(bins := pack_sizes(sizes, 1024, max_steps), sizes, 1024)
        bin_counts.append(len(bins))
    assert (
        len(best_fit_decreasing(sizes, 1024))
        == bin_counts[0]
        >= bin_counts[1]
        > bin_counts[2]
    )
    assert bin_counts[2] <= 1.02 * sum(sizes) / 1024


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    rows = [
        (0, None),
        (1, []),
        (2, [5, 6, 7]),
        (3, [5, 6, 7, 8]),
        (None, [1, 3, 4, 5, 6, 7, 8]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").withColumn(
        "piece", lit("x")
    )
    pieces = packing.split_into_pieces(encoded_df, 4, end_id=2).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *row.ids))
        for row in pieces
    )
    assert [
        (row.doc_id, row.piece, row.start, row.length, row.ids) for row in pieces
    ] == [
        (0, 0, 0, 1, [2]),
        (1, 0, 0, 1, [2]),
        (2, 0, 0, 4, [5, 6, 7, 2]),
        (3, 0, 0, 1, [5]),
        (3, 1, 1, 4, [6, 7, 8, 2]),
        (None, 0, 0, 4, [1, 3, 4, 5]),
        (None, 1, 4, 4, [6, 7, 8, 2]),
    ]


def test_packs_all_pieces_without_gaps_or_overflow(spark):
    rng = random.Random(2)
    rows = [(doc_id, [doc_id] * rng.randint(1, 32)) for doc_id in range(600)] + [
        (7, [7] * 5)
    ] * 300
    pieces_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").withColumns(
        {"length": F.size("ids"), "offset": lit("clash"), "number": lit("own")}
    )
    packed_df = packing.pack(pieces_df, 32, pool_pieces=200)
    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        assert (row.offset, row.number) == (len(sequences[row.sequence_id]), "own")
        sequences[row.sequence_id] += row.ids
    n_tokens = sum(len(ids) for _, ids in rows)
    assert sorted(sum(sequences.values(), [])) == sorted(
        sum((ids for _, ids in rows), [])
    )
    assert (
        max(map(len, sequences.values())) == 32
        and len(sequences) <= 1.05 * n_tokens / 32
    )
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == sequences


def test_handles_invalid_piece_lengths_and_empty_input(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (9,)], "length int")
    assert packing.pack(pieces_df, 8).drop("length").collect() == [(None, None)] * 3
    assert packing.pack(pieces_df.limit(0), 8).collect() == []
