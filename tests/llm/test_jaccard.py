import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from newsgauge.llm import columns, jaccard
from newsgauge.llm.block_product import Block, count_overlaps
from newsgauge.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_near_duplicate,
)


def compute_groups_brute_force(rows, shingle_size, percent):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels = [doc_id for doc_id, _ in rows]
    while labels != (
        next_labels := [
            min(labels[j] for j in [i, *adjacent])
            for i, adjacent in enumerate(neighbors)
        ]
    ):
        labels = next_labels
    return sorted(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            labels,
            map(len, neighbors),
        )
    )


def make_similarity_rows():
    """Build near-duplicate clusters, a transitive chain, boilerplate, and threshold and edge cases."""
    rng = random.Random(1)
    near_duplicates = [
        make_near_duplicate(prose(1, 150), seed, seed % 5) for seed in range(90)
    ]
    chain = [
        " ".join(prose(2, 400).split()[start : start + 100])
        for start in range(0, 120, 4)
    ]
    boilerplate = [
        f"{prose(3, 60)} {prose(seed, seed % 12)}" for seed in range(100, 140)
    ]
    prefixes = [
        " ".join(f"w{i}" for i in range(n)) for n in (8, 10, 11, 12, 14, 20, 22, 24, 30)
    ]
    small_vocab_texts = [
        " ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(60)
    ]
    long_text = prose(4, 30_000)
    long_variants = [
        long_text,
        make_near_duplicate(long_text, 1, 100),
        f"{long_text} {prose(5, 9_000)}",
    ]
    edge_cases = EDGE_CASE_TEXTS * 2 + ["TWO\twords", "éCOLE"]
    texts = (
        near_duplicates
        + chain
        + boilerplate
        + prefixes
        + small_vocab_texts
        + long_variants
        + edge_cases
    )
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, block_rows", [(3, 90, 1024), (5, 80, 8), (2, 50, 16)]
)
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, block_rows
):
    if block_rows < 1024:
        monkeypatch.setattr(columns, "_HOT_ROWS", 4)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows = make_similarity_rows()
    groups_df = jaccard.find_similarity_groups(
        make_documents_df(spark, rows), width, percent, block_rows
    )
    assert sorted(map(tuple, groups_df.collect())) == compute_groups_brute_force(
        rows, width, percent
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_near_duplicate_cluster_is_compared_only_with_border_documents(
    spark, monkeypatch, count_links
):
    tile_counts, original_tiles = [], jaccard._tiles

    def tiles_spy(blocks_df, percent):
        tiles_df = original_tiles(blocks_df, percent)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    words = [f"w{i}" for i in range(104)]
    near_duplicates = [[*words, f"own{i}"] for i in range(600)]
    # Shorter and longer texts that fall below, at and above the cluster-core and link thresholds.
    border_docs = [words[n:] for n in (10, 11, 19, 20, 21, 60)] + [
        words[:-n] for n in (10, 11, 40)
    ]
    border_docs += [
        words + [f"{n}more{i}" for i in range(n)] for n in (11, 12, 24, 25, 26)
    ]
    rows = list(enumerate(map(" ".join, near_duplicates + border_docs)))

    groups_df = jaccard.find_similarity_groups(
        make_documents_df(spark, rows), block_rows=16, count_links=count_links
    )
    expected = [
        row if count_links else row[:3]
        for row in compute_groups_brute_force(rows, 5, 80)
    ]
    assert sorted(map(tuple, groups_df.collect())) == expected
    assert tile_counts[0] <= len(rows) / 16 + 2


def test_duplicate_rows_and_ids_count_as_separate_documents(spark):
    text_a, text_b = prose(1, 50), prose(2, 50)
    rows = [(1, text_a), (1, text_a), (2, text_b), (2, text_a), (3, None), (3, "x")]
    docs_df = make_documents_df(spark, [*rows, (None, prose(1, 50))]).withColumn(
        "n_shingles", lit("clash")
    )
    assert sorted(
        map(tuple, jaccard.find_similarity_groups(docs_df).collect())
    ) == compute_groups_brute_force(rows, 5, 80)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text_a, text_b = prose(1, 200), prose(2, 200)
    rows = [
        (7, text_a),
        (3, make_near_duplicate(text_a, 1, 2)),
        (5, text_b),
        (5, text_b),
    ]
    rows += [(8, None), (9, None), (None, "x")]
    docs_df = make_documents_df(spark, rows).select(
        lit("own").alias("leads"), "text", "doc_id"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted((row.doc_id, row.leads) for row in deduplicated_df.collect())
    assert actual == [(doc_id, "own") for doc_id in (3, 5, 8, 9)]


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_similarity_groups(make_documents_df(spark, [])).collect() == []


def test_overlap_counts_match_matrix_product_for_dense_and_sparse_columns():
    rng = np.random.default_rng(1)
    matrix = rng.random((400, 6000)) < np.where(np.arange(6000) < 2500, 0.2, 0.004)

    def make_block(rows):
        return Block.of(
            pa.array(
                dict(set_id=0, n_docs=1, shingles=np.flatnonzero(row)) for row in rows
            )
        )

    expected = matrix[:150].astype(float) @ matrix[150:].T
    assert np.array_equal(
        count_overlaps(make_block(matrix[:150]), make_block(matrix[150:])), expected
    )
