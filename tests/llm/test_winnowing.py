import random
from functools import reduce
from operator import xor

import pytest
from pyspark.sql.functions import col, transform, xxhash64

from newsgauge.llm.columns import extract_words
from newsgauge.llm.winnowing import (
    Winnowing,
    add_fingerprints,
    format_fingerprint,
    jaccard_similarity,
    matches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    prose,
)


def compute_expected_fingerprints(word_hashes, k, window):
    def rotate_left(value, bits):
        value %= 1 << 64
        return (value << bits | value >> 64 - bits) % (1 << 64)

    def hash_kgram(kgram):
        unsigned = reduce(
            xor, [rotate_left(value, k - 1 - i) for i, value in enumerate(kgram)]
        )
        return unsigned - (unsigned >> 63 << 64)

    if not word_hashes:
        return []
    hashes = [
        hash_kgram(word_hashes[i : i + k])
        for i in range(max(len(word_hashes) - k + 1, 1))
    ]
    windows = [
        range(len(hashes))[i : i + window]
        for i in range(max(len(hashes) - window + 1, 1))
    ]
    selected_positions = {
        min(positions, key=lambda i: (hashes[i], -i)) for positions in windows
    }
    return [(hashes[i], i) for i in sorted(selected_positions)]


@pytest.mark.parametrize("k, window", [(5, 8), (1, 1), (2, 5), (7, 11)])
def test_fingerprints_match_reference_implementation_including_ties(spark, k, window):
    rng = random.Random(k)
    texts = [" ".join(rng.choices("aab", k=n_words)) for n_words in range(70)]
    texts += [*EDGE_CASE_TEXTS, "x " * 40, prose(1, 20_000)]
    word_hashes = transform(extract_words("text"), lambda word: xxhash64(word))
    result_df = add_fingerprints(
        make_documents_df(spark, texts), Winnowing(k, window)
    ).withColumn("hashes", word_hashes)
    for row in result_df.collect():
        assert [
            tuple(entry) for entry in row.fingerprint
        ] == compute_expected_fingerprints(row.hashes, k, window)


def test_shared_passage_at_guarantee_threshold_matches_at_correct_offset(spark):
    def make_filler(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    pairs = [
        (
            offset,
            f"{make_filler('a', offset)} {passage} {make_filler('b', 30)}",
            f"c {passage} d",
        )
        for offset, passage in enumerate(make_filler(f"s{n}-", 12) for n in range(80))
    ]
    left = Winnowing().fingerprint("left")
    right = Winnowing().fingerprint("right")
    pairs_df = spark.createDataFrame(pairs, "start int, left string, right string")
    for start, match_positions in pairs_df.select(
        "start", matches(left, right)
    ).collect():
        assert match_positions and all(
            left_pos - start == right_pos - 1 for left_pos, right_pos in match_positions
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = prose(1, 1000)
    pairs = [(text, text), (text, text[:2500] + prose(2, 500)), (text, prose(2, 999))]
    pairs_df = spark.createDataFrame(
        [*pairs, (text, None), ("", None)], "left string, right string"
    )
    similarity = jaccard_similarity(
        Winnowing().fingerprint("left"), Winnowing().fingerprint("right")
    )
    actual = [row[0] for row in pairs_df.select(similarity).collect()]
    assert actual == [1, pytest.approx(1 / 3, abs=0.1), 0, 0, 1]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [("a b", 1), ("a\nb ", 2), (None, 3)], "text string, fingerprint int"
    )
    result_df = add_fingerprints(docs_df)
    first, second, blank = (
        row[0]
        for row in result_df.select(format_fingerprint(col("fingerprint"))).collect()
    )
    assert first == second and first.endswith("@0") and blank == ""
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)
    assert add_fingerprints(docs_df.limit(0)).collect() == []
