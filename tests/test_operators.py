"""Tests comparing skew-aware operators with brute force, using limits low enough to force splitting."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    shiftright,
    spark_partition_id,
)

from newsgauge.operators import similarity
from newsgauge.operators.components import connected_components
from newsgauge.operators.joins import skew_aware_left_join, find_hot_keys, join_in_tiles
from newsgauge.operators.overlap import (
    is_in_largest_group,
    find_pairs_sharing_groups,
    with_largest_group,
)
from newsgauge.operators.propagation import PropagationStep, propagate_values
from newsgauge.operators.running import (
    RunningAggregate,
    build_cumulative_histogram,
    add_range_buckets,
    median,
    percentile,
    add_running_aggregates,
)
from tests.builders import values


@pytest.fixture
def plain_shuffles(spark):
    """Disable auto-broadcast and AQE so joins shuffle into fixed partitions, as with two large inputs."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


def compute_max_partition_fraction(df) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("crowded_key", "size"), [("hot", "n"), (None, "n"), ("hot", None), ("new", None)]
)
def test_skew_aware_left_join_matches_left_join_and_distributes_hot_key(
    spark, plain_shuffles, crowded_key, size
):
    keys = [crowded_key] * 600 + ["cold", "cold", "unknown"]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    summary = spark.createDataFrame(
        [("hot", 600, None), ("cold", 2, "c")], ["key", "n", "tag"]
    )
    actual = skew_aware_left_join(df, summary, ["key"], size, hot_rows=100)
    expected = df.join(summary, "key", "left")
    assert values(actual, "id", "n", "tag") == values(expected, "id", "n", "tag")
    assert compute_max_partition_fraction(actual.filter("n IS NULL OR n > 0")) < 0.5


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark, plain_shuffles):
    left = spark.createDataFrame(
        list(enumerate("h" * 60 + "aabc")), "x int, key string"
    )
    right = spark.createDataFrame(
        list(enumerate("h" * 45 + "a" * 9 + "d" * 9)), "y int, key string"
    )
    joined = join_in_tiles(left, right, ["key"], tile_rows=4)
    assert values(joined, "x", "y") == values(left.join(right, "key"), "x", "y")
    assert compute_max_partition_fraction(joined) < 0.5


@pytest.mark.parametrize("blocks", ["none", "by value", "by range"])
def test_running_aggregates_match_brute_force(spark, blocks):
    rng = random.Random(0)
    data = [
        (rng.choice(["a", "a", "b", None]), n, rng.choice([None, -2, 5, 9]))
        for n in range(-40, 80)
    ]
    df = spark.createDataFrame(data, "key string, place int, amount int")
    bucket = {
        "none": None,
        "by value": shiftright("place", 3),
        "by range": col("range_no"),
    }[blocks]
    result = add_running_aggregates(
        add_range_buckets(df, "key", "place") if blocks == "by range" else df,
        ["key"],
        ["place"],
        bucket,
        so_far=RunningAggregate(F.sum, coalesce("amount", lit(0))),
        best=RunningAggregate(F.max, col("amount"), "before"),
        total=RunningAggregate(F.sum, col("amount"), "whole"),
    )

    def get_amounts_before(key, end):
        return [
            amount
            for k, position, amount in data
            if k == key and position < end and amount is not None
        ]

    expected = []
    for key, position, _ in data:
        preceding_max = max(get_amounts_before(key, position), default=None)
        expected.append(
            (
                position,
                sum(get_amounts_before(key, position + 1)),
                preceding_max,
                sum(get_amounts_before(key, 99)),
            )
        )
    assert values(result, "place", "so_far", "best", "total") == expected


def test_quantiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        size: rng.choices([-70_000, 1, 1, 2, 2**40], k=size) for size in range(1, 22)
    }
    data = [(size, value) for size, group in groups.items() for value in [*group, None]]
    histogram = build_cumulative_histogram(
        spark.createDataFrame(data, "key int, x long"), ["key"], "x"
    )
    result = (
        histogram.groupBy("key")
        .agg(median(col("x")), percentile(col("x"), 95))
        .toDF(*"abc")
    )
    assert values(result, *"abc") == [
        (size, statistics.median(group), sorted(group)[-(-size * 95 // 100) - 1])
        for size, group in groups.items()
    ]


def test_connected_components_finds_chains_stars_and_cycles_across_chunks(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(150)]
    star = [(f"s{n}", "hub") for n in range(80)]
    other_edges = [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("x", "y"),
        ("loop", "loop"),
        ("", "é"),
    ]
    edges = chain + star + other_edges
    random.Random(0).shuffle(edges)
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges), chunk_edges=8
    ).collect():
        nodes_by_component[component].add(node)
    expected = [{n for edge in subgraph for n in edge} for subgraph in (chain, star)]
    expected += [{"x", "y", "z"}, {"loop"}, {"", "é"}]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


@pytest.mark.parametrize("edges_per_lane", [3, 1000])
def test_propagation_matches_iterative_averaging(spark, edges_per_lane):
    node_pairs = product(range(12), repeat=2)
    edges = [
        (f"n{a}", f"n{b}") for a, b in node_pairs if a == 0 or (a + 2 * b) % 5 == 0
    ]
    expected = {f"n{number}": float(number) for number in range(12)}
    initial_values = spark.createDataFrame(list(expected.items()))
    steps = [PropagationStep("source", "target", avg("value"))] * 3
    graph = spark.createDataFrame(edges, "source string, target string")
    result = propagate_values(graph, initial_values, steps, edges_per_lane)[-1]
    for _ in steps:
        expected = {
            n: statistics.mean(expected[a] for a, b in edges if b == n)
            for n in expected
        }
    assert dict(result.collect()) == pytest.approx(expected)


def test_find_pairs_sharing_groups_matches_brute_force(spark):
    rng = random.Random(0)
    groups = {
        m: {g for g in range(25) if rng.random() < 0.9 / (g + 1)} for m in range(60)
    }
    df = spark.createDataFrame(
        [(m, g) for m in groups for g in groups[m]], "member int, club int"
    )
    assert sorted(
        map(tuple, find_pairs_sharing_groups(df, "member", "club").collect())
    ) == [
        (a, b, len(groups[a] & groups[b]), len(groups[a]), len(groups[b]))
        for a, b in combinations(groups, 2)
        if len(groups[a] & groups[b]) >= 2
    ]


def test_group_containing_all_members_is_excluded_from_pair_generation(spark):
    memberships = [
        (member, group) for member in range(200) for group in (-1, member // 2)
    ]
    df = spark.createDataFrame(memberships, "member int, club int")
    ranked = with_largest_group(df, "member", "club")
    assert (
        max(
            Counter(
                values(ranked.filter(~is_in_largest_group("club")), "club")
            ).values()
        )
        == 2
    )


@pytest.fixture(scope="module")
def near_copies() -> list[str]:
    """Generate near-duplicate texts, from one word to well past the length where the join key strategy changes."""
    rng = random.Random(0)
    vocabulary = [f"w{number}" for number in range(400)]
    texts = set()
    for size in [1, 1, 2, 2, 3, 4, 5, 7, 10, 10, 20, 40, 60, 66, 100]:
        original_words = rng.sample(vocabulary[: 4 * size], size)
        for _ in range(14):
            sampled_words = rng.sample(
                original_words, rng.randint((size + 1) // 2, size)
            )
            texts.add(
                " ".join(
                    sampled_words
                    + rng.choices(vocabulary[:9], k=rng.randint(0, 1 + size // 4))
                )
            )
    return sorted(texts)


def compute_jaccard(left_text: str, right_text: str) -> Fraction:
    a = set(left_text.split())
    b = set(right_text.split())
    return Fraction(len(a & b), len(a | b))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(1)])
def test_find_similar_pairs_matches_brute_force(spark, near_copies, threshold):
    texts = spark.createDataFrame([(text,) for text in near_copies], "text string")
    pairs = [(a, b, compute_jaccard(a, b)) for a, b in combinations(near_copies, 2)]
    expected = [
        (a, b, float(jaccard)) for a, b, jaccard in pairs if jaccard >= threshold
    ]
    assert expected
    assert (
        sorted(map(tuple, similarity.find_similar_pairs(texts, threshold).collect()))
        == expected
    )


def test_find_nearest_targets_matches_brute_force(spark, near_copies):
    headline = "storm hits coast town again".split()
    headline_variants = [
        " ".join([*headline[:position], f"x{number}", *headline[position + 1 :]])
        for position, number in product(range(5), range(15))
    ]
    all_texts = near_copies + headline_variants
    rows = [(text, index % 2 == 1) for index, text in enumerate(all_texts)]
    threshold = Fraction(3, 5)
    best_matches = [
        (a, *min((-compute_jaccard(a, b), b) for b in all_texts[1::2]))
        for a in sorted(all_texts[::2])
    ]
    expected = [
        (a, b, float(-neg_jaccard))
        for a, neg_jaccard, b in best_matches
        if -neg_jaccard >= threshold
    ]
    texts = spark.createDataFrame(rows, "text string, is_target boolean")
    assert (
        sorted(map(tuple, similarity.find_nearest_targets(texts, threshold).collect()))
        == expected
    )


def test_find_hot_keys_respects_broadcast_byte_limit(spark, monkeypatch):
    monkeypatch.setattr("newsgauge.operators.joins.MAX_BROADCAST_BYTES", 25_000)
    key_sizes = spark.range(9).selectExpr(
        "id", "struct(repeat('x', 10000) AS body) AS wording"
    )
    assert values(find_hot_keys(key_sizes, ["id"], col("id"), at_least=0), "id") == [
        7,
        8,
    ]
