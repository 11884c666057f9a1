"""Connected components by iterative graph contraction.

In each iteration, every task merges its edges into local components, one bounded chunk at a
time. Local components that share a node become the nodes and edges of the next, much smaller
graph. Edges may be partitioned arbitrarily, so even a hub with a third of all edges causes no
skew. Random priorities make even a path graph shrink by a constant factor per iteration.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    size,
    xxhash64,
)

from newsgauge.scratch import materialize

CHUNK_EDGES = 1_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return ``(node, component)`` for every node in ``edges``, which has two string columns.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges = edges.toDF("a", "b")
    levels = []
    while True:
        level = _contract(edges, len(levels), chunk_edges)
        levels.append(level.select("node", "parent"))
        boundary_nodes = level.filter(size("roots") > 1)
        if boundary_nodes.isEmpty():
            break
        root_edges = boundary_nodes.select(
            col("parent").alias("a"), explode("roots").alias("b")
        )
        edges = root_edges.filter("a != b").distinct().hint("rebalance", "a")

    labels = levels.pop().toDF("node", "component")
    for level in reversed(levels):
        labels = level.join(
            labels.toDF("parent", "component"), "parent", "left"
        ).select("node", coalesce("component", "parent").alias("component"))
    return labels


def _contract(edges: DataFrame, iteration: int, chunk_edges: int) -> DataFrame:
    """Return each node's local ``roots`` (one per chunk), with the lowest-priority one as ``parent``."""
    prioritized_edges = edges.select(
        "a",
        "b",
        xxhash64("a", lit(iteration)).alias("priority_a"),
        xxhash64("b", lit(iteration)).alias("priority_b"),
    )
    local_roots = prioritized_edges.mapInArrow(
        partial(_find_local_roots, chunk_edges=chunk_edges), "node string, root string"
    )
    parent = min_by("root", xxhash64("root", lit(iteration)))
    # A node occurs once per chunk, so partial aggregation before the shuffle would not help.
    level = (
        local_roots.repartition("node")
        .groupBy("node")
        .agg(parent.alias("parent"), collect_set("root").alias("roots"))
    )
    return materialize(level, "components")


def _find_local_roots(
    batches: Iterable[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        edges = pa.Table.from_batches([*buffered, batch])
        while edges.num_rows > chunk_edges:
            yield _find_chunk_roots(edges.slice(0, chunk_edges))
            edges = edges.slice(chunk_edges)
        buffered = edges.to_batches()
    if buffered:
        yield _find_chunk_roots(pa.Table.from_batches(buffered))


def _find_chunk_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the lowest-priority node in its component."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate([edges["priority_a"], edges["priority_b"]])
    order = np.argsort(priority)
    a, b = np.split(np.argsort(order)[codes], 2)

    root = np.arange(len(order))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]

    nodes = endpoints.dictionary.take(order)
    return pa.record_batch([nodes, nodes.take(root)], names=["node", "root"])
