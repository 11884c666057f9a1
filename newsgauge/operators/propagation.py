"""Propagate values along the edges of a graph for a fixed number of steps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newsgauge.operators.joins import find_hot_keys
from newsgauge.scratch import materialize

EDGES_PER_SALT_BUCKET = 1_000_000
_CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class PropagationStep:
    """Send each node's ``value`` from the ``source`` to the ``target`` column of the edges.

    ``combine`` aggregates ``value`` and the edge columns into the target's new value.
    """

    source: str
    target: str
    combine: Column


def propagate_values(
    edges: DataFrame,
    values: DataFrame,
    steps: Sequence[PropagationStep],
    edges_per_bucket: int = EDGES_PER_SALT_BUCKET,
) -> list[DataFrame]:
    """Return the ``(node, value)`` rows after each step, starting from ``values``.

    ``edges`` should be materialized. Each step's aggregation leaves the values partitioned by node,
    ready for the next join, and the steps between two checkpoints reuse one shuffle of the edges.
    The edges of a hub are split into salt buckets, and its value is replicated to each bucket.
    """
    source_nodes = {
        source: _SourceNodes(edges, source, edges_per_bucket)
        for source in {s.source for s in steps}
    }
    history = []
    for step_number, step in enumerate(steps, start=1):
        edge_values = source_nodes[step.source].send(values)
        values = (
            edge_values.groupBy(step.target).agg(step.combine).toDF("node", "value")
        )
        # The last checkpoint is one step before the end, so the last two results are cheap to read.
        if (len(steps) - step_number) % _CHECKPOINT_INTERVAL == 1:
            values = materialize(values, "propagation")
        history.append(values)
    return history


class _SourceNodes:
    """Join the values of source nodes to their edges, salting hubs to avoid skew."""

    def __init__(self, edges: DataFrame, source: str, edges_per_bucket: int):
        self.source = source
        self.edges = edges
        self.hubs = None
        bucket_counts = edges.groupBy(source).agg(
            ceil(count("*") / edges_per_bucket).alias("n_lanes")
        )
        hubs = find_hot_keys(bucket_counts, [source], col("n_lanes"), at_least=2)
        if not hubs.isEmpty():
            self.hubs = broadcast(materialize(hubs, "hubs"))
            salt = pmod(xxhash64(*edges.columns), "n_lanes")
            self.edges = self._with_lane_count(edges).select(
                *edges.columns, salt.alias("lane")
            )

    def send(self, values: DataFrame) -> DataFrame:
        values = values.toDF(self.source, "value")
        if self.hubs is None:
            return self.edges.join(values.hint("merge"), self.source)
        salts = explode(sequence(lit(0), col("n_lanes") - 1))
        replicated = self._with_lane_count(values).withColumn("lane", salts)
        return self.edges.join(replicated.hint("merge"), [self.source, "lane"])

    def _with_lane_count(self, df: DataFrame) -> DataFrame:
        return df.join(self.hubs, self.source, "left").fillna({"n_lanes": 1})
