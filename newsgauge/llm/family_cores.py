"""Find the core of a large family of shingle sets: those provably linked without a matrix product.

Near-duplicates of a text all lie close to their *centre*, the shingles present in most of them.
Jaccard distance satisfies the triangle inequality, so for a threshold t, two sets are linked if their
distances from the centre sum to at most 1 - t. This takes one comparison per set instead of one per
pair. Sets that fail this bound are still compared with the whole family, so no link is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    col,
    collect_list,
    count,
    explode,
    size,
)

from newsgauge.functions.lookup import bind
from newsgauge.llm.columns import skew_aware_inner_join
from newsgauge.operators.joins import broadcast_if_small
from newsgauge.operators.rows import create_empty_df
from newsgauge.schemas import LONG, schema
from newsgauge.scratch import materialize, temporary

_CORE_SCHEMA = schema(set_id=LONG, root=LONG, n_links=LONG)
_BYTES_PER_MEMBER = 40
# Distances are fixed-point millionths, rounded up so that rounding cannot create a false link.
_STEPS = 1_000_000


def compute_core_links(
    sets: DataFrame, families: DataFrame, percent: int, crowd_size: int, pairwise: bool
) -> DataFrame:
    """Return ``(set_id, root, n_links)`` for the core of each family with over ``crowd_size`` sets.

    Sets in a core share a ``root``, and ``n_links`` counts the documents in the core's other sets.
    With ``pairwise``, every pair in the core is linked. Otherwise each set links to the one nearest
    the centre, which preserves connectivity and allows up to twice the core radius.
    """
    sizes = families.groupBy("component").agg(count("*").alias("n_sets"))
    large_families = skew_aware_inner_join(
        families, sizes.filter(col("n_sets") > crowd_size), ["component"], "n_sets"
    )
    with temporary(large_families, "crowds") as large_families:
        n_members = large_families.count()
        if not n_members:
            return create_empty_df(sets.sparkSession, _CORE_SCHEMA)
        members = sets.join(
            broadcast_if_small(large_families, n_members * _BYTES_PER_MEMBER), "set_id"
        )
        distances = _compute_centre_distances(members)

    min_distances = distances.groupBy("component").agg(
        F.min("distance").alias("least"), count("*").alias("n_sets")
    )
    distance_bound = col("distance") + col("distance" if pairwise else "least")
    in_core = 100 * distance_bound <= (100 - percent) * _STEPS
    with temporary(
        skew_aware_inner_join(distances, min_distances, ["component"], "n_sets").filter(
            in_core
        )
    ) as cores:
        totals = cores.groupBy("component").agg(
            F.min("set_id").alias("root"), F.sum("n_docs").alias("core_docs")
        )
        linked = skew_aware_inner_join(cores, totals, ["component"], "core_docs")
        return materialize(
            linked.selectExpr("set_id", "root", "core_docs - n_docs AS n_links"),
            "cores",
        )


def _compute_centre_distances(members: DataFrame) -> DataFrame:
    """Compute each set's ``distance`` to its family's centre, which is under twice the mean set size."""
    with temporary(
        members.select("set_id", "component", "n_sets", "n_docs", "shingles")
    ) as members:
        centres = (
            members.select("component", "n_sets", explode("shingles").alias("shingle"))
            .groupBy("component", "n_sets", "shingle")
            .agg(count("*").alias("n_holders"))
            .filter("2 * n_holders > n_sets")
            .groupBy("component", "n_sets")
            .agg(collect_list("shingle").alias("centre"))
        )
        total_size = size("shingles").cast("long") + size("centre")
        similarity = bind(
            size(array_intersect("shingles", "centre")).cast("long"),
            lambda overlap: call_function(
                "div", overlap * _STEPS, total_size - overlap
            ),
        )
        with temporary(centres, "centres") as centres:
            joined = skew_aware_inner_join(
                members.drop("n_sets"), centres, ["component"], "n_sets"
            )
            distance = (_STEPS - similarity).alias("distance")
            return materialize(
                joined.select("set_id", "component", "n_docs", distance), "distances"
            )
