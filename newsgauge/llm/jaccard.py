"""Exact Jaccard similarity self-join on word shingles, using a blocked sparse matrix product.

Multiplying the document-shingle incidence matrix by its transpose gives every intersection size.
Nearly all pairs fall far below the overlap required for their set sizes, and are pruned before the
product is computed. For a threshold t:

1. Prune sets of n shingles where more than (1 - t) * n occur in no other document; they cannot link.
2. Deduplicate identical sets.
3. Apply length and prefix filters: linked sets have sizes within a factor of t, and share one of the
   (1 - t) * n + 1 rarest shingles of each. The connected components of these candidates are called
   families, and no link crosses families.
4. In a large family, the sets close to the centre are guaranteed to link; see ``family_cores``.
5. Split each family into row blocks by set size. Multiply blocks with compatible size ranges,
   unless both belong to the family's core.

Shingles are compared by 64-bit hashes. No step emits a row per pair of documents.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from newsgauge.llm.batches import limit_batch_bytes
from newsgauge.llm.block_product import LINK_SCHEMA, link_tiles
from newsgauge.llm.columns import filter_by_id, skew_aware_inner_join
from newsgauge.llm.family_cores import compute_core_links
from newsgauge.llm.shingles import sampled_shingle_set, full_shingle_set
from newsgauge.operators.components import connected_components
from newsgauge.operators.running import (
    RunningAggregate,
    add_range_buckets,
    add_running_aggregates,
)
from newsgauge.scratch import materialize, temporary

BLOCK_ROWS = 1024
BLOCK_ENTRIES = 1 << 19

# Step 1 samples a fraction 1 - t of the shingles, plus this margin in percentage points.
_SPARE_PERCENT = 10


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``.
    ``component_id`` is the minimum id in the connected component, and ``n_links`` counts direct links.
    ``count_links=False`` omits ``n_links``, which is cheaper for large groups of near-duplicates.

    The full text is used, with A-Z lowercased. Text shorter than ``shingle_words`` words is a single
    shingle; null or blank text has no shingles and no links. Rows with a null id are dropped.
    Every other row counts as a document and yields one output row, even duplicate rows or ids.
    Other columns are ignored.
    """
    if not (shingle_words >= 1 and 1 <= percent <= 100):
        raise ValueError("shingle_words must be positive, and percent from 1 to 100.")
    docs = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    limit_batch_bytes(docs.sparkSession)
    prefiltered = _prefilter_candidates(docs, shingle_words, percent)
    candidate_ids = prefiltered.filter("may_link").select("doc_id")
    singletons = filter_by_id(prefiltered, candidate_ids, keep=False).select(
        "doc_id",
        "n_shingles",
        col("doc_id").alias("component_id"),
        lit(0).alias("n_links"),
    )

    members, sets = _deduplicate_shingle_sets(
        filter_by_id(docs, candidate_ids), shingle_words
    )
    families = _find_candidate_families(sets, percent)
    cores = compute_core_links(
        sets, families, percent, crowd_size=block_rows, pairwise=count_links
    )
    blocks = _build_blocks(sets, families, cores, block_rows)
    links = _tiles(blocks, percent).mapInArrow(
        partial(link_tiles, percent=percent), LINK_SCHEMA
    )
    set_summary = _summarize_set_links(
        sets, materialize(links.unionByName(cores), "links")
    )
    grouped = skew_aware_inner_join(
        members.filter("n_shingles > 0"), set_summary, ["digest"], "n_docs"
    )
    blank = members.filter("n_shingles = 0").withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    groups = (
        grouped.select(singletons.columns)
        .unionByName(blank.select(singletons.columns))
        .unionByName(singletons)
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum id in each similarity group, preserving all columns.

    Blank documents form singleton groups and are kept. Rows with a null id are dropped. Rows that
    share a retained id are deduplicated by text.
    """
    groups = find_similarity_groups(docs, shingle_words, percent, count_links=False)
    id_stats = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("leads"),
        count("*").alias("n_rows"),
    )
    duplicate_ids = materialize(
        id_stats.filter("NOT leads OR n_rows > 1"), "near-copies"
    )
    unaffected = filter_by_id(
        docs.filter(col("doc_id").isNotNull()), duplicate_ids, keep=False
    )
    deduplicated = filter_by_id(docs, duplicate_ids.filter("leads")).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        unaffected
        if duplicate_ids.filter("leads").isEmpty()
        else unaffected.union(deduplicated)
    )


def _prefilter_candidates(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return ``(doc_id, n_shingles, may_link)``, where false guarantees the document has no links.

    Document frequencies are computed for a fixed range of shingles. Unique shingles outside it could
    only prune more documents, so there are no false negatives; false positives go on to the product.
    """
    sampled_set = sampled_shingle_set(
        "text", shingle_words, 100 - percent + _SPARE_PERCENT
    )
    samples = docs.select("doc_id", sampled_set.alias("set")).select("doc_id", "set.*")
    with temporary(
        samples.withColumn("row_id", monotonically_increasing_id()), "columns"
    ) as samples:
        unshared_counts = (
            samples.select("row_id", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("row_id").alias("row_id"), count("*").alias("n_rows"))
            .filter("n_rows = 1")
            .groupBy("row_id")
            .agg(count("*").alias("n_unshared"))
        )
        size = col("n_shingles")
        may_link = (size > 0) & (
            100 * (size - coalesce("n_unshared", lit(0))) >= percent * size
        )
        joined = samples.join(unshared_counts, "row_id", "left")
        return materialize(
            joined.select("doc_id", size, may_link.alias("may_link")), "screened"
        )


def _deduplicate_shingle_sets(
    docs: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set ``digest``, and one row per distinct set with its ``shingles``."""
    shingled = docs.select(
        "doc_id", full_shingle_set("text", shingle_words).alias("set")
    )
    with temporary(shingled.select("doc_id", "set.*"), "shingles") as doc_sets:
        sets = (
            doc_sets.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                first("shingles").alias("shingles"),
                F.min("doc_id").alias("first_id"),
                count("*").alias("n_docs"),
            )
            .withColumn("set_id", monotonically_increasing_id())
        )
        return materialize(doc_sets.drop("shingles"), "members"), materialize(
            sets, "sets"
        )


def _find_candidate_families(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(set_id, component)`` for sets with at least one candidate match."""
    entries = sets.select("set_id", "n_shingles", explode("shingles").alias("shingle"))
    shared_shingles = (
        entries.groupBy("shingle").agg(count("*").alias("n_sets")).filter("n_sets > 1")
    )
    # Prefix filter: a link needs t * n shared shingles, so one is outside the t * n - 1 most frequent.
    rank = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("n_sets"), "shingle")
    )
    with temporary(shared_shingles, "shared-shingles") as shared_shingles:
        rare_entries = materialize(
            skew_aware_inner_join(entries, shared_shingles, ["shingle"], "n_sets")
            .withColumn("rank", rank.cast("long"))
            .filter(100 * col("rank") >= percent * col("n_shingles"))
            .select(entries.columns),
            "rare-shingles",
        )

    # Length filter: split each shingle's sets at size gaps too wide to link, with one hub per run.
    size_window = Window.partitionBy("shingle").orderBy("n_shingles")
    is_run_start = 100 * lag("n_shingles", 1, 0).over(size_window) < percent * col(
        "n_shingles"
    )
    hubs = (
        rare_entries.groupBy("shingle", "n_shingles")
        .agg(F.min("set_id").alias("hub"), count("*").alias("n_sets"))
        .withColumn("hub", when(is_run_start, col("hub")))
        .withColumn("hub", last("hub", ignorenulls=True).over(size_window))
    )
    edges = skew_aware_inner_join(
        rare_entries, materialize(hubs, "hubs"), ["shingle", "n_shingles"], "n_sets"
    )
    return _find_components(edges, "hub")


def _build_blocks(
    sets: DataFrame, families: DataFrame, cores: DataFrame, block_rows: int
) -> DataFrame:
    """Split each family's sets, ordered by size, into blocks with bounded row and entry counts.

    An oversized set ends its block. Core blocks are numbered from -1 down, and the others from 0 up.
    """
    members = (
        sets.join(families, "set_id")
        .join(cores, "set_id", "left")
        .select(
            "set_id",
            "n_shingles",
            "component",
            col("root").isNotNull().alias("in_core"),
        )
    )
    min_row_weight = BLOCK_ENTRIES // block_rows
    block_index = floor(coalesce("before", lit(0)) / (min_row_weight * block_rows))
    block_id = when(col("in_core"), -1 - block_index).otherwise(block_index)
    assignments = add_running_aggregates(
        add_range_buckets(members, "component", "in_core", "n_shingles", "set_id"),
        ["component", "in_core"],
        ["n_shingles", "set_id"],
        col("range_no"),
        before=RunningAggregate(
            F.sum, greatest("n_shingles", lit(min_row_weight)), "before"
        ),
    ).select("set_id", "component", block_id.alias("block"))
    blocks = (
        sets.join(assignments, "set_id")
        .groupBy("component", "block")
        .agg(
            collect_list(struct("set_id", "n_docs", "shingles")).alias("sets"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
        )
    )
    return materialize(blocks, "blocks")


def _tiles(blocks: DataFrame, percent: int) -> DataFrame:
    """Build ``(left, right)`` tiles: each non-core block alone, and with each size-compatible block."""
    sizes = blocks.select("component", "block", "smallest", "largest")
    left_sizes = sizes.toDF("component", "left_no", "left_smallest", "left_largest")
    right_sizes = sizes.filter("block >= 0").toDF(
        "component", "right_no", "right_smallest", "right_largest"
    )
    pairs = left_sizes.join(right_sizes, "component").filter(
        (col("left_no") < col("right_no"))
        & (100 * col("left_largest") >= percent * col("right_smallest"))
        & (100 * col("right_largest") >= percent * col("left_smallest"))
    )
    pairs = materialize(pairs.select("component", "left_no", "right_no"), "tiles")
    candidate_blocks = filter_by_id(
        blocks, pairs.select("component").distinct(), column="component"
    )
    for side in ("left", "right"):
        side_blocks = candidate_blocks.selectExpr(
            "component", f"block AS {side}_no", f"sets AS `{side}`"
        )
        pairs = pairs.join(side_blocks.hint("merge"), ["component", f"{side}_no"])
    diagonal = blocks.filter("block >= 0").select(col("sets").alias("left"))
    return pairs.select("left", "right").unionByName(diagonal, allowMissingColumns=True)


def _summarize_set_links(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the ``component_id`` and ``n_links`` shared by the documents of each set."""
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    labelled_sets = materialize(
        sets.join(_find_components(links, "root"), "set_id", "left")
        .join(link_counts, "set_id", "left")
        .select(
            "digest",
            "first_id",
            "n_docs",
            coalesce("component", "set_id").alias("component"),
            (coalesce("n_links", lit(0)) + col("n_docs") - 1).alias("n_links"),
        ),
        "placed-sets",
    )
    components = labelled_sets.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_sets")
    )
    return materialize(
        skew_aware_inner_join(labelled_sets, components, ["component"], "n_sets"),
        "outcomes",
    )


def _find_components(edges: DataFrame, dst_col: str) -> DataFrame:
    """Return ``(set_id, component)`` for sets connected to at least one other set."""
    pairs = (
        edges.select("set_id", dst_col).filter(col("set_id") != col(dst_col)).distinct()
    )
    labels = connected_components(
        pairs.select([col(name).cast("string") for name in pairs.columns])
    )
    return labels.select(
        col("node").cast("long").alias("set_id"), col("component").cast("long")
    )
