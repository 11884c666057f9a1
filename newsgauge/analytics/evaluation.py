"""Model evaluation metrics, score drift monitoring, and sampling of posts for fact-checking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    ln,
    log2,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from newsgauge.functions.clock import utc_week
from newsgauge.functions.scores import is_fake, is_scored, probability
from newsgauge.models.verdicts import with_verdict
from newsgauge.operators.ranking import top_k_per_group
from newsgauge.operators.rows import enable_shuffle_reuse
from newsgauge.operators.running import RunningAggregate, add_running_aggregates
from newsgauge.schemas import POST_KEY

_DRIFT_BINS = 10


def evaluate(posts: DataFrame, fact_checks: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall, ROC AUC and Brier score, overall and per subreddit."""
    scopes = when(isnull("subreddit"), lit(["all"])).otherwise(
        lit(["all", "subreddit"])
    )
    labelled = (
        with_verdict(posts.filter(is_scored()), fact_checks)
        .withColumn("scope", explode(scopes))
        .withColumn("subreddit", when(col("scope") == "subreddit", col("subreddit")))
    )
    # An unlabelled placeholder ensures that the overall row exists without affecting the metrics.
    placeholder = posts.sparkSession.range(0, 1, 1, 1).select(lit("all").alias("scope"))
    predictions = labelled.select("scope", "subreddit", "prob_fake", "ruled_fake")
    return _compute_metrics(
        predictions.unionByName(placeholder, allowMissingColumns=True),
        "scope",
        "subreddit",
    )


def sweep_thresholds(posts: DataFrame, fact_checks: DataFrame) -> DataFrame:
    """Evaluate each threshold from 0 to 100 percent and mark the one with the best F1 score.

    Posts are aggregated once into a 101-bin histogram, which is reused for every threshold.
    """
    ruled_fake = col("ruled_fake")
    bins = (
        with_verdict(posts.filter(is_scored()), fact_checks, "left")
        .groupBy(ceil(probability() * 100).alias("upper_pct"))
        .agg(
            F.count("*").alias("posts"),
            count_if(ruled_fake).alias("positives"),
            count_if(~ruled_fake).alias("negatives"),
        )
        .agg(collect_list(struct("*")).alias("bins"))
    )

    def evaluate_threshold(threshold_pct: Column) -> Column:
        def sum_bins(field: str, flagged: bool) -> Column:
            selected_bins = F.filter(
                "bins", lambda row: (row["upper_pct"] > threshold_pct) == flagged
            )
            return aggregate(
                selected_bins, lit(0).cast("long"), lambda acc, row: acc + row[field]
            )

        tp = sum_bins("positives", True)
        fp = sum_bins("negatives", True)
        fn = sum_bins("positives", False)
        return struct(
            coalesce(try_divide(2 * tp, 2 * tp + fp + fn), lit(0.0)).alias("f1"),
            threshold_pct.alias("threshold_pct"),
            sum_bins("posts", True).alias("n_flagged"),
            tp.alias("tp"),
            fp.alias("fp"),
            fn.alias("fn"),
        )

    is_best = col("threshold_pct") == col("best.threshold_pct")
    return (
        bins.select(
            transform(sequence(lit(0), lit(100)), evaluate_threshold).alias("outcomes")
        )
        .select(array_max("outcomes").alias("best"), inline("outcomes"))
        .select(
            "threshold_pct",
            "n_flagged",
            "tp",
            "fp",
            "fn",
            "f1",
            is_best.alias("is_best"),
        )
    )


def compute_weekly_drift(posts: DataFrame) -> DataFrame:
    """Compute the week-over-week population stability index (PSI) of each subreddit's scores."""
    score_bin = least(floor(probability() * _DRIFT_BINS), lit(_DRIFT_BINS - 1))
    n_scored = F.count("*")
    shares = [
        (count_if(col("bin") == bin_index) + 1) / (n_scored + _DRIFT_BINS)
        for bin_index in range(_DRIFT_BINS)
    ]
    week_window = Window.partitionBy("subreddit").orderBy("week_start")
    psi_terms = zip_with("shares", "before.shares", lambda p, q: (p - q) * ln(p / q))
    return (
        posts.filter(is_scored() & isnotnull("subreddit"))
        .withColumn("bin", score_bin)
        .groupBy("subreddit", utc_week("post_time").alias("week_start"))
        .agg(n_scored.alias("n_scored"), array(*shares).alias("shares"))
        .withColumn(
            "before", lag(struct("week_start", "n_scored", "shares")).over(week_window)
        )
        .filter(datediff("week_start", "before.week_start") == 7)
        .select(
            "subreddit",
            "week_start",
            "n_scored",
            col("before.n_scored").alias("n_scored_before"),
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("drift"),
        )
    )


def stratified_sample(
    posts: DataFrame, fact_checks: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` unchecked posts per subreddit and score band, with sampling weights.

    Posts with the lowest hashes of key and ``seed`` are selected, so row order has no effect.
    """
    band = (
        when(is_fake(), "fake").when(probability() > 0.5, "doubtful").otherwise("low")
    )
    stratum_cols = ["subreddit", "band"]
    candidates = enable_shuffle_reuse(
        posts.filter(is_scored() & isnotnull("subreddit"))
        .select(*POST_KEY, "subreddit", band.alias("band"))
        .join(fact_checks, "post_id", "left_anti")
    )
    stratum_sizes = candidates.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    sample_hash = xxhash64(lit(seed), *POST_KEY)
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        top_k_per_group(candidates, stratum_cols, [sample_hash, *POST_KEY], per_stratum)
        .join(stratum_sizes, stratum_cols)
        .select(*POST_KEY, *stratum_cols, "stratum_size", weight.alias("weight"))
    )


def _compute_metrics(labelled: DataFrame, *group_cols: str) -> DataFrame:
    """Compute classification metrics for ``prob_fake`` against ``ruled_fake`` per group.

    The AUC is exact. It uses a running count over distinct scores to avoid pairwise comparisons.
    """
    ruled_fake = col("ruled_fake")
    score = probability()
    score_counts = labelled.groupBy(*group_cols, "prob_fake").agg(
        count_if(ruled_fake).alias("positives"),
        count_if(~ruled_fake).alias("negatives"),
    )
    positives = col("positives")
    negatives = col("negatives")
    # Floats are densest near 0, so use log-scale buckets, each with at most 100,000 distinct values.
    bucket = floor(log2(score) * 128)
    running_counts = add_running_aggregates(
        score_counts,
        group_cols,
        ["prob_fake"],
        bucket,
        negatives_so_far=RunningAggregate(F.sum, negatives),
    )

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    tp = sum_if(positives, is_fake())
    fp = sum_if(negatives, is_fake())
    fn = sum_if(positives, ~is_fake())
    tn = sum_if(negatives, ~is_fake())
    mann_whitney_u = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    squared_error = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    return running_counts.groupBy(*group_cols).agg(
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        try_divide(tp, tp + fp).alias("fake_precision"),
        try_divide(tp, tp + fn).alias("fake_recall"),
        try_divide(
            mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        try_divide(squared_error, F.sum(positives + negatives)).alias("brier"),
    )
