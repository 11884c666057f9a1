"""Data quality checks for the post table and topic: audit, reconciliation, backlog, schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    map_keys,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType

from newsgauge.functions.clock import micros_between, utc_date
from newsgauge.functions.message_json import (
    json_type,
    parse_marked_fields,
    strip_markers,
)
from newsgauge.functions.scores import is_pending, is_scored, label
from newsgauge.operators.joins import skew_aware_left_join
from newsgauge.operators.messages import get_latest_posts, parse_valid_messages
from newsgauge.operators.rows import with_columns_once
from newsgauge.operators.running import (
    RunningAggregate,
    build_cumulative_histogram,
    add_range_buckets,
    percentile,
    add_running_aggregates,
)
from newsgauge.schemas import MESSAGE, POST_KEY

# A rate-limited scorer processes 50 posts per pass and scans only the first 150 rows of a day.
POSTS_PER_PASS = 50
ROWS_PER_SCAN = 150


def audit(posts: DataFrame) -> DataFrame:
    """Return one row per stored post and data quality rule that it violates."""
    has_valid_check_time = coalesce(col("last_checked") >= col("post_time"), lit(False))
    violation_conditions = {
        "wrong_date": col("post_date") != utc_date("post_time"),
        "no_content": isnull("title") & isnull("text"),
        "bad_score": ~is_pending() & ~is_scored(),
        "bad_label": (is_pending() | is_scored())
        & ~col("prediction").eqNullSafe(label()),
        "bad_check_time": (is_pending() & isnotnull("last_checked"))
        | (is_scored() & ~has_valid_check_time),
    }
    violations = array(
        *[when(condition, name) for name, condition in violation_conditions.items()]
    )
    row_violations = posts.select(*POST_KEY, explode(violations).alias("problem"))

    keys = posts.select(*POST_KEY)
    duplicate_ids = (
        keys.groupBy("post_id").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    uniqueness_violations = skew_aware_left_join(
        keys, duplicate_ids, ["post_id"], "n_rows"
    ).select(*POST_KEY, when(isnotnull("n_rows"), "repeated_id").alias("problem"))
    return row_violations.unionByName(uniqueness_violations).filter(
        "problem IS NOT NULL"
    )


def reconcile(records: DataFrame, posts: DataFrame) -> DataFrame:
    """Count matching, mismatched, topic-only and table-only posts per day."""
    content = struct("title", "subreddit", "text")
    topic_posts = get_latest_posts(parse_valid_messages(records)).select(
        *POST_KEY, content.alias("sent")
    )
    table_posts = posts.select(*POST_KEY, content.alias("stored"))
    return (
        topic_posts.join(table_posts, POST_KEY, "full")
        .groupBy("post_date")
        .agg(
            count_if(col("sent") == col("stored")).alias("n_same"),
            count_if(col("sent") != col("stored")).alias("n_different"),
            count_if(isnull("stored")).alias("n_topic_only"),
            count_if(isnull("sent")).alias("n_table_only"),
        )
    )


def summarize_backlog(posts: DataFrame) -> DataFrame:
    """Summarize pending posts and exact scoring latency percentiles per day."""
    latency_micros = micros_between("post_time", "last_checked")
    with_latency = posts.withColumn(
        "wait",
        when(is_scored() & (latency_micros >= 0), floor(latency_micros / 1_000_000)),
    )
    histogram = build_cumulative_histogram(
        with_latency,
        ["post_date"],
        "wait",
        count("*").alias("n_posts"),
        count_if(is_pending()).alias("n_pending"),
        count_if(is_scored()).alias("n_scored"),
        F.min(when(is_pending(), col("post_time"))).alias("oldest_pending"),
    )
    return histogram.groupBy("post_date").agg(
        *[F.sum(name).alias(name) for name in ("n_posts", "n_pending", "n_scored")],
        F.min("oldest_pending").alias("oldest_pending"),
        percentile(col("wait"), 50).alias("p50_wait_seconds"),
        percentile(col("wait"), 95).alias("p95_wait_seconds"),
    )


def build_scoring_queue(
    posts: DataFrame,
    posts_per_pass: int = POSTS_PER_PASS,
    rows_per_scan: int = ROWS_PER_SCAN,
) -> DataFrame:
    """Return each pending post's position within its day and the pass that would score it.

    ``starved`` flags posts that a scorer limited to a day's first ``rows_per_scan`` rows never reads.
    """
    bucketed = add_range_buckets(
        posts.select(*POST_KEY, is_pending().alias("is_pending")), *POST_KEY
    )
    numbered = add_running_aggregates(
        bucketed,
        ["post_date"],
        ["post_time", "post_id"],
        col("range_no"),
        day_position=RunningAggregate(F.sum, lit(1)),
        queue_position=RunningAggregate(F.sum, col("is_pending").cast("int")),
    )
    return numbered.filter("is_pending").select(
        *POST_KEY,
        "day_position",
        "queue_position",
        ceil(col("queue_position") / posts_per_pass).alias("pass_number"),
        (col("day_position") > rows_per_scan).alias("starved"),
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile message fields by name and JSON type: count, first/last seen and schema conformance.

    If a message has duplicate keys, only the last occurrence is counted.
    """
    keys = map_keys("fields")
    keys_if_duplicated = when(size(array_distinct(keys)) < size(keys), keys)
    entries = with_columns_once(
        with_columns_once(records.distinct(), fields=parse_marked_fields()),
        names=keys_if_duplicated,
    ).select("msg_time", "names", posexplode("fields").alias("index", "key", "content"))
    later_keys = F.slice("names", col("index") + 2, size("names"))
    field_name = col("field_name")
    observed_type = col("json_type")
    declared_type = coalesce(
        *[when(field_name == f.name, _json_type_of(f.dataType)) for f in MESSAGE]
    )
    return (
        entries.filter(isnull("names") | ~array_contains(later_keys, col("key")))
        .groupBy(
            col("key").alias("field_name"), json_type(col("content")).alias("json_type")
        )
        .agg(
            count("*").alias("n_messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("field_name", strip_markers(field_name))
        .withColumn(
            "as_declared",
            declared_type.isNotNull() & observed_type.isin(declared_type, "null"),
        )
    )


def _json_type_of(data_type: DataType) -> str:
    return "number" if isinstance(data_type, NumericType) else data_type.typeName()
