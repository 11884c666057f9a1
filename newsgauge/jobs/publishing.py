"""Publish the daily report table used by the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from newsgauge.analytics.reliability import daily_by_dimension
from newsgauge.functions.clock import start_of_day, utc_date
from newsgauge.schemas import DATE, DOUBLE, LONG, STRING, schema
from newsgauge.sources.tables import Days, DayTable, build_date_filter

REPORT_SCHEMA = schema(
    report_date=DATE,
    dimension=STRING,
    name=STRING,
    n_posts=LONG,
    n_scored=LONG,
    n_fake=LONG,
    avg_prob_fake=DOUBLE,
    fake_rate=DOUBLE,
    reliability=DOUBLE,
)


def report_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, REPORT_SCHEMA, ["report_date", "dimension", "name"])


def publish_reports(
    posts: DataFrame, reports: DayTable, days: Days | None = None
) -> None:
    """Overwrite only the report partitions for ``days`` (by default, every day that has posts)."""
    reports.create()
    if days is None:
        reports.write(daily_by_dimension(posts))
    elif days := sorted(map(str, days)):
        # Reports use post_time, not the partition date. A plain range filter enables file skipping.
        start_date = lit(days[0]).cast("date")
        end_date = lit(days[-1]).cast("date")
        in_range = col("post_time").between(
            start_of_day(start_date), start_of_day(date_add(end_date, 1))
        )
        filtered_posts = posts.filter(
            in_range & build_date_filter(utc_date("post_time"), days)
        )
        reports.replace_days(daily_by_dimension(filtered_posts), days)
