"""Convert topic records to typed messages and post rows. Parsing supports streaming and batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from newsgauge.functions.clock import from_epoch, utc_date
from newsgauge.functions.message_json import decode_message
from newsgauge.functions.scores import pending_columns
from newsgauge.operators.ranking import get_latest_records
from newsgauge.operators.rows import with_columns_once
from newsgauge.schemas import ARRIVAL_ORDER, POST_KEY, STORED_POST


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``is_object`` and the nine message fields, without dropping or failing on any record."""
    decoded = with_columns_once(records, message=decode_message())
    return decoded.select(
        *records.columns, col("message").isNotNull().alias("is_object"), "message.*"
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse records and add the post key, or a rejection ``reason`` for invalid records.

    Only rejected records keep their raw ``value``.
    """
    post_time = from_epoch(col("created_utc"))
    reason = (
        when(~col("is_object"), "malformed")
        .when(col("id").isNull(), "missing_id")
        .when(post_time.isNull(), "bad_time")
    )
    return parse_records(records).withColumns(
        {
            "reason": reason,
            "value": when(reason.isNotNull(), col("value")),
            "post_id": col("id"),
            "post_time": post_time,
            "post_date": when(reason.isNull(), utc_date(post_time)),
        }
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason", "value", "is_object")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL").select(
        *ARRIVAL_ORDER, "value", "reason"
    )


def parse_valid_messages(records: DataFrame) -> DataFrame:
    """Return the valid messages with their fields, topic position and post key."""
    return filter_accepted(validate_records(records))


def to_pending_posts(messages: DataFrame) -> DataFrame:
    """Convert each valid message to a pending row of the post table."""
    return messages.withColumns(pending_columns()).select(*STORED_POST.names)


def get_latest_posts(messages: DataFrame) -> DataFrame:
    """Return one pending row per post key, from the latest valid message by arrival order."""
    return to_pending_posts(get_latest_records(messages, POST_KEY, ARRIVAL_ORDER))
