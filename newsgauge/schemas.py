"""Schemas and key columns for all datasets the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append ``fields`` as nullable columns."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A snapshot of one post from a single subreddit poll.
LISTING = schema(
    poll_seq=LONG,
    polled_at=TIMESTAMP,
    id=STRING,
    title=STRING,
    author=STRING,
    subreddit=STRING,
    score=INT,
    url=STRING,
    created_utc=DOUBLE,
    selftext=STRING,
    is_self=BOOLEAN,
)

# The nine fields of the JSON payload published to the topic for a post.
MESSAGE = schema(
    id=STRING,
    title=STRING,
    author=STRING,
    subreddit=STRING,
    upvotes=INT,
    url=STRING,
    created_utc=DOUBLE,
    text=STRING,
    is_self=BOOLEAN,
)

# One topic record. POSITION_COLUMNS identifies it; ARRIVAL_ORDER orders records across partitions.
RECORD = schema(msg_partition=LONG, msg_offset=LONG, msg_time=TIMESTAMP, value=BINARY)
POSITION_COLUMNS = ["msg_partition", "msg_offset"]
ARRIVAL_ORDER = ["msg_time", *POSITION_COLUMNS]
SENT_MESSAGE = schema(MESSAGE, msg_time=TIMESTAMP, msg_partition=LONG, msg_offset=LONG)

POST = schema(
    post_id=STRING,
    title=STRING,
    subreddit=STRING,
    text=STRING,
    post_date=DATE,
    post_time=TIMESTAMP,
    prob_fake=FLOAT,
    prediction=STRING,
    last_checked=TIMESTAMP,
    author=STRING,
    upvotes=INT,
    url=STRING,
    is_self=BOOLEAN,
)
POST_KEY = ["post_date", "post_time", "post_id"]
SCORE_COLUMNS = ["prob_fake", "prediction", "last_checked"]
METADATA_COLUMNS = ["author", "upvotes", "url", "is_self"]

# A stored post keeps its source record's time and position so an older record cannot overwrite it.
STORED_POST = schema(POST, msg_time=TIMESTAMP, msg_partition=LONG, msg_offset=LONG)

MODEL_OUTPUT = schema(
    output_id=LONG,
    post_id=STRING,
    post_date=DATE,
    post_time=STRING,
    logits=ArrayType(FLOAT),
    scored_at=TIMESTAMP,
)

ARCHIVE_POST = schema(
    load_seq=LONG,
    post_id=STRING,
    title=STRING,
    subreddit=STRING,
    text=STRING,
    post_time=TIMESTAMP,
)

FACT_CHECK = schema(post_id=STRING, verdict=STRING, checked_at=TIMESTAMP)

MODEL_TOKEN = schema(
    token=STRING,
    token_id=LONG,
    weight_true=DOUBLE,
    weight_fake=DOUBLE,
    embedding=ArrayType(FLOAT),
)

MODEL_UNIT = schema(
    unit_id=LONG,
    bias=DOUBLE,
    in_weights=ArrayType(FLOAT),
    out_true=DOUBLE,
    out_fake=DOUBLE,
)

# One file from a transformer model directory.
MODEL_FILE = schema(file_name=STRING, content=BINARY)
