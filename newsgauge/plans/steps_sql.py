"""DuckDB reference SQL that computes the expected results of the ``steps`` queries."""

from newsgauge.plans import common_sql as sql
from newsgauge.plans import scoring_sql

_ALL_PARSED = sql.parse_records("post_messages")
_PENDING_POSTS = f"(SELECT * FROM posts WHERE {sql.IS_PENDING})"
_ROW_NUMBER_IN_DAY = "row_number() OVER (PARTITION BY post_date ORDER BY post_time, post_id)::INT AS place"

ALL_LISTINGS = "SELECT * FROM listings"

WATCHED_LISTINGS = f"SELECT * FROM listings WHERE {sql.IS_WATCHED}"

POLL_HEADS = f"SELECT * FROM {sql.NEWEST_POSTS_PER_POLL}"

LISTED_IDS = "SELECT DISTINCT id FROM listings"

AUTHOR_NAMES = "SELECT poll_seq, id, coalesce(author, 'None') AS author FROM listings"

LISTINGS_AS_MESSAGES = f"SELECT {sql.MESSAGE_FROM_LISTING} FROM listings"

RECORD_SIZES = """
SELECT msg_partition, msg_offset, msg_time, octet_length(value)::INT AS n_bytes FROM post_messages
"""

RECORD_TEXTS = (
    "SELECT msg_partition, msg_offset, try(decode(value)) AS json FROM post_messages"
)

RECORD_FIELDS = f"SELECT {sql.MESSAGE_COLUMNS} FROM {_ALL_PARSED}"

LISTED_POST_TIMES = (
    f"SELECT poll_seq, id, created_utc, {sql.POST_TIME} AS post_time FROM listings"
)

ARCHIVE_DATES = f"""
SELECT load_seq, post_time, {sql.utc_date("post_time")} AS post_date FROM archive_posts
"""

MESSAGES_AS_POSTS = f"""
SELECT post_id, title, subreddit, text, post_date, post_time, {sql.PENDING_SCORES}
FROM (SELECT *, {sql.KEY_FROM_MESSAGE} FROM {_ALL_PARSED} WHERE reason IS NULL)
"""

REQUEUED_SCORES = f"""
SELECT {sql.KEY}, {sql.SCORES} FROM posts WHERE {sql.IS_SCORED}
UNION ALL
SELECT {sql.KEY}, {sql.PENDING_SCORES} FROM posts WHERE NOT {sql.IS_SCORED}
"""

ALL_POSTS = "SELECT * FROM posts"

RECORDS_PER_POST_DATE = f"""
SELECT if(reason IS NULL, {sql.utc_date(sql.POST_TIME)}, NULL) AS post_date, count(*) AS n_records
FROM {_ALL_PARSED} GROUP BY 1
"""

POST_AGES = (
    f"SELECT {sql.KEY}, (DATE '2025-11-09' - post_date)::INT AS age_days FROM posts"
)

SINGLE_DAY_POSTS = """
SELECT post_id, title, text, prob_fake, post_time FROM posts WHERE post_date = DATE '2025-11-09'
"""

PENDING_POSTS = f"SELECT * FROM {_PENDING_POSTS}"

OLDEST_POSTS_PER_DAY = (
    f"SELECT {sql.KEY}, prob_fake, {_ROW_NUMBER_IN_DAY} FROM posts QUALIFY place <= 150"
)

OLDEST_PENDING_PER_DAY = f"""
SELECT {sql.KEY}, prob_fake, {_ROW_NUMBER_IN_DAY} FROM {_PENDING_POSTS} QUALIFY place <= 50
"""

FULL_TEXTS = f"SELECT {sql.KEY}, {sql.FULL_TEXT} AS full_text FROM posts"

INPUT_TOKENS = f"""
SELECT {sql.KEY}, len(kept)::INT AS n_tokens, coalesce(array_to_string(kept, ' '), '') AS tokens
FROM (SELECT *, {sql.ALL_TOKENS}[1:510] AS kept FROM posts)
"""

WORD_MODEL_SCORES = f"""
SELECT {sql.KEY}, new_prob AS prob_fake, new_label AS prediction FROM {sql.score_with_word_model("posts")}
"""

OUTPUT_PROBABILITIES = f"""
SELECT output_id, if({scoring_sql.HAS_FINITE_LOGITS}, {scoring_sql.SOFTMAX}, NULL) AS prob_fake
FROM model_outputs
"""

OUTPUT_TIMES = (
    f"SELECT output_id, {scoring_sql.OUTPUT_TIME} AS post_time FROM model_outputs"
)

SCORED_POSTS = f"SELECT {sql.KEY}, prob_fake FROM posts WHERE {sql.IS_SCORED}"

LABELS = f"""
SELECT {sql.KEY}, prob_fake, if({sql.IS_SCORED}, {sql.LABEL}, NULL) AS prediction FROM posts
"""

SCORE_UPDATES = f"""
SELECT {sql.KEY}, new_prob AS prob_fake, new_label AS prediction,
       TIMESTAMPTZ '2025-11-17 00:00:00+00' AS last_checked
FROM {sql.score_with_word_model(_PENDING_POSTS)}
"""

SCORE_UPDATES_PER_DAY = f"""
SELECT post_date, count(*) AS n_scored FROM {_PENDING_POSTS} GROUP BY post_date
"""

DAILY_COUNTS_AFTER_EMPTY_BATCH = f"""
SELECT post_date, count(*) AS n_posts, count(*) FILTER ({sql.IS_PENDING}) AS n_first_pass,
       0::BIGINT AS n_second_pass
FROM posts GROUP BY post_date
"""
