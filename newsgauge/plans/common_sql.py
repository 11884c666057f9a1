"""DuckDB SQL fragments shared by the expected-result queries."""

KEY = "post_date, post_time, post_id"
SCORES = "prob_fake, prediction, last_checked"
METADATA = "author, upvotes, url, is_self"
POST_COLUMNS = (
    f"post_id, title, subreddit, text, post_date, post_time, {SCORES}, {METADATA}"
)
MESSAGE_COLUMNS = (
    "id, title, author, subreddit, upvotes, url, created_utc, text, is_self"
)
IS_WATCHED = "subreddit IN ('news', 'worldnews', 'politics', 'inthenews', 'economics', 'business')"

THRESHOLD = "0.85::DOUBLE"
IS_PENDING = "(prob_fake IS NULL OR prob_fake = -1)"
IS_SCORED = (
    "coalesce(prob_fake::DOUBLE BETWEEN 0 AND 1 AND NOT isnan(prob_fake), false)"
)
IS_FAKE = f"({IS_SCORED} AND prob_fake::DOUBLE > {THRESHOLD})"
IS_TRUE = f"({IS_SCORED} AND prob_fake::DOUBLE <= {THRESHOLD})"
LABEL = f"if(prob_fake::DOUBLE > {THRESHOLD}, 'Fake', 'True')"
MEAN_SCORE = f"avg(prob_fake::DOUBLE) FILTER ({IS_SCORED})"
PENDING_SCORES = "-1::FLOAT AS prob_fake, NULL::VARCHAR AS prediction, NULL::TIMESTAMPTZ AS last_checked"

AUTHOR = "nullif(author, 'None')"
DOMAIN = r"""if(is_self IS TRUE, NULL, nullif(regexp_replace(
    regexp_extract(lower(url), '^https?://([^/:?#]*)', 1), '^(www|m)\.', ''), ''))"""
HEADLINE_WORDS = r"regexp_extract_all(lower(title), '[\p{L}\p{N}]+')"
STORY = f"nullif(array_to_string({HEADLINE_WORDS}, ' '), '')"
FULL_TEXT = "coalesce(title, '') || ' ' || coalesce(text, '')"
ALL_TOKENS = rf"regexp_extract_all({FULL_TEXT}, '[\p{{L}}\p{{N}}]+')"

# The posts with all row-level derived columns.
ENRICHED_POSTS = f"""(
    SELECT *, {DOMAIN} AS domain, {STORY} AS story, epoch(post_time)::BIGINT AS posted,
           {IS_SCORED} AS scored, {IS_FAKE} AS fake
    FROM posts)"""

LABELLED_POSTS = """(
    SELECT posts.*, verdict = 'Fake' AS ruled_fake
    FROM posts JOIN fact_checks USING (post_id) WHERE verdict IN ('Fake', 'True'))"""


def utc_date(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_trunc(grain: str, timestamp: str) -> str:
    return f"(date_trunc({grain}, {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def utc_week(timestamp: str) -> str:
    return utc_date(utc_trunc("'week'", timestamp))


def sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(least(-({log_odds}), 709))))"


def score_with_word_model(relation: str) -> str:
    """Build SQL that scores the title and text in ``relation``, adding ``new_prob`` and ``new_label``."""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {relation}),
        tokens AS (SELECT row_no, unnest({ALL_TOKENS}[1:510]) AS token FROM numbered),
        sums AS (
            SELECT row_no, sum(weight_fake - weight_true) AS z
            FROM tokens JOIN model_tokens USING (token) GROUP BY row_no)
        SELECT numbered.* EXCLUDE (row_no), {sigmoid("coalesce(z, 0)")}::FLOAT AS new_prob,
               if(new_prob::DOUBLE > {THRESHOLD}, 'Fake', 'True') AS new_label
        FROM numbered LEFT JOIN sums USING (row_no))"""


def parse_records(records: str) -> str:
    """Build SQL that adds the JSON document, nine message fields and rejection reason to ``records``."""
    return rf"""(
        SELECT *, doc IS NOT NULL AS is_object,
            doc ->> '$.id' AS id, doc ->> '$.title' AS title, doc ->> '$.author' AS author,
            doc ->> '$.subreddit' AS subreddit,
            if(json_type(doc, '$.upvotes') LIKE '%BIGINT',
               try_cast(doc ->> '$.upvotes' AS INT), NULL) AS upvotes,
            doc ->> '$.url' AS url,
            if(json_type(doc, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               try_cast(doc ->> '$.created_utc' AS DOUBLE), NULL) AS created_utc,
            doc ->> '$.text' AS text,
            if(json_type(doc, '$.is_self') = 'BOOLEAN',
               try_cast(doc ->> '$.is_self' AS BOOLEAN), NULL) AS is_self,
            CASE WHEN doc IS NULL THEN 'malformed'
                 WHEN id IS NULL THEN 'missing_id'
                 WHEN ({HAS_USABLE_TIME}) IS NOT TRUE THEN 'bad_time' END AS reason
        FROM (
            SELECT *, try(decode(value)) AS decoded,
                   if(json_valid(decoded) AND regexp_matches(decoded, '^\s*[{{]'), decoded, NULL) AS doc
            FROM {records}))"""


HAS_USABLE_TIME = "created_utc >= 0 AND created_utc < 253402300800"
POST_TIME = f"to_timestamp(if({HAS_USABLE_TIME}, floor(created_utc), NULL))"
KEY_FROM_MESSAGE = (
    f"{utc_date(POST_TIME)} AS post_date, {POST_TIME} AS post_time, id AS post_id"
)

PARSED_MESSAGES = parse_records("(SELECT DISTINCT * FROM post_messages)")
VALID_MESSAGES = (
    f"(SELECT *, {KEY_FROM_MESSAGE} FROM {PARSED_MESSAGES} WHERE reason IS NULL)"
)
LATEST_MESSAGES = f"""(
    SELECT * FROM {VALID_MESSAGES}
    QUALIFY row_number() OVER (
        PARTITION BY {KEY} ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1)"""
FIRST_MESSAGES = f"""(
    SELECT * FROM {VALID_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time, msg_partition, msg_offset) = 1)"""

NEWEST_FIRST = "if(isnan(created_utc), NULL, created_utc) DESC NULLS LAST, id DESC"
NEWEST_POSTS_PER_POLL = f"""(
    SELECT * FROM (SELECT DISTINCT * FROM listings)
    QUALIFY row_number() OVER (PARTITION BY subreddit, poll_seq ORDER BY {NEWEST_FIRST}) <= 10)"""
MESSAGE_FROM_LISTING = """id, title, coalesce(author, 'None') AS author, subreddit,
    score AS upvotes, url, created_utc, selftext AS text, is_self"""
