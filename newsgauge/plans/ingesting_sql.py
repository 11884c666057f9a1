"""DuckDB reference SQL for the expected results of the ``ingesting`` queries."""

from newsgauge.plans import common_sql as sql

PARSED_MESSAGES = f"""
SELECT msg_partition, msg_offset, is_object, {sql.MESSAGE_COLUMNS} FROM {sql.PARSED_MESSAGES}
"""

QUARANTINED_MESSAGES = f"""
SELECT msg_partition, msg_offset, msg_time, reason, octet_length(value)::INT AS n_bytes
FROM {sql.PARSED_MESSAGES} WHERE reason IS NOT NULL
"""

MESSAGE_FIELD_PROFILE = f"""
WITH fields AS (
    SELECT msg_time, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type
    FROM {sql.PARSED_MESSAGES}, json_each(doc) AS field
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1)
SELECT field_name, json_type, count(*) AS n_messages,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       CASE WHEN field_name IN ('id', 'title', 'author', 'subreddit', 'url', 'text')
                THEN json_type IN ('string', 'null')
            WHEN field_name IN ('upvotes', 'created_utc') THEN json_type IN ('number', 'null')
            ELSE field_name = 'is_self' AND json_type IN ('boolean', 'null') END AS as_declared
FROM fields GROUP BY field_name, json_type
"""

POSTS_AFTER_INGEST = f"""
WITH incoming AS (SELECT *, {sql.PENDING_SCORES} FROM {sql.LATEST_MESSAGES})
SELECT {sql.POST_COLUMNS} FROM incoming
UNION ALL
SELECT {sql.POST_COLUMNS} FROM posts ANTI JOIN incoming USING ({sql.KEY})
"""

INGEST_COUNTS = f"""
SELECT post_date, count(DISTINCT (post_time, post_id)) AS n_posts, count(*) AS n_messages
FROM {sql.VALID_MESSAGES} GROUP BY post_date
UNION ALL
SELECT NULL, 0, count(*) FROM {sql.PARSED_MESSAGES} WHERE reason IS NOT NULL HAVING count(*) > 0
"""

POSTS_AFTER_REPLAY = f"""
WITH merged AS (
    SELECT {sql.KEY}, if(m.id IS NULL, p.title, m.title) AS title,
           if(m.id IS NULL, p.upvotes, m.upvotes) AS upvotes, {sql.SCORES},
           CASE WHEN m.id IS NULL THEN 'untouched'
                WHEN p.post_id IS NULL THEN 'inserted'
                WHEN p.title IS NOT DISTINCT FROM m.title AND p.text IS NOT DISTINCT FROM m.text
                    THEN 'kept'
                ELSE 'reset' END AS outcome,
           outcome IN ('untouched', 'kept') AS keeps
    FROM posts p FULL JOIN {sql.LATEST_MESSAGES} m USING ({sql.KEY}))
SELECT {sql.KEY}, title, upvotes, if(keeps, prob_fake, -1) AS prob_fake,
       if(keeps, prediction, NULL) AS prediction, if(keeps, last_checked, NULL) AS last_checked,
       outcome
FROM merged
"""

POSTS_AFTER_BULK_LOAD = f"""
WITH keyed AS (
    SELECT * REPLACE ({sql.utc_trunc("'second'", "post_time")} AS post_time),
           {sql.utc_date("post_time")} AS post_date, {sql.PENDING_SCORES}
    FROM archive_posts WHERE post_id IS NOT NULL AND post_time IS NOT NULL),
loaded AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY load_seq DESC) = 1)
SELECT {sql.POST_COLUMNS}
FROM loaded LEFT JOIN (SELECT {sql.KEY}, {sql.METADATA} FROM posts) USING ({sql.KEY})
UNION ALL
SELECT {sql.POST_COLUMNS} FROM posts ANTI JOIN loaded USING ({sql.KEY})
"""

EXPORTED_DAYS = """
SELECT post_date, count(*) AS n_posts,
       first(post_id ORDER BY post_time, post_id) AS first_post_id,
       last(post_id ORDER BY post_time, post_id) AS last_post_id,
       count(*) FILTER (text IS NULL) AS n_null_text,
       sum(strlen(concat(title, text)))::BIGINT AS n_text_bytes
FROM posts GROUP BY post_date
"""
