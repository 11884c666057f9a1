"""DuckDB reference SQL that computes the expected results of the ``upkeep`` queries."""

from newsgauge.plans import common_sql as sql

DATA_QUALITY_VIOLATIONS = f"""
WITH checked AS (
    SELECT {sql.KEY}, unnest([
        if(post_date != {sql.utc_date("post_time")}, 'wrong_date', NULL),
        if(title IS NULL AND text IS NULL, 'no_content', NULL),
        if(n_rows > 1, 'repeated_id', NULL),
        if(NOT {sql.IS_PENDING} AND NOT {sql.IS_SCORED}, 'bad_score', NULL),
        if({sql.IS_PENDING} AND prediction IS NOT NULL
           OR {sql.IS_SCORED} AND prediction IS DISTINCT FROM {sql.LABEL}, 'bad_label', NULL),
        if({sql.IS_PENDING} AND last_checked IS NOT NULL
           OR {sql.IS_SCORED} AND (last_checked IS NULL OR last_checked < post_time),
           'bad_check_time', NULL)]) AS problem
    FROM (SELECT *, count(*) OVER (PARTITION BY post_id) AS n_rows FROM posts))
SELECT * FROM checked WHERE problem IS NOT NULL
"""

TOPIC_TABLE_RECONCILIATION = f"""
WITH compared AS (
    SELECT post_date, m.id IS NOT NULL AS is_sent, p.post_id IS NOT NULL AS is_stored,
           [m.title, m.subreddit, m.text] IS NOT DISTINCT FROM [p.title, p.subreddit, p.text]
               AS is_same
    FROM {sql.LATEST_MESSAGES} m FULL JOIN posts p USING ({sql.KEY}))
SELECT post_date, count(*) FILTER (is_sent AND is_stored AND is_same) AS n_same,
       count(*) FILTER (is_sent AND is_stored AND NOT is_same) AS n_different,
       count(*) FILTER (NOT is_stored) AS n_topic_only, count(*) FILTER (NOT is_sent) AS n_table_only
FROM compared GROUP BY post_date
"""

SCORING_BACKLOG = f"""
WITH days AS (
    SELECT post_date, count(*) AS n_posts, count(*) FILTER ({sql.IS_PENDING}) AS n_pending,
           count(*) FILTER ({sql.IS_SCORED}) AS n_scored,
           min(post_time) FILTER ({sql.IS_PENDING}) AS oldest_pending,
           list_sort(list((epoch_us(last_checked) - epoch_us(post_time)) // 1000000)
                     FILTER ({sql.IS_SCORED} AND last_checked >= post_time)) AS waits
    FROM posts GROUP BY post_date)
SELECT * EXCLUDE (waits), waits[(len(waits) * 50 + 99) // 100] AS p50_wait_seconds,
       waits[(len(waits) * 95 + 99) // 100] AS p95_wait_seconds
FROM days
"""

SCORING_QUEUE = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY post_date ORDER BY post_time, post_id) AS day_position
    FROM posts)
SELECT {sql.KEY}, day_position,
       row_number() OVER (PARTITION BY post_date ORDER BY day_position) AS queue_position,
       (queue_position + 49) // 50 AS pass_number, day_position > 150 AS starved
FROM placed WHERE {sql.IS_PENDING}
"""

SCORES_AFTER_REPAIR = f"""
WITH marked AS (
    SELECT *, {sql.utc_date("post_time")} AS own_date,
           title IS NULL AND text IS NULL AND post_date != own_date AS is_stray
    FROM posts),
offers AS (
    SELECT own_date AS post_date, post_time, post_id, {sql.SCORES}
    FROM marked WHERE is_stray AND {sql.IS_SCORED}
    QUALIFY row_number() OVER (PARTITION BY post_time, post_id ORDER BY marked.post_date DESC) = 1),
repairs AS (
    SELECT * FROM offers SEMI JOIN (SELECT * FROM posts WHERE {sql.IS_PENDING}) USING ({sql.KEY}))
SELECT *, true AS repaired FROM repairs
UNION ALL
SELECT {sql.KEY}, {sql.SCORES}, false
FROM marked ANTI JOIN repairs USING ({sql.KEY}) WHERE NOT is_stray
"""

BACKFILLED_POSTS = f"""
WITH bare AS (
    SELECT {sql.KEY} FROM posts
    WHERE author IS NULL AND upvotes IS NULL AND url IS NULL AND is_self IS NULL)
SELECT {sql.KEY}, {sql.METADATA}, id IS NOT NULL AS has_message
FROM bare LEFT JOIN {sql.LATEST_MESSAGES} USING ({sql.KEY})
"""

POSTS_AFTER_REFRESH = f"""
WITH last_seen AS (
    SELECT id, title AS new_title, selftext, score FROM listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_seq DESC) = 1),
compared AS (
    SELECT *, id IS NOT NULL AND [title, text] IS DISTINCT FROM [new_title, selftext] AS edited
    FROM posts LEFT JOIN last_seen ON id = post_id)
SELECT {sql.KEY}, if(edited, new_title, title) AS title, if(edited, selftext, text) AS text,
       coalesce(score, upvotes) AS upvotes, if(edited, -1, prob_fake) AS prob_fake,
       if(edited, NULL, prediction) AS prediction, if(edited, NULL, last_checked) AS last_checked,
       edited AS content_changed
FROM compared
"""
