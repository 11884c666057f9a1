"""DuckDB SQL that defines the expected results of the queries in ``collecting``."""

from newsgauge.plans import common_sql as sql

COLLECTED_MESSAGES = f"""
SELECT {sql.MESSAGE_FROM_LISTING} FROM {sql.NEWEST_POSTS_PER_POLL} WHERE {sql.IS_WATCHED}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_seq) = 1
"""

POSTS_AFTER_DAILY_RUN = f"""
SELECT {sql.KEY_FROM_MESSAGE}, subreddit, author, new_prob AS prob_fake, new_label AS prediction
FROM {sql.score_with_word_model(f"({COLLECTED_MESSAGES})")} WHERE {sql.HAS_USABLE_TIME}
"""

UNSEEN_POSTS = f"""
SELECT {sql.MESSAGE_FROM_LISTING}, poll_seq, count(*) OVER (PARTITION BY id) AS n_sightings
FROM (SELECT DISTINCT * FROM listings)
WHERE {sql.IS_WATCHED} AND id NOT IN (SELECT post_id FROM posts)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_seq) = 1
"""

NEWEST_POSTS_PER_SUBREDDIT = f"""
WITH last_seen AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY subreddit, id ORDER BY poll_seq DESC) = 1)
SELECT subreddit,
       row_number() OVER (PARTITION BY subreddit ORDER BY {sql.NEWEST_FIRST})::INT AS place,
       id, title, score, created_utc
FROM last_seen QUALIFY place <= 10
"""

POST_VERSIONS = """
WITH changes AS (
    SELECT *, lag([title, selftext, author]) OVER (PARTITION BY id ORDER BY poll_seq)
              IS DISTINCT FROM [title, selftext, author] AS is_new
    FROM (SELECT DISTINCT * FROM listings)),
numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY id ORDER BY poll_seq)::INT AS version_no
    FROM changes)
SELECT id, version_no, title, selftext, author, arg_min(polled_at, poll_seq) AS valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       count(*) AS n_sightings, max(score) AS max_score
FROM numbered GROUP BY id, version_no, title, selftext, author
"""

POLL_COVERAGE = f"""
WITH heads AS (
    SELECT *, min(poll_seq) OVER (PARTITION BY subreddit, id) AS first_poll FROM {sql.NEWEST_POSTS_PER_POLL}),
polls AS (
    SELECT subreddit, list(id) AS ids, bool_and(first_poll < poll_seq) AS is_idle,
           lag(ids) OVER (PARTITION BY subreddit ORDER BY poll_seq) AS previous
    FROM heads GROUP BY subreddit, poll_seq),
listed AS (SELECT subreddit, count(DISTINCT id) AS n_posts FROM listings GROUP BY subreddit),
caught AS (SELECT subreddit, count(DISTINCT id) AS n_caught FROM heads GROUP BY subreddit)
SELECT subreddit, count(*) AS n_polls, n_posts, n_posts - n_caught AS n_missed,
       count(*) FILTER (NOT list_has_any(ids, previous)) AS n_gap_polls,
       count(*) FILTER (is_idle) AS n_idle_polls
FROM polls JOIN listed USING (subreddit) JOIN caught USING (subreddit)
GROUP BY subreddit, n_posts, n_caught
"""
