"""DuckDB reference SQL for the expected results of the ``monitors`` queries, computed in batch."""

from newsgauge.plans import common_sql as sql
from newsgauge.plans.reports_sql import SOURCE_CREDIBILITY

FIRST_SIGHTINGS = f"""
SELECT {sql.MESSAGE_COLUMNS}, msg_time, msg_partition, msg_offset FROM {sql.FIRST_MESSAGES}
"""

HOURLY_RELIABILITY = f"""
SELECT subreddit, {sql.utc_trunc("'hour'", "post_time")} AS hour_start, count(*) AS n_posts,
       count(*) FILTER (new_label = 'Fake') AS n_fake, avg(new_prob::DOUBLE) AS avg_prob_fake
FROM {sql.score_with_word_model(sql.FIRST_MESSAGES)} GROUP BY 1, 2
"""

PARTITION_PROGRESS = f"""
SELECT msg_partition, count(*) AS n_records, count(DISTINCT msg_offset) AS n_messages,
       count(DISTINCT msg_offset) FILTER (reason IS NOT NULL) AS n_invalid,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - n_messages AS n_missing_offsets,
       max(msg_time) AS last_msg_time
FROM {sql.parse_records("post_messages")} GROUP BY msg_partition
"""

LATE_MESSAGES = f"""
SELECT msg_partition, msg_offset, id, post_time,
       max(post_time) OVER (
           PARTITION BY msg_partition ORDER BY msg_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       (epoch(newest_before) - epoch(post_time))::BIGINT AS seconds_late
FROM {sql.VALID_MESSAGES} QUALIFY seconds_late > 3600
"""

DOMAIN_ALERTS = f"""
SELECT domain, to_timestamp((floor(posted / 3600) - hours_back) * 3600) AS window_start,
       count(*) AS n_scored, count(*) FILTER (fake) AS n_fake
FROM (SELECT *, unnest(range(6)) AS hours_back FROM {sql.ENRICHED_POSTS})
WHERE scored AND domain IS NOT NULL GROUP BY 1, 2 HAVING n_scored >= 3 AND 2 * n_fake > n_scored
"""

AUTHOR_BURSTS = f"""
WITH signed AS (SELECT DISTINCT author, id, post_time FROM {sql.VALID_MESSAGES} WHERE author != 'None'),
paused AS (
    SELECT *, epoch(post_time) - epoch(lag(post_time) OVER in_order) > 1800 AS after_pause
    FROM signed WINDOW in_order AS (PARTITION BY author ORDER BY post_time, id)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS burst_no
    FROM paused WINDOW in_order AS (PARTITION BY author ORDER BY post_time, id))
SELECT author, min(post_time) AS burst_start, max(post_time) AS burst_end, count(*) AS n_posts
FROM numbered GROUP BY author, burst_no HAVING n_posts >= 3
"""

CORROBORATED_STORIES = f"""
WITH arrivals AS (
    SELECT {sql.STORY} AS story, {sql.DOMAIN} AS domain, min(msg_time) AS reached
    FROM {sql.VALID_MESSAGES} GROUP BY 1, 2),
ordered AS (
    SELECT story, list(domain ORDER BY reached, domain) AS domains,
           list(reached ORDER BY reached) AS times
    FROM arrivals WHERE story IS NOT NULL AND domain IS NOT NULL GROUP BY story)
SELECT story, domains[1] AS first_domain, times[1] AS first_seen, domains[2] AS second_domain,
       times[2] AS corroborated_at, len(domains) AS n_domains
FROM ordered WHERE n_domains >= 2
"""

TAGGED_LINKS = f"""
WITH ratings AS ({SOURCE_CREDIBILITY})
SELECT msg_partition, msg_offset, domain, coalesce(n_scored, 0) AS n_scored,
       coalesce(credibility, (SELECT max(overall_true_share) FROM ratings)) AS credibility
FROM (SELECT *, {sql.DOMAIN} AS domain FROM {sql.VALID_MESSAGES}) LEFT JOIN ratings USING (domain)
WHERE domain IS NOT NULL
"""

MESSAGES_WITH_OUTPUTS = f"""
SELECT msg_partition, msg_offset, output_id, m.post_id,
       (epoch_us(scored_at) - epoch_us(msg_time)) // 1000 AS wait_millis
FROM {sql.VALID_MESSAGES} m
LEFT JOIN (SELECT DISTINCT output_id, post_id, scored_at FROM model_outputs) o
    ON o.post_id = m.post_id AND epoch_us(scored_at) - epoch_us(msg_time) BETWEEN 0 AND 3600000000
"""
