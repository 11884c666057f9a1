"""DuckDB reference SQL for the expected results of the ``reports`` queries."""

from newsgauge.plans import common_sql as sql

_POSTS = sql.ENRICHED_POSTS

_COUNTS = "count(*) AS n_posts, count(*) FILTER (scored) AS n_scored, count(*) FILTER (fake) AS n_fake"
_MEASURES = f"""{_COUNTS}, {sql.MEAN_SCORE} AS avg_prob_fake,
    n_fake / nullif(n_scored, 0) AS fake_rate, 1 - avg_prob_fake AS reliability"""

RELIABILITY_BY_SUBREDDIT = (
    f"SELECT subreddit, {_MEASURES} FROM {_POSTS} GROUP BY subreddit"
)

RELIABILITY_BY_AUTHOR = f"""
SELECT author, {_MEASURES}, count(DISTINCT subreddit) AS n_subreddits
FROM {_POSTS} WHERE author != 'None' GROUP BY author
"""

RELIABILITY_BY_DOMAIN = f"""
SELECT domain, {_MEASURES} FROM {_POSTS} WHERE domain IS NOT NULL GROUP BY domain
"""

RELIABILITY_BY_PERIOD = f"""
SELECT grain, {sql.utc_trunc("grain", "post_time")} AS period_start, {_MEASURES}
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM {_POSTS}) GROUP BY 1, 2
"""

RELIABILITY_CUBE = f"""
SELECT grouping(subreddit, domain, week_start)::INT AS rolled_up, subreddit, domain, week_start,
       {_COUNTS}, count(DISTINCT {sql.AUTHOR}) AS n_authors, 1 - {sql.MEAN_SCORE} AS reliability
FROM (SELECT *, {sql.utc_week("post_time")} AS week_start FROM {_POSTS})
GROUP BY CUBE (subreddit, domain, week_start) HAVING count(*) > 0
"""

RELIABILITY_TREND = f"""
WITH dated AS (
    SELECT subreddit, {sql.utc_date("post_time")} AS own_date, if(scored, prob_fake::DOUBLE, NULL) AS p
    FROM {_POSTS} WHERE subreddit IS NOT NULL),
calendar AS (
    SELECT subreddit,
           unnest(generate_series(min(own_date), max(own_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM dated GROUP BY subreddit)
SELECT subreddit, report_date, count(p) FILTER (own_date = report_date) AS n_scored,
       count(p) FILTER (report_date - own_date BETWEEN 0 AND 6) AS n_scored_7d,
       1 - avg(p) FILTER (report_date - own_date BETWEEN 0 AND 6) AS reliability_7d,
       1 - avg(p) FILTER (report_date - own_date BETWEEN 7 AND 13) AS reliability_prev_7d
FROM calendar JOIN dated USING (subreddit) GROUP BY subreddit, report_date
"""

UPVOTE_WEIGHTED_RELIABILITY = f"""
SELECT subreddit, is_self, count(*) AS n_scored, sum(weight)::BIGINT AS total_weight,
       1 - sum(weight * prob_fake::DOUBLE) / nullif(total_weight, 0) AS weighted_reliability,
       sum(if(fake, weight, 0)) / nullif(total_weight, 0) AS fake_vote_share,
       median(upvotes::DOUBLE) FILTER (fake) AS median_fake_upvotes,
       median(upvotes::DOUBLE) FILTER (NOT fake) AS median_true_upvotes
FROM (SELECT *, greatest(upvotes, 0) AS weight FROM {_POSTS})
WHERE scored AND upvotes IS NOT NULL GROUP BY subreddit, is_self
"""

DAILY_REPORTS = f"""
SELECT {sql.utc_date("post_time")} AS report_date, dimension, name, {_MEASURES}
FROM (SELECT *, unnest(['subreddit', 'author', 'domain']) AS dimension,
             unnest([subreddit, {sql.AUTHOR}, domain]) AS name
      FROM {_POSTS})
WHERE name IS NOT NULL GROUP BY 1, 2, 3
"""

SOURCE_CREDIBILITY = f"""
SELECT *, (n_true + 10 * overall_true_share) / (n_scored + 10) AS credibility
FROM (
    SELECT domain, count(*) FILTER (scored) AS n_scored,
           count(*) FILTER (scored AND NOT fake) AS n_true,
           sum(n_true) OVER () / nullif(sum(n_scored) OVER (), 0) AS overall_true_share
    FROM {_POSTS} WHERE domain IS NOT NULL GROUP BY domain)
"""

POST_TRUST_SIGNALS = f"""
WITH described AS {_POSTS}
SELECT {sql.KEY}, domain, if(scored, fake, NULL) AS is_fake, credibility,
       (SELECT count(DISTINCT other.domain) FROM described other
        WHERE other.story = own.story AND other.domain IS DISTINCT FROM own.domain
       ) AS n_other_domains
FROM described own LEFT JOIN ({SOURCE_CREDIBILITY}) USING (domain)
"""

CREDIBILITY_AT_POST_TIME = f"""
WITH links AS (SELECT * FROM {_POSTS} WHERE domain IS NOT NULL)
SELECT own.post_date, own.post_time, own.post_id, own.domain,
       count(known.post_id) AS n_scored_before, count(*) FILTER (known.fake) AS n_fake_before,
       n_fake_before / nullif(n_scored_before, 0) AS fake_rate_before
FROM links own LEFT JOIN (SELECT * FROM links WHERE scored AND last_checked IS NOT NULL) known
    ON known.domain = own.domain AND greatest(known.post_time, known.last_checked) < own.post_time
GROUP BY 1, 2, 3, 4
"""

_TRUST_STEPS = ",\n".join(f"""authors_{step} AS MATERIALIZED (
        SELECT author, count(*) AS n_links, avg(trust) AS trust
        FROM links JOIN domains_{step - 1} USING (domain) GROUP BY author),
    domains_{step} AS MATERIALIZED (
        SELECT domain, count(*) AS n_links, (any_value(base.trust) + avg(a.trust)) / 2 AS trust
        FROM links JOIN authors_{step} a USING (author) JOIN domains_0 base USING (domain)
        GROUP BY domain)""" for step in range(1, 11))

PROPAGATED_TRUST = f"""
WITH signed AS (SELECT * FROM {_POSTS} WHERE domain IS NOT NULL AND author != 'None'),
links AS MATERIALIZED (SELECT DISTINCT author, domain FROM signed),
domains_0 AS MATERIALIZED (
    SELECT domain,
           (count(*) FILTER (scored AND NOT fake) + 1) / (count(*) FILTER (scored) + 2) AS trust
    FROM signed GROUP BY domain),
{_TRUST_STEPS}
SELECT 'author' AS kind, author AS name, n_links, trust FROM authors_10
UNION ALL
SELECT 'domain', * FROM domains_10
"""

FAKE_SPIKE_HOURS = f"""
WITH hours AS (
    SELECT subreddit, {sql.utc_trunc("'hour'", "post_time")} AS hour_start, count(*) AS n_fake,
           count(DISTINCT {sql.AUTHOR}) AS n_authors
    FROM {_POSTS} WHERE fake AND subreddit IS NOT NULL GROUP BY 1, 2)
SELECT own.subreddit, own.hour_start, own.n_fake,
       coalesce(sum(earlier.n_fake), 0)::BIGINT AS n_fake_before, own.n_authors
FROM hours own LEFT JOIN hours earlier
    ON earlier.subreddit = own.subreddit
    AND epoch(own.hour_start) - epoch(earlier.hour_start) BETWEEN 1 AND 86400
GROUP BY 1, 2, 3, 5 HAVING own.n_fake >= 2 AND 8 * own.n_fake > n_fake_before
"""

TOP_FAKE_POSTS = f"""
SELECT subreddit, post_date,
       row_number() OVER (
           PARTITION BY subreddit, post_date
           ORDER BY upvotes DESC NULLS LAST, prob_fake DESC, post_time, post_id)::INT AS place,
       post_id, post_time, title, upvotes, prob_fake
FROM posts WHERE {sql.IS_FAKE} AND subreddit IS NOT NULL QUALIFY place <= 10
"""

TOP_FAKE_DOMAINS = f"""
WITH counts AS (
    SELECT subreddit, domain, count(*) AS n_fake,
           n_fake / sum(n_fake) OVER (PARTITION BY subreddit) AS fake_share
    FROM {_POSTS} WHERE fake AND subreddit IS NOT NULL AND domain IS NOT NULL GROUP BY 1, 2)
SELECT subreddit, (row_number() OVER ranking)::INT AS place, domain, n_fake, fake_share,
       sum(fake_share) OVER ranking AS running_share
FROM counts WINDOW ranking AS (PARTITION BY subreddit ORDER BY n_fake DESC, domain)
QUALIFY place <= 5
"""

FAKE_HEADLINE_WORDS = f"""
WITH totals AS (
    SELECT count(*) FILTER ({sql.IS_FAKE}) AS f, count(*) FILTER ({sql.IS_TRUE}) AS t FROM posts),
words AS (
    SELECT unnest(list_distinct({sql.HEADLINE_WORDS})) AS word, {sql.IS_FAKE} AS fake
    FROM posts WHERE {sql.IS_SCORED})
SELECT word, count(*) FILTER (fake) AS n_fake, count(*) FILTER (NOT fake) AS n_true,
       ((n_fake + 0.5) / (f - n_fake + 0.5)) / ((n_true + 0.5) / (t - n_true + 0.5)) AS odds_ratio
FROM words, totals GROUP BY word, f, t HAVING count(*) >= 5
"""

FREQUENT_FAKE_PHRASES = f"""
WITH phrases AS (
    SELECT {sql.utc_week("post_time")} AS week_start,
           unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase
    FROM (SELECT *, {sql.HEADLINE_WORDS} AS words FROM posts WHERE {sql.IS_FAKE}))
SELECT week_start, phrase, count(*) AS n_estimated,
       sum(n_estimated) OVER (PARTITION BY week_start)::BIGINT AS n_total
FROM phrases GROUP BY 1, 2 QUALIFY n_estimated >= greatest(3, 0.0002 * n_total)
"""

# Exact counts; the query's estimates must match them within a tolerance.
EXACT_FAKE_SPREADERS = f"""
SELECT subreddit, grain, period_start, count(*) AS n_fake,
       count(DISTINCT {sql.AUTHOR}) AS n_authors, count(DISTINCT url) AS n_urls
FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
             unnest([{sql.utc_date("post_time")}, {sql.utc_week("post_time")}, NULL]) AS period_start
      FROM posts WHERE {sql.IS_FAKE} AND subreddit IS NOT NULL)
GROUP BY 1, 2, 3
"""
