"""DuckDB reference SQL that computes the expected results of the ``stories`` queries.

These statements deliberately use brute-force pairwise comparisons: they are meant to be easy to
verify on small datasets, not to scale.
"""

from newsgauge.plans import common_sql as sql

_POSTS = sql.ENRICHED_POSTS
_STORY_LINKS = (
    f"(SELECT * FROM {_POSTS} WHERE story IS NOT NULL AND domain IS NOT NULL)"
)

CROSS_VERIFICATION = f"""
SELECT story, count(*) AS n_posts, count(DISTINCT domain) AS n_domains,
       count(DISTINCT subreddit) AS n_subreddits,
       min(post_time) AS first_time, max(post_time) AS last_time,
       min(prob_fake) FILTER (scored) AS min_prob_fake,
       max(prob_fake) FILTER (scored) AS max_prob_fake, n_domains >= 2 AS corroborated
FROM {_POSTS} WHERE story IS NOT NULL GROUP BY story
"""

CORROBORATION_WITHIN_DAY = f"""
WITH links AS {_STORY_LINKS}
SELECT own.post_date, own.post_time, own.post_id, own.domain,
       count(DISTINCT other.domain) FILTER (abs(other.posted - own.posted) <= 86400)
           AS n_other_domains,
       min(other.posted - own.posted) FILTER (other.posted >= own.posted) AS seconds_to_next
FROM links own LEFT JOIN links other ON other.story = own.story AND other.domain != own.domain
GROUP BY ALL
"""

STORY_SPREAD = f"""
WITH arrivals AS (
    SELECT story, subreddit, min(posted) AS reached, bool_or(fake) AS has_fake,
           row_number() OVER (PARTITION BY story ORDER BY reached, subreddit) AS place
    FROM {_POSTS} WHERE story IS NOT NULL AND subreddit IS NOT NULL GROUP BY story, subreddit)
SELECT a.subreddit AS origin, b.subreddit AS follower, count(*) AS n_stories,
       count(*) FILTER (a.has_fake) AS n_fake_stories,
       median((b.reached - a.reached)::DOUBLE) AS median_lag_seconds
FROM arrivals a JOIN arrivals b ON a.story = b.story AND a.place = 1 AND b.place > 1 GROUP BY ALL
"""

LINK_REPOSTS = f"""
SELECT domain || rtrim(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '/') AS link,
       count(*) AS n_posts, count(DISTINCT subreddit) AS n_subreddits,
       count(DISTINCT title) AS n_titles,
       first(post_id ORDER BY post_time, post_id) AS first_post_id,
       bool_or(fake) AND bool_or(scored AND NOT fake) AS labels_disagree
FROM {_POSTS} WHERE domain IS NOT NULL GROUP BY link HAVING n_posts >= 2
"""

STORY_CLUSTERS = f"""
WITH RECURSIVE described AS MATERIALIZED {_POSTS},
edges AS MATERIALIZED (
    SELECT a.post_id AS source, b.post_id AS target FROM described a JOIN described b USING (story)
    UNION
    SELECT a.post_id, b.post_id FROM described a JOIN described b USING (url)
    WHERE regexp_matches(lower(url), '^https?://')),
reach(post_id, member) AS (
    SELECT DISTINCT post_id, post_id FROM posts
    UNION
    SELECT target, member FROM reach JOIN edges ON source = post_id WHERE member < target),
labelled AS (SELECT post_id, min(member) AS cluster_id FROM reach GROUP BY post_id),
sizes AS (
    SELECT cluster_id, count(DISTINCT post_id) AS n_ids, count(DISTINCT story) AS n_stories
    FROM labelled JOIN described USING (post_id) GROUP BY cluster_id)
SELECT post_id, cluster_id, n_ids, n_stories FROM labelled JOIN sizes USING (cluster_id)
"""

_STORY_SIMILARITIES = f"""(
    WITH words AS (
        SELECT story, unnest(own) AS word, len(own) AS size
        FROM (SELECT story, list_distinct(string_split(story, ' ')) AS own
              FROM (SELECT DISTINCT story FROM {_POSTS})))
    SELECT a.story AS story_a, b.story AS story_b,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM words a JOIN words b USING (word) GROUP BY a.story, b.story, a.size, b.size)"""

SIMILAR_STORY_PAIRS = f"""
SELECT * FROM {_STORY_SIMILARITIES} WHERE story_a < story_b AND similarity >= 0.7::DOUBLE
"""

FACT_CHECKED_MATCHES = f"""
WITH checked AS (
    SELECT {sql.STORY} AS story, if(avg(ruled_fake::INT) >= 0.5, 'Fake', 'True') AS verdict
    FROM {sql.LABELLED_POSTS} WHERE story IS NOT NULL GROUP BY 1)
SELECT story_a AS story, story_b AS matched_story, similarity, verdict
FROM {_STORY_SIMILARITIES} JOIN checked ON story_b = checked.story
WHERE similarity >= 0.6::DOUBLE AND story_a NOT IN (SELECT story FROM checked)
QUALIFY row_number() OVER (PARTITION BY story_a ORDER BY similarity DESC, story_b) = 1
"""

DOMAIN_CO_COVERAGE = f"""
WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS n
    FROM (SELECT DISTINCT domain, story FROM {_STORY_LINKS}))
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS n_shared,
       a.n AS n_stories_a, b.n AS n_stories_b, n_shared / (a.n + b.n - n_shared) AS jaccard
FROM carried a JOIN carried b ON a.story = b.story AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.n, b.n HAVING n_shared >= 2
"""

_RANK_STEPS = ",\n".join(
    f"""ranks_{step} AS MATERIALIZED (
        SELECT domain, 0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + undirected / n) AS lead_rank
        FROM domains LEFT JOIN (
                SELECT leader AS domain, sum(lead_rank * part) AS received
                FROM votes JOIN ranks_{step - 1} USING (domain) GROUP BY leader) USING (domain),
            (SELECT coalesce(sum(lead_rank), 0) AS undirected
             FROM ranks_{step - 1} ANTI JOIN votes USING (domain)))"""
    for step in range(1, 21)
)

DOMAIN_LEAD_RANK = f"""
WITH carried AS MATERIALIZED (
    SELECT DISTINCT story, domain,
           first_value(domain) OVER (PARTITION BY story ORDER BY post_time, domain) AS leader
    FROM {_STORY_LINKS}),
domains AS MATERIALIZED (
    SELECT domain, count(*) FILTER (domain = leader) AS n_led, count(*) OVER () AS n
    FROM carried GROUP BY domain),
votes AS MATERIALIZED (
    SELECT domain, leader, 1 / count(*) OVER (PARTITION BY domain) AS part
    FROM carried WHERE domain != leader),
ranks_0 AS (SELECT domain, 1 / n AS lead_rank FROM domains),
{_RANK_STEPS}
SELECT domain, n_led, lead_rank FROM domains JOIN ranks_20 USING (domain)
"""

COORDINATED_AUTHOR_PAIRS = f"""
WITH links AS (
    SELECT * FROM {_POSTS} WHERE author != 'None' AND url != '' AND is_self IS NOT TRUE)
SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT a.url) AS n_urls,
       count(DISTINCT a.url) FILTER (a.fake OR b.fake) AS n_fake_urls,
       min(abs(a.posted - b.posted)) AS min_gap_seconds
FROM links a JOIN links b
    ON a.url = b.url AND a.author < b.author AND abs(a.posted - b.posted) <= 600
GROUP BY a.author, b.author HAVING n_urls >= 2
"""

AUTHOR_RINGS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({COORDINATED_AUTHOR_PAIRS}),
partners(author, partner) AS (
    SELECT author_a, author_b FROM pairs UNION ALL SELECT author_b, author_a FROM pairs),
reach(author, member) AS (
    SELECT DISTINCT author, author FROM partners
    UNION
    SELECT partner, member FROM reach JOIN partners USING (author)),
rings AS (SELECT author, min(member) AS ring_id, count(*) AS ring_size FROM reach GROUP BY author),
degrees AS (SELECT author, count(*) AS n_partners FROM partners GROUP BY author),
rates AS (
    SELECT ring_id, avg({sql.IS_FAKE}::INT) FILTER ({sql.IS_SCORED}) AS ring_fake_rate
    FROM rings JOIN posts USING (author) GROUP BY ring_id)
SELECT author, ring_id, ring_size, n_partners, ring_fake_rate
FROM rings JOIN degrees USING (author) JOIN rates USING (ring_id)
"""
